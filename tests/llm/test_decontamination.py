import re
import string

from hypothesis import given
from hypothesis import strategies as st

from civicroster.llm.decontamination import (
    find_benchmark_matches,
    measure_contamination,
    decontaminate,
)
from civicroster.llm.random_walks import SamplingPlan, min_edit_distance
from civicroster.operators.frames import create_report_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    split_into_words,
)


def items(spark, rows):
    return with_conflicting_columns(
        create_report_df(spark, rows, "item_id long, text string")
    )


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def normalize_and_split(text: str) -> list[str]:
    return split_into_words(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", text.casefold())
    )


@given(
    st.lists(st.integers(0, 3), max_size=70), st.lists(st.integers(0, 3), max_size=90)
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_meets_recall_target_at_max_edit_distance(spark):
    benchmark = [
        (i, generate_prose(i, n)) for i, n in enumerate([10, 15, 25, 40, 60] * 8)
    ]
    rows = []
    for doc_id in range(240):
        text = benchmark[doc_id % 40][1]
        max_edits = len(split_into_words(text)) // 5
        passage = apply_random_edits(
            text, max_edits if doc_id < 200 else 3 * max_edits, doc_id
        )
        rows.append(
            (
                doc_id,
                f"{generate_prose(500 + doc_id, doc_id % 7)} {passage} {generate_prose(800, doc_id % 3)}",
            )
        )
    exact_distances = {
        (doc_id, doc_id % 40): reference_edit_distance(
            normalize_and_split(benchmark[doc_id % 40][1]), normalize_and_split(text)
        )
        for doc_id, text in rows
    }
    expected_pairs = {
        pair
        for pair, n in exact_distances.items()
        if 5 * n <= len(split_into_words(benchmark[pair[1]][1]))
    }

    matches_df = find_benchmark_matches(
        documents(spark, rows), items(spark, benchmark), part_bytes=5000
    )
    actual = {
        (row.doc_id, row.item_id): row.edit_distance for row in matches_df.collect()
    }
    assert actual.items() <= exact_distances.items() and set(actual) <= expected_pairs
    assert len(actual) >= 0.99 * len(expected_pairs) >= 198


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_prose(1, 30)
    item_words = split_into_words(generate_prose(1, 30))
    benchmark = items(
        spark, [(1, item), (1, item), (None, "Straße"), (3, None), (4, ""), (5, "?!")]
    )
    contaminated = [
        (1, item.upper()),
        (1, item.upper()),
        (None, f"{generate_prose(2, 30_000)} {item}; STRASSE"),
    ]
    clean = [
        (2, " ".join(item_words[:15])),
        (3, " ".join(item_words[15:])),
        (1, "other"),
        *make_edge_case_rows(100),
    ]
    docs = documents(spark, contaminated + clean)
    assert collect_sorted_rows(measure_contamination(docs, benchmark)) == sort_rows(
        [(1, True, 1, 0), (1, True, 1, 0), (None, True, 2, 0)]
        + [(doc_id, False, 0, None) for doc_id, _ in clean]
    )
    assert collect_sorted_rows(decontaminate(docs, benchmark)) == collect_sorted_rows(
        documents(spark, clean)
    )


def test_long_item_is_matched_over_its_full_length(spark):
    item = generate_prose(1, 5000)
    edited_item = " ".join(
        word for pos, word in enumerate(split_into_words(item)) if pos % 10
    )
    docs = documents(
        spark,
        [(1, f"{generate_prose(2, 99)} {edited_item}"), (2, item[: len(item) // 2])],
    )
    matches_df = find_benchmark_matches(docs, items(spark, [(7, item)])).drop(
        "text_hash"
    )
    assert collect_sorted_rows(matches_df) == [(1, 7, 5000, 500)]


def test_only_executors_compute_signatures(spark, monkeypatch):
    # Python workers on the executors re-import the library, so this patch only affects the driver.
    monkeypatch.delattr(SamplingPlan, "signatures")
    rows = [(i, generate_prose(i, 30)) for i in range(6)]
    matches_df = find_benchmark_matches(
        documents(spark, rows), items(spark, rows), part_bytes=500
    )
    assert collect_sorted_rows(matches_df.select("doc_id", "item_id")) == [
        (i, i) for i in range(6)
    ]


def test_empty_benchmark_returns_no_matches(spark):
    assert find_benchmark_matches(
        documents(spark, make_edge_case_rows(0)), items(spark, [])
    ).isEmpty()
