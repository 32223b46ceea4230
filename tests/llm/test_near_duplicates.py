import random

import numpy as np
import pyarrow as pa
import pytest

from civicroster.llm import crowds, incidence, near_duplicates
from civicroster.llm.block_product import label_components, weighted_overlaps
from civicroster.llm.frames import materialize
from civicroster.llm.near_duplicates import drop_near_duplicates, similarity_groups
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    split_into_words,
)
from tests.session import (
    LARGE_DATA_CONF,
    get_physical_plan,
    run_and_measure_shuffle,
    settings,
)


def brute_force(rows: list[tuple]) -> list[tuple]:
    word_lists = [split_into_words(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in word_lists
    ]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 100 * len(a & b) >= 80 * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    result = []
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while frontier := set().union(*(neighbors[j] for j in component)) - component:
            component |= frontier
        min_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        result.append((doc_id, len(shingle_sets[i]), min_id, len(neighbors[i])))
    return sort_rows(result)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ENTRIES", 400)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)
    monkeypatch.setattr(incidence, "SALTED_FROM_DOCUMENTS", 25)


@pytest.fixture
def small_crowds(small_blocks, monkeypatch):
    monkeypatch.setattr(crowds, "CROWD_ROWS", 4)


@pytest.fixture
def routes(monkeypatch) -> list:
    """Capture the row-to-tile assignments of each join that the test runs."""
    original_routes = near_duplicates._routes
    captured = []

    def capture_routes(*args):
        captured.append(original_routes(*args))
        return captured[-1]

    monkeypatch.setattr(near_duplicates, "_routes", capture_routes)
    return captured


def test_groups_and_links_match_brute_force_with_small_blocks(spark, small_blocks):
    words = [f"w{i}" for i in range(300)]
    texts = [
        *(
            apply_random_edits(generate_prose(1, 150), seed % 5, seed)
            for seed in range(60)
        ),
        *[generate_prose(2, 30), generate_prose(2, 30).upper()] * 20,
        *(
            f"{generate_prose(3, 100)} {generate_prose(seed, seed % 25)}"
            for seed in range(100, 130)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 10)),
        *(" ".join(f"t{i}" for i in range(n)) for n in (104, 84, 67)),
        *(
            "a b",
            "A\tB",
            "a b c",
            "b a",
            generate_prose(4, 30_000),
            apply_random_edits(generate_prose(4, 30_000), 100, 0),
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts, -5), *make_edge_case_rows(1 << 40)]
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_rows(
            similarity_groups(documents(spark, rows))
        ) == brute_force(rows)


def test_dense_cluster_links_match_brute_force(spark, small_crowds):
    words = [f"w{i}" for i in range(200)]
    texts = [
        *(
            apply_random_edits(generate_prose(1, 150), seed % 7, seed % 90)
            for seed in range(120)
        ),
        *(" ".join(words[start : start + 100]) for start in range(70)),
        *(
            f"{generate_prose(3, 100)} {generate_prose(seed, seed % 30)}"
            for seed in range(100, 140)
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    docs = documents(spark, rows)
    expected = brute_force(rows)
    assert collect_sorted_rows(similarity_groups(docs)) == expected
    deduped_df = drop_near_duplicates(docs).select("doc_id")
    assert collect_sorted_rows(deduped_df) == sort_rows(
        {(component,) for _, _, component, _ in expected}
    )


def test_dense_cluster_skips_off_diagonal_tiles(spark, small_crowds, routes):
    rows = [
        (seed, apply_random_edits(generate_prose(1, 200), 1, seed))
        for seed in range(150)
    ]
    groups_df = similarity_groups(documents(spark, rows)).select(
        "component_id", "n_links"
    )
    assert collect_sorted_rows(groups_df) == [(0, 149)] * 150
    assert routes[0].select("block").distinct().count() > 10
    assert routes[0].filter("first != second").isEmpty()


def test_templated_pages_are_compared_once_per_size(spark, routes):
    def make_page(
        template_seed: int, doc_id: int, n_unique_words: int
    ) -> tuple[int, str]:
        unique_words = (f"p{doc_id}w{i}" for i in range(n_unique_words))
        return doc_id, " ".join([generate_prose(template_seed, 104), *unique_words])

    rows = [make_page(1, doc_id, 8 + doc_id % 12) for doc_id in range(120)]
    rows += [make_page(2, doc_id, 20) for doc_id in range(200, 240)]
    rows += [rows[0], rows[7], rows[11], rows[-1]]
    docs = documents(spark, rows)
    expected = brute_force(rows)
    assert collect_sorted_rows(similarity_groups(docs)) == expected
    assert routes[0].count() <= 12 + 4
    deduped_df = drop_near_duplicates(docs).select("doc_id")
    assert collect_sorted_rows(deduped_df) == sort_rows(
        {(component,) for _, _, component, _ in expected}
    )


def test_dissimilar_variants_are_compared_only_with_original(
    spark, small_blocks, routes
):
    def make_variant(doc_id: int) -> str:
        edit_positions = random.Random(doc_id).sample(range(5, 100, 5), 2)
        words = [
            f"c{doc_id}" if pos in edit_positions else f"w{pos}" for pos in range(104)
        ]
        return " ".join([*words, f"end{doc_id}", "."])

    rows = [(0, " ".join(f"w{pos}" for pos in range(104)))]
    rows += [(doc_id, make_variant(doc_id)) for doc_id in range(1, 150)]
    expected = brute_force(rows)
    assert collect_sorted_rows(similarity_groups(documents(spark, rows))) == expected
    assert sorted(n_links for *_, n_links in expected) == [1] * 149 + [149]
    n_blocks = routes[0].select("block").distinct().count()
    assert n_blocks > 10
    assert routes[0].select("first", "second").distinct().count() < 2 * n_blocks


def test_skips_aggregation_without_duplicate_rows(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, [(i, generate_prose(i % 3, 40)) for i in range(9)])
    )
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [(0,), (1,), (2,)]
    assert "Aggregate" not in get_physical_plan(deduped_df)


def test_unique_texts_are_not_shuffled(spark):
    rows = [(i, generate_prose(i, 300)) for i in range(200)]
    docs = materialize(
        documents(spark, [*rows, (200, rows[0][1]), (201, rows[1][1])]), "documents"
    )
    with settings(spark, LARGE_DATA_CONF):
        deduped_df = drop_near_duplicates(docs)
        actual, shuffle_bytes = run_and_measure_shuffle(
            spark, lambda: deduped_df.select("doc_id", "text")
        )
    assert sorted(actual) == rows
    assert shuffle_bytes < sum(len(text) for _, text in rows) / 10


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError):
        similarity_groups(documents(spark, []), percent=0)


def test_tile_product_matches_dense_matrix_product():
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 9, 1500)
    density = rng.choice([0.01, 0.5], 1500)
    left, right = (rng.random((n_rows, 1500)) < density for n_rows in (70, 90))

    def to_sparse_block(matrix: np.ndarray) -> pa.Table:
        columns = [np.flatnonzero(row) for row in matrix]
        return pa.table(
            {"columns": columns, "weights": [weights[indices] for indices in columns]}
        )

    assert (
        weighted_overlaps(to_sparse_block(left), to_sparse_block(right))
        == left * weights @ right.T
    ).all()


def test_permuted_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(500)
    assert label_components(chain[1:], chain[:-1], 502).tolist() == [0] * 500 + [
        500,
        501,
    ]
