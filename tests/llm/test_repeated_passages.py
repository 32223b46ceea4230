import random

import pytest
from pyspark.sql import functions as F

from civicroster.llm.repeated_passages import remove_repeated_passages
from tests.compare import sort_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    split_into_words,
)
from tests.session import get_physical_plan


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def extract_ngrams(text: str) -> list[tuple]:
        words = split_into_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    sort_keys = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    min_key_by_ngram: dict = {}
    for sort_key, (_, text) in zip(sort_keys, rows, strict=True):
        min_key_by_ngram |= {
            ngram: min(sort_key, min_key_by_ngram.get(ngram, sort_key))
            for ngram in extract_ngrams(text)
        }
    result = []
    for sort_key, (doc_id, text) in zip(sort_keys, rows, strict=True):
        seen_ngrams, removed_positions = set(), set()
        for start, ngram in enumerate(extract_ngrams(text)):
            if ngram in seen_ngrams or min_key_by_ngram[ngram] < sort_key:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        remaining_words = [
            word
            for i, word in enumerate(split_into_words(text))
            if i not in removed_positions
        ]
        result.append(
            (
                doc_id,
                len(split_into_words(text)),
                len(removed_positions),
                remaining_words,
            )
        )
    return sort_rows(result)


@pytest.mark.parametrize("window", [20, 7])
def test_passage_removal_matches_brute_force(spark, window):
    rng = random.Random(window)
    texts = [generate_prose(9, 30_000), "echo " * 300, *[generate_prose(8, 60)] * 15]
    for offset in range(12):
        for length in (window - 1, window, window + 1):
            passage = generate_prose(1000 + 100 * offset + length, length)
            texts += [
                f"{generate_prose(rng.random(), n)} {passage} {rng.random()}"
                for n in (offset, 3)
            ]
    texts += [
        " ".join(rng.choices("ab", (9, 1), k=rng.randrange(80))) for _ in range(30)
    ]
    rows = [*enumerate(texts, -3), *make_edge_case_rows(1 << 40)]
    result_rows = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes=20_000
    ).collect()
    summary = [
        (row.doc_id, row.n_words, row.n_removed, split_into_words(row.text))
        for row in result_rows
    ]
    assert sort_rows(summary) == brute_force(rows, window)


def test_repeated_spans_are_maximal_and_whitespace_is_preserved(spark):
    rows = [(1, "a b c d e f"), (2, " x\n\nb c d e\ty  a b c"), (3, "d e f a b c z")]
    result_df = remove_repeated_passages(documents(spark, rows), window=3)
    actual = {
        row.doc_id: (row.text, list(map(tuple, row.repeats)))
        for row in result_df.collect()
    }
    assert actual == {
        1: ("a b c d e f", []),
        2: (" x\n\ny  ", [(1, 5), (6, 9)]),
        3: ("z", [(0, 6)]),
    }
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    rows = [
        (1, generate_prose(1, 24)),
        *[(2, generate_prose(1, 40))] * 12_001,
        *[(None, None)] * 2000,
        *make_edge_case_rows(9),
    ]
    result_df = remove_repeated_passages(documents(spark, rows), shard_bytes=20_000)
    result_rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    summary = [
        (row.doc_id, row.n_words, row.n_removed, split_into_words(row.text))
        for row in result_rows
    ]
    assert sort_rows(summary) == brute_force(rows, 20)
    assert len({row.task for row in result_rows if row.doc_id == 2}) > 1


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
