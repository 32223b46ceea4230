"""Verify that blocking and its prefilter keep all matches but prune most rows before shuffling."""

import pytest
from pyspark.sql import functions as F

from civicroster.operators import sieve
from civicroster.operators.blocking import generate_candidate_pairs
from tests.builders import make_df
from tests.session import LARGE_DATA_CONF, run_and_measure_shuffle, settings


@pytest.mark.parametrize(
    ("max_lines", "most_passed"), [(sieve.MAX_LINES, 1100), (1, 20_001)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_lines, most_passed
):
    monkeypatch.setattr(sieve, "MAX_LINES", max_lines)
    rows = [(None,), *((f"k{n}",) for n in range(20_000))]
    keys = rows[::20]
    candidates_df = sieve.possible_matches(
        make_df(spark, "k string", rows), make_df(spark, "k string", keys)
    )
    candidate_rows = [tuple(row) for row in candidates_df.collect()]
    assert set(keys) <= set(candidate_rows)
    assert len(set(candidate_rows)) == len(candidate_rows) <= most_passed


def test_singleton_blocks_shuffle_only_their_hash(spark):
    num_records = 50_000
    records_df = spark.range(num_records).select(
        F.col("id").alias("record"),
        F.xxhash64(F.greatest("id", F.lit(1))).alias("block"),
        *(F.col("id").cast("string").alias(name) for name in ("first", "last")),
    )
    with settings(spark, LARGE_DATA_CONF):
        pairs, shuffle_bytes = run_and_measure_shuffle(
            spark,
            lambda: generate_candidate_pairs(
                records_df, records_df.drop("block"), ["last"], ["last"]
            ),
        )
    assert pairs == [(0, 1)]
    assert shuffle_bytes < 20 * num_records
