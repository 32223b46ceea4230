"""Prefilters rows for a join or duplicate search with a Bloom filter, without shuffling them.

The keys are aggregated into a Bloom filter, stored as a broadcast table of bounded size. There are
no false negatives. The false positive rate is about 0.1% and rises once the keys exceed the
filter's capacity, so downstream steps must still match exactly.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicroster.sources.scratch import materialize, materialize_with_count

# Blocked Bloom filter of at most 32 MB: a key sets one bit in each 64-bit word of one block (line).
WORDS_PER_LINE = 8
KEYS_PER_LINE = 32
MAX_LINES = 1 << 19


def with_possible_match(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add the boolean column ``name``, which is false only if the row has no match in ``keys``.

    ``rows`` must have all columns of ``keys``, with the same types.
    """
    hash_expr = F.xxhash64(*keys.columns).alias("_hash")
    hash_col = F.col("_hash")
    hashes, key_count = materialize_with_count(keys.select(hash_expr), "hashes")
    block_index = F.pmod(
        F.xxhash64(hash_col), F.lit(min(key_count // KEYS_PER_LINE + 1, MAX_LINES))
    )
    masks = {
        f"_word_{n}": F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))")
        for n in range(WORDS_PER_LINE)
    }
    bloom_filter = (
        hashes.withColumn("_line", block_index)
        .repartition("_line")
        .groupBy("_line")
        .agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    return (
        rows.select("*", hash_expr)
        .withColumn("_line", block_index)
        .join(F.broadcast(materialize(bloom_filter, "sieve")), "_line", "left")
        .withColumn(name, all_bits_set.eqNullSafe(True))
        .drop("_hash", "_line", *masks)
    )


def possible_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys`` on its columns, plus a few false positives."""
    return (
        with_possible_match(rows, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur in more than one row."""
    return rows.groupBy(column).count().filter(F.col("count") > 1).select(column)
