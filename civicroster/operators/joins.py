"""Equi-joins that stay balanced when the join keys are skewed.

No broadcast hints are used. Spark broadcasts a side when its measured size is small enough and
shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 1000


def _key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``left.join(right, on, how)`` so that adaptive query execution (AQE) can handle skew.

    Spark splits a skewed join only if both sides come straight from the join's own shuffle and
    nothing downstream relies on that partitioning. That rules out the common case of a side that
    was just aggregated on the join key. Adding the key's hash to the join keys leaves the result
    unchanged, but gives the join its own partitioning and a short sort prefix. Only inner joins can
    be split on both sides, so put the skewed side on the left.
    """
    keys = _key_list(on)
    for key in keys:
        key_types = {side.schema[key].dataType.simpleString() for side in (left, right)}
        if len(key_types) > 1:
            raise TypeError(
                f"the key {key} would hash differently as {sorted(key_types)}"
            )
    key_hash = {"_key_hash": F.hash(*keys)}
    return (
        left.withColumns(key_hash)
        .join(right.withColumns(key_hash), [*key_hash, *keys], how)
        .drop(*key_hash)
    )


def with_membership(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key is in ``lookup_df``, which may have duplicate keys."""
    lookup_keys = (
        lookup_df.select(*_key_list(on)).distinct().withColumn(flag_col, F.lit(True))
    )
    return skew_join(df, lookup_keys, on, "left").fillna({flag_col: False})


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join with salting, for keys that are frequent on both sides.

    Such a key can be too small in bytes for :func:`skew_join` to split, yet produce a huge output.
    Its left rows are hashed into salt buckets of about ``rows_per_salt`` rows and its right rows
    are replicated for every salt, which spreads the output over the cluster.
    """
    keys = _key_list(on)
    hot_keys = (
        left.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).cast("int").alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = skew_join(left, hot_keys, keys, "left").select(
        *left.columns, F.pmod(F.hash(*left.columns), num_salts).alias("_salt")
    )
    replicated = skew_join(right, hot_keys, keys, "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return (
        repartition_for_compute(salted, *keys, "_salt")
        .join(replicated, [*keys, "_salt"])
        .drop("_salt")
    )


def repartition_for_compute(df: DataFrame, *by: str) -> DataFrame:
    """Repartition before a stage that is compute-heavy relative to its input size.

    An explicit partition count prevents AQE from coalescing the small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def drop_singleton_keys(df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Drop rows whose key occurs only once, as a prefilter for pair generation.

    Only the key's hash is counted. This is cheap, but collisions may let a few singletons through.
    """
    hashed = df.withColumn("_group", F.xxhash64(*_key_list(on)))
    duplicate_hashes = hashed.groupBy("_group").count().filter(F.col("count") > 1)
    return skew_join(hashed, duplicate_hashes, "_group", "left_semi").drop("_group")


def star_edges(df: DataFrame, on: str | Sequence[str], member_col: str) -> DataFrame:
    """Link each row to the minimum ``member_col`` value for its key, added as ``leader``.

    The leaders' own rows are dropped, so n members are connected by n - 1 edges, not by all pairs.
    """
    keys = _key_list(on)
    leaders = (
        df.groupBy(*keys)
        .agg(F.min(member_col).alias("leader"), F.max(member_col).alias("_last"))
        .filter(F.col("leader") != F.col("_last"))
        .drop("_last")
    )
    return skew_join(df, leaders, keys).filter(F.col(member_col) != F.col("leader"))
