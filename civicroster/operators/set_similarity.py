"""Finds a match with high Jaccard similarity for each set, without an all-pairs comparison.

Identical sets are first deduplicated to one representative. The distinct sets are then assigned to
MinHash LSH buckets. A large bucket of moderately similar sets must not mask the few much closer
matches, so candidate pairs are drawn from each bucket in two ways:

* By size. A set is paired with one member of each size that could reach the threshold, since for a
  given intersection, size determines similarity.
* By additional MinHashes, as in an LSH forest (Bawa, Condie and Ganesan, 2005). The bucket is
  sorted by them, and a set is paired with its neighbours, which share its longest hash prefix.

Most buckets are singletons. For those, only the bucket hash is shuffled.

Every reported similarity is exact.
"""

from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicroster.operators.frames import computed_once
from civicroster.operators.joins import skew_join, repartition_for_compute
from civicroster.operators.sieve import possible_matches, with_possible_match
from civicroster.sources.scratch import materialize, materialize_with_count

# False negative rate: the probability that two sets at the similarity threshold share no bucket.
MISS_RATE = 0.005
# Assumed baseline similarity of two unrelated sets.
CHANCE_SIMILARITY = 0.15


def find_most_similar(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``id``, ``partner`` and ``similarity`` for ids with a match that meets the threshold.

    ``sets`` has one row per ``id``, with its ``items`` as a sorted array of distinct values.
    """
    distinct_sets, set_count = materialize_with_count(
        sets.groupBy("items").agg(
            F.min("id").alias("id"), F.max("id").alias("last_id")
        ),
        "sets",
    )
    has_duplicate = F.col("id") != F.col("last_id")
    duplicate_groups = distinct_sets.filter(has_duplicate).withColumnRenamed(
        "id", "first_id"
    )
    duplicate_id = F.when(F.col("id") == F.col("first_id"), F.col("last_id")).otherwise(
        F.col("first_id")
    )
    exact_matches = skew_join(sets, duplicate_groups, "items").select(
        "id", duplicate_id.alias("partner"), F.lit(1.0).alias("similarity")
    )

    buckets = _lsh_buckets(distinct_sets, set_count, min_similarity)
    candidates = _sample_pairs_by_size(buckets).unionByName(_adjacent_pairs(buckets))
    size_ratio = F.least("size", "partner_size") / F.greatest("size", "partner_size")
    pairs = (
        candidates.filter(size_ratio >= min_similarity)
        .filter("id != partner")
        .select("id", "partner")
    )
    return exact_matches.union(
        _select_best_matches(
            pairs, distinct_sets.filter(~has_duplicate), distinct_sets, min_similarity
        )
    )


def _lsh_buckets(sets: DataFrame, set_count: int, min_similarity: float) -> DataFrame:
    """Return each set's ``id``, ``size`` and LSH forest ``path`` for every ``bucket`` it shares.

    Bands are wide enough that a set is expected to collide with fewer than one unrelated set, and
    numerous enough to meet ``MISS_RATE``. Paths are long enough to separate all sets, even if they
    are all at the similarity threshold.
    """
    band_size = max(3, ceil(log(set_count + 1) / -log(CHANCE_SIMILARITY)))
    depth = max(
        2 * band_size, ceil(log(set_count + 1) / -log(min(min_similarity, 0.9)))
    )
    collision_prob = min(min_similarity**band_size, 1 - MISS_RATE)
    num_bands = ceil(log(MISS_RATE) / log(1 - collision_prob))

    def minhash(seed: int) -> Column:
        return F.array_min(
            F.transform("hashes", lambda item: F.hash(item, "number", F.lit(seed)))
        )

    entries = (
        repartition_for_compute(sets.filter(F.size("items") > 0), "id")
        .select(
            "id", F.transform("items", lambda item: F.xxhash64(item)).alias("hashes")
        )
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .withColumn(
            "bucket", computed_once(F.xxhash64(*map(minhash, range(band_size))))
        )
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter("count > 1"), "shared"
    )
    members = possible_matches(entries, shared_buckets.select("bucket"))
    # In a bucket of two, the members are adjacent in any order, so they need no path.
    members = with_possible_match(
        members, shared_buckets.filter("count > 2").select("bucket"), "divided"
    )
    path = F.when(F.col("divided"), F.array(*map(minhash, range(band_size, depth))))
    buckets = members.select(
        "id", F.size("hashes").alias("size"), "bucket", path.alias("path")
    )
    return materialize(buckets, "buckets")


def _sample_pairs_by_size(buckets: DataFrame) -> DataFrame:
    """Pair each set with one bucket member of each size, sampled independently per bucket."""
    sampled_id = F.min_by("id", F.xxhash64("bucket", "id")).alias("partner")
    samples = buckets.groupBy("bucket", F.col("size").alias("partner_size")).agg(
        sampled_id
    )
    return skew_join(buckets, samples, "bucket").select(
        "id", "size", "partner", "partner_size"
    )


def _adjacent_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each set with its neighbours in path order. Large buckets span range partitions."""
    sort_cols = ("bucket", "path", "id")
    sorted_buckets = buckets.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    position_cols = {
        "range": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    window = Window.partitionBy("range", "bucket").orderBy("position")
    partner = F.struct(
        F.col("id").alias("partner"), F.col("size").alias("partner_size")
    )
    neighbours = F.array(F.lag(partner).over(window), F.lead(partner).over(window))
    return (
        materialize(sorted_buckets.withColumns(position_cols).drop("path"), "ranges")
        .select("id", "size", neighbours.alias("beside"))
        .select("id", "size", F.inline("beside"))
    )


def _select_best_matches(
    pairs: DataFrame, query_sets: DataFrame, sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the most similar candidate for each query set, if it meets ``min_similarity``."""
    partners = sets.select(
        F.col("id").alias("partner"), F.col("items").alias("partner_items")
    )
    candidates = skew_join(
        skew_join(pairs.distinct(), query_sets, "id"), partners, "partner"
    )
    intersection_size = F.size(F.array_intersect("items", "partner_items"))
    similarity = intersection_size / (
        F.size("items") + F.size("partner_items") - intersection_size
    )
    best_match = F.max(F.struct(similarity.alias("similarity"), "partner")).alias(
        "best"
    )
    matches = candidates.filter(similarity >= min_similarity)
    return (
        matches.groupBy("id")
        .agg(best_match)
        .select("id", "best.partner", "best.similarity")
    )
