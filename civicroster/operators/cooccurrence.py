"""Counts how often pairs of items, such as technologies or customers, co-occur in a place."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicroster.functions.text import collect_sorted_set
from civicroster.operators.frames import count_rows
from civicroster.operators.joins import skew_join, repartition_for_compute

ITEMS_PER_STRIP = 64


def count_shared_places(
    place_items: DataFrame, item_col: str, at_least: int = 1
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in ``at_least`` places or more.

    ``place_items`` holds distinct, non-null pairs of ``place_id`` and ``item_col``. The result
    counts the places with each item (``entities_a``, ``entities_b``) and both (``entities_both``).

    If ``at_least > 1``, items below that threshold are pruned. The largest place is also excluded
    from pair generation: every qualifying pair occurs in another place too, so the largest place's
    contribution is added afterwards with a lookup.
    """
    is_excluded = _is_largest_place(place_items) if at_least > 1 else F.lit(False)
    frequent_items = (
        place_items.groupBy(item_col)
        .agg(F.count("*").alias("entities"), F.bool_or(is_excluded).alias("in_largest"))
        .filter(F.col("entities") >= at_least)
    )
    if at_least > 1:
        place_items = skew_join(
            place_items.filter(~is_excluded), frequent_items, item_col, "left_semi"
        )

    pairs = _pair_counts(place_items, item_col)
    for side in "ab":
        item_stats = frequent_items.toDF(
            f"item_{side}", f"entities_{side}", f"in_largest_{side}"
        )
        pairs = skew_join(pairs, item_stats, f"item_{side}")
    shared_count = F.col("places") + (
        F.col("in_largest_a") & F.col("in_largest_b")
    ).cast("int")
    return pairs.filter(shared_count >= at_least).select(
        "item_a",
        "item_b",
        "entities_a",
        "entities_b",
        shared_count.alias("entities_both"),
    )


def _is_largest_place(place_items: DataFrame) -> Column:
    largest = (
        count_rows(place_items, ["place_id"], "items").orderBy(F.desc("items")).take(1)
    )
    return F.col("place_id").isin([place.place_id for place in largest])


def _pair_counts(place_items: DataFrame, item_col: str) -> DataFrame:
    """Count the ``places`` for each co-occurring pair, without a self-join.

    Identical item sets are collapsed into one weighted set, and large sets are split into chunks
    to spread the work across tasks. Each task pre-aggregates its pair counts before the shuffle.
    """
    item_sets = place_items.groupBy("place_id").agg(
        collect_sorted_set(item_col).alias("items")
    )
    size = F.size("items")
    chunks = count_rows(item_sets.filter(size > 1), ["items"], "places").withColumn(
        "start", F.explode(F.sequence(F.lit(1), size - 1, F.lit(ITEMS_PER_STRIP)))
    )
    chunk_items = F.posexplode(F.slice("items", F.col("start"), ITEMS_PER_STRIP))
    subsequent_items = F.explode(
        F.slice("items", F.col("start") + F.col("offset") + 1, size)
    )
    return (
        repartition_for_compute(chunks, "items", "start")
        .select("*", chunk_items.alias("offset", "item_a"))
        .select("item_a", subsequent_items.alias("item_b"), "places")
        .groupBy("item_a", "item_b")
        .agg(F.sum("places").alias("places"))
    )
