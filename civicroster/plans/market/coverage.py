"""Reports on the feeds' market coverage and the most frequent job titles."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import normalize_text
from civicroster.operators.entities import filter_with_place_id
from civicroster.operators.frames import create_report_df, union_all
from civicroster.operators.joins import skew_join
from civicroster.sources.feeds import Feeds

SKETCH_GROUPS = 256


def compute_coverage(
    places: DataFrame, contacts: DataFrame, techstacks: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Counts distinct entities, and those with rows in each child table, by state and level.

    An entity listed under several states or levels counts once per group and once per rollup total.
    """
    child_tables = {
        "with_contacts": contacts,
        "with_technologies": techstacks,
        "with_mappings": mappings,
    }
    child_refs = union_all(
        filter_with_place_id(df).select("place_id", F.lit(name).alias("child"))
        for name, df in child_tables.items()
    )
    flags = child_refs.groupBy("place_id").agg(
        *(F.bool_or(F.col("child") == name).alias(name) for name in child_tables)
    )

    group_cols = ["grain", "state_abbr", "sum_lev"]
    grain = (
        F.when(F.grouping("state_abbr") == 1, "all")
        .when(F.grouping("sum_lev") == 1, "state")
        .otherwise("level")
    )
    rollup_cols = ["place_id", "state_abbr", "sum_lev"]
    place_groups = (
        filter_with_place_id(places)
        .groupingSets([rollup_cols, rollup_cols[:2], rollup_cols[:1]], *rollup_cols)
        .agg(grain.alias("grain"))
    )
    # Ensure a grand total row for empty input. The placeholder's null place_id is not counted.
    placeholder = create_report_df(places.sparkSession, [("all",)], "grain string")
    return (
        union_all(
            [skew_join(place_groups, flags, "place_id", "left"), placeholder],
            fill_missing=True,
        )
        .groupBy(*group_cols)
        .agg(
            F.count("place_id").alias("entities"),
            *(F.count_if(n).alias(n) for n in child_tables),
        )
    )


def estimate_frequent_titles(
    contacts: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Estimates counts for titles that make up roughly ``min_share`` or more of non-blank titles.

    Each task builds a fixed-size frequent-items sketch, so the long tail of titles is never
    shuffled. The count error is less than ``min_share / 8`` of the rows. Every title at or above
    ``min_share`` is returned, and none below ``0.75 * min_share``.
    """
    max_error = min_share / 8
    sketch_size = ceil(4 / max_error)
    k = ceil(1 / (min_share - 2 * max_error))
    sketches = (
        contacts.select(normalize_text(F.col("title")).alias("title"))
        .filter(F.col("title") != "")
        .groupBy(F.spark_partition_id() % SKETCH_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(title, {sketch_size})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {k})"
    )
    # Group by a constant so that input with no titles yields no rows instead of an empty sketch.
    merged = sketches.groupBy(F.lit(True)).agg(
        top_k.alias("top"), F.sum("rows").alias("rows")
    )
    return (
        merged.select("rows", F.inline("top").alias("title", "approx_rows"))
        .filter(F.col("approx_rows") >= (min_share - max_error) * F.col("rows"))
        .drop("rows")
    )


def contact_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts the entities that have contacts, technologies and mappings, by state and level."""
    feeds = Feeds(spark, data_dir)
    return compute_coverage(
        feeds.places, feeds.contacts, feeds.techstacks, feeds.mappings
    )


def approx_frequent_titles(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Finds the most common job titles, as keyword suggestions for the title search."""
    return estimate_frequent_titles(Feeds(spark, data_dir).contacts, min_share)
