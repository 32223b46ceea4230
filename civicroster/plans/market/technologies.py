"""Reports on technology adoption, spelling variants and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicroster.functions.text import normalize_alphanumeric
from civicroster.operators.cooccurrence import count_shared_places
from civicroster.operators.entities import (
    filter_with_place_id,
    populations,
    technology_stacks,
    technology_uses,
)
from civicroster.operators.frames import count_rows, not_null
from civicroster.operators.joins import skew_join
from civicroster.operators.set_similarity import find_most_similar
from civicroster.sources.feeds import Feeds

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def spellings(techstacks: DataFrame) -> DataFrame:
    """Maps each technology name to its most frequent variant, ignoring case and punctuation."""
    name_counts = count_rows(
        not_null(techstacks, "name"), ["name"], "row_count"
    ).withColumn("match_key", normalize_alphanumeric(F.col("name")))
    most_frequent_name = F.min(F.struct(-F.col("row_count"), "name"))["name"]
    canonical = name_counts.groupBy("match_key").agg(
        most_frequent_name.alias("usual_name")
    )
    return skew_join(name_counts, canonical, "match_key").select(
        *name_counts.columns, "usual_name"
    )


def compute_state_shares(places: DataFrame, techstacks: DataFrame) -> DataFrame:
    """Computes each technology's share of entities and rank per state. Null is its own group."""
    # Wrap the state in a struct to make the join key null-safe.
    place_states = (
        filter_with_place_id(places)
        .select("place_id", F.struct("state_abbr").alias("state"))
        .distinct()
    )
    usage = skew_join(technology_uses(techstacks), place_states, "place_id")
    usage_counts = count_rows(usage, ["state", "technology"], "entities")
    rank_window = Window.partitionBy("state").orderBy(F.desc("entities"))
    return usage_counts.join(
        count_rows(place_states, ["state"], "members"), "state"
    ).select(
        "state.state_abbr",
        "technology",
        "entities",
        (F.col("entities") / F.col("members")).alias("share"),
        F.rank().over(rank_window).alias("state_rank"),
    )


def compute_pair_lift(techstacks: DataFrame, min_count: int = 2) -> DataFrame:
    """Computes lift, the ratio of observed to expected co-occurrence, for technology pairs."""
    usage = technology_uses(techstacks)
    total_entities = usage.agg(F.count_distinct("place_id")).scalar()
    n_both, n_a, n_b = (
        F.col(f"entities_{suffix}").cast("double") for suffix in ("both", "a", "b")
    )
    return (
        count_shared_places(usage, "technology", min_count)
        .withColumnsRenamed({"item_a": "technology_a", "item_b": "technology_b"})
        .withColumn("lift", n_both * total_entities / (n_a * n_b))
    )


def estimate_population_quantiles(
    places: DataFrame, techstacks: DataFrame
) -> DataFrame:
    """Estimates entity population quantiles per technology, within a rank error of 0.01%."""
    usage = skew_join(
        technology_uses(techstacks), not_null(populations(places)), "place_id"
    )
    quantiles = F.percentile_approx("population", list(QUANTILES.values()), 10_000)
    return usage.groupBy("technology").agg(
        F.count("*").alias("entities"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_similar_stacks(
    techstacks: DataFrame, min_size: int = 5, min_similarity: float = 0.7
) -> DataFrame:
    """Matches each entity with at least ``min_size`` technologies to one with a similar stack."""
    stacks = technology_stacks(techstacks).filter(F.size("stack") >= min_size)
    matches = find_most_similar(stacks.toDF("id", "items"), min_similarity)
    return matches.toDF("place_id", "lookalike_id", "similarity")


def technology_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maps each technology spelling to its canonical name, showing what an exact search misses."""
    return spellings(Feeds(spark, data_dir).techstacks)


def technology_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks the technologies within each state by the share of entities that use them."""
    feeds = Feeds(spark, data_dir)
    return compute_state_shares(feeds.places, feeds.techstacks)


def technology_pairs(
    spark: SparkSession, data_dir: str, at_least: int = 2
) -> DataFrame:
    """Finds the technologies that entities tend to use together."""
    return compute_pair_lift(Feeds(spark, data_dir).techstacks, at_least)


def approx_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates entity population quantiles per technology, to help choose a search threshold."""
    feeds = Feeds(spark, data_dir)
    return estimate_population_quantiles(feeds.places, feeds.techstacks)


def lookalike_tech_stacks(
    spark: SparkSession, data_dir: str, min_size: int = 5, min_similarity: float = 0.7
) -> DataFrame:
    """Matches each entity to another entity with a similar technology stack."""
    return find_similar_stacks(
        Feeds(spark, data_dir).techstacks, min_size, min_similarity
    )
