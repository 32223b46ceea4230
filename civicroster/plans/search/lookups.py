"""Single-step lookups that run each filter and join of the standard searches in isolation.

Use them for simple queries, or to find the step at which a search drops a row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import contains_keyword
from civicroster.operators.entities import (
    entity_summaries,
    place_ids,
    technology_lists,
    filter_by_title,
)
from civicroster.operators.frames import count_rows, not_null
from civicroster.operators.joins import skew_join
from civicroster.plans.defaults import (
    EMAIL_KEYWORD,
    POPULATION_ABOVE,
    TECHNOLOGY,
    TITLE_KEYWORD,
)
from civicroster.plans.search.standard import CONTACT_CARD, sorted_by_name
from civicroster.sources.feeds import Feeds


def filter_keyword(
    spark: SparkSession,
    data_dir: str,
    keyword: str = TITLE_KEYWORD,
    column: str = "title",
) -> DataFrame:
    """List the contacts whose title, or another column, contains a keyword (case-insensitive)."""
    return Feeds(spark, data_dir).contacts.filter(
        contains_keyword(F.col(column), keyword)
    )


def filter_exact(
    spark: SparkSession, data_dir: str, technology: str = TECHNOLOGY
) -> DataFrame:
    """List the techstacks rows that match the technology name exactly."""
    return Feeds(spark, data_dir).techstacks.filter(F.col("name") == technology)


def filter_population(
    spark: SparkSession, data_dir: str, population_above: float = POPULATION_ABOVE
) -> DataFrame:
    """List the entities whose population is parseable and strictly above a threshold."""
    entities = entity_summaries(Feeds(spark, data_dir).places)
    return entities.filter(F.col("population") > population_above)


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join contacts to their employers, dropping those with a null or unmatched ``place_id``."""
    feeds = Feeds(spark, data_dir)
    contacts = feeds.contacts.select("place_id", *CONTACT_CARD)
    return skew_join(contacts, entity_summaries(feeds.places).distinct(), "place_id")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity with its technologies, keeping those that have none."""
    feeds = Feeds(spark, data_dir)
    entities = entity_summaries(feeds.places)
    return skew_join(entities, technology_lists(feeds.techstacks), "place_id", "left")


def join_semi(
    spark: SparkSession, data_dir: str, keyword: str = TITLE_KEYWORD
) -> DataFrame:
    """List the places rows with at least one contact whose title contains a keyword."""
    feeds = Feeds(spark, data_dir)
    employer_ids = place_ids(filter_by_title(feeds.contacts, keyword))
    return skew_join(feeds.places, employer_ids, "place_id", "left_semi")


def group_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places rows for each distinct entity summary that a search can return."""
    entities = entity_summaries(Feeds(spark, data_dir).places)
    return count_rows(entities, entities.columns, "listings")


def string_agg_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each place's distinct technologies into the string shown in search results."""
    return technology_lists(Feeds(spark, data_dir).techstacks)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the cleaned places, keeping rows that differ in any column."""
    return Feeds(spark, data_dir).places.distinct()


def order_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all entities sorted by name in code point order."""
    return sorted_by_name(entity_summaries(Feeds(spark, data_dir).places))


def compare_search_row_counts(
    places: DataFrame,
    contacts: DataFrame,
    techstacks: DataFrame,
    keyword: str = EMAIL_KEYWORD,
    technology: str = TECHNOLOGY,
    population_above: float = POPULATION_ABOVE,
) -> DataFrame:
    """Count contact search rows per place, with and without the join key to the employer.

    SQL that compares a contact's ``place_id`` with itself cross joins the matching contacts with
    the qualifying places. ``printed_rows`` is that result's row count and ``intended_rows`` is the
    correct one. Both are products of counts, so the cross join is never materialized.
    """
    matched_df = not_null(contacts, "place_id").filter(
        contains_keyword(F.col("emails"), keyword)
    )
    large_places = places.filter(F.col("pop_estimate_2022") > population_above)
    usage_df = techstacks.filter(F.col("name") == technology)

    contacts_per_place = count_rows(matched_df, ["place_id"], "people")
    total_contacts = contacts_per_place.agg(
        F.coalesce(F.sum("people"), F.lit(0))
    ).scalar()
    pair_count = F.col("listings") * F.col("uses")
    return (
        count_rows(large_places, ["place_id"], "listings")
        .join(count_rows(usage_df, ["place_id"], "uses"), "place_id")
        .join(contacts_per_place, "place_id", "left")
        .select(
            "place_id",
            pair_count.alias("pair_rows"),
            (pair_count * total_contacts).alias("printed_rows"),
            (pair_count * F.coalesce("people", F.lit(0))).alias("intended_rows"),
        )
    )


def search_contacts_unkeyed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the contact search's row fan-out when the join key to the employer is missing."""
    feeds = Feeds(spark, data_dir)
    return compare_search_row_counts(feeds.places, feeds.contacts, feeds.techstacks)
