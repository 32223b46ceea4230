"""Entity-level datasets derived from the cleaned tables and shared by searches and reports.

An entity id can appear multiple times in ``places``, and child tables also contain duplicates.
Each function here reduces one table to a grain that avoids join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicroster.functions.text import (
    contains_keyword,
    concat_distinct,
    collect_sorted_set,
)
from civicroster.operators.frames import count_rows, not_null


def filter_with_place_id(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``place_id``."""
    return not_null(df, "place_id")


def place_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``place_id`` values."""
    return filter_with_place_id(df).select("place_id").distinct()


def entity_summaries(places: DataFrame) -> DataFrame:
    """Select the place columns shown in results: id, ``entity_name``, state and ``population``."""
    return places.select(
        "place_id",
        F.col("display_name").alias("entity_name"),
        "state_abbr",
        F.col("pop_estimate_2022").alias("population"),
    )


def populations(places: DataFrame) -> DataFrame:
    """Return the maximum ``population`` for each entity, or null if it has no valid value."""
    return (
        filter_with_place_id(places)
        .groupBy("place_id")
        .agg(F.max("pop_estimate_2022").alias("population"))
    )


def technology_uses(techstacks: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null ``place_id`` and ``technology``."""
    return not_null(
        techstacks.select("place_id", F.col("name").alias("technology"))
    ).distinct()


def technology_stacks(techstacks: DataFrame) -> DataFrame:
    """Collect each place's distinct technology names into a sorted ``stack`` array."""
    return (
        filter_with_place_id(techstacks)
        .groupBy("place_id")
        .agg(collect_sorted_set("name").alias("stack"))
    )


def technology_lists(techstacks: DataFrame) -> DataFrame:
    """Concatenate each place's distinct, sorted ``technologies`` for display in search results."""
    technologies = concat_distinct("name").alias("technologies")
    return filter_with_place_id(techstacks).groupBy("place_id").agg(technologies)


def place_contacts(contacts: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null ``place_id`` and ``contact_id``."""
    return not_null(contacts.select("place_id", "contact_id")).distinct()


def contact_counts(contacts: DataFrame, output_col: str = "contacts") -> DataFrame:
    """Count the distinct contact ids for each place."""
    return count_rows(place_contacts(contacts), ["place_id"], output_col)


def filter_by_title(contacts: DataFrame, keyword: str) -> DataFrame:
    """Return the contacts whose title contains ``keyword``, ignoring case."""
    return contacts.filter(contains_keyword(F.col("title"), keyword))


def customer_places(mappings: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null ``place_id`` and ``customer_id``."""
    return not_null(mappings.select("place_id", "customer_id")).distinct()


def filter_by_customer(mappings: DataFrame, customer_id: str) -> DataFrame:
    """Return the mappings that match ``customer_id`` exactly."""
    return mappings.filter(F.col("customer_id") == customer_id)
