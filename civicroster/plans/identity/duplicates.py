"""Detect pairs of likely duplicate entities or contacts as merge candidates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.geo import has_valid_coordinates
from civicroster.functions.numbers import to_number
from civicroster.functions.text import normalize_text, null_if_empty
from civicroster.operators.frames import count_rows, not_null
from civicroster.operators.joins import salted_join, skew_join, drop_singleton_keys
from civicroster.operators.spatial import find_pairs_within_radius
from civicroster.sources.feeds import Feeds
from civicroster.sources.scratch import materialize


def find_duplicate_entities(raw_places: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Return pairs of ids with the same name and state within ``radius_km`` of each other.

    Takes the raw feed because cleaning replaces all missing names with the same placeholder.
    """
    points = (
        raw_places.select(
            F.col("place_id").alias("id"),
            _normalize_name("display_name").alias("name"),
            _normalize_name("state_abbr").alias("state"),
            to_number(F.col("lat")).alias("lat"),
            to_number(F.col("long")).alias("long"),
        )
        .transform(not_null)
        .filter(has_valid_coordinates(F.col("lat"), F.col("long")))
        .distinct()
    )
    candidates = materialize(
        drop_singleton_keys(points, ["name", "state"]), "namesakes"
    )
    return (
        find_pairs_within_radius(candidates, ["name", "state"], radius_km)
        .groupBy(F.col("id").alias("place_id_a"), F.col("other_id").alias("place_id_b"))
        .agg(F.min("distance_km").alias("distance_km"))
    )


def find_similar_name_pairs(contacts: DataFrame) -> DataFrame:
    """Return id pairs with the same place and first name, and last names within edit distance 1.

    Distinct spellings are compared once, however many contacts share them, and only if they have a
    deletion variant in common. Cost scales with the number of matches, not the size of the place.
    """
    blocking_keys = ["place_id", "first"]
    normalized = contacts.select(
        "place_id",
        _normalize_name("first_name").alias("first"),
        _normalize_name("last_name").alias("last"),
        "contact_id",
    )
    candidates = materialize(
        drop_singleton_keys(not_null(normalized).distinct(), blocking_keys), "people"
    )

    spellings = count_rows(candidates, [*blocking_keys, "last"], "bearers")
    exact_matches = spellings.filter(F.col("bearers") > 1).withColumn(
        "other", F.col("last")
    )
    name_pairs = _find_single_edit_pairs(spellings, blocking_keys).unionByName(
        exact_matches.drop("bearers")
    )
    left_contacts = materialize(
        skew_join(candidates, name_pairs, [*blocking_keys, "last"]), "close-names"
    )

    right_contacts = candidates.withColumnsRenamed(
        {"last": "other", "contact_id": "other_id"}
    )
    return (
        salted_join(left_contacts, right_contacts, [*blocking_keys, "other"])
        .filter(F.col("contact_id") != F.col("other_id"))
        .groupBy(
            "place_id",
            F.least("contact_id", "other_id").alias("contact_id_a"),
            F.greatest("contact_id", "other_id").alias("contact_id_b"),
        )
        .agg(F.min((F.col("last") != F.col("other")).cast("int")).alias("edits"))
    )


def _normalize_name(column_name: str) -> Column:
    return null_if_empty(normalize_text(F.col(column_name)))


def _find_single_edit_pairs(
    spellings: DataFrame, blocking_keys: list[str]
) -> DataFrame:
    """Return the spelling pairs ``last < other`` at edit distance 1 within each block.

    Uses symmetric deletion: such spellings match after deleting at most one character from each.
    """
    last_name = F.col("last")
    delete_index = F.col("cut")
    deletion_variant = F.concat(
        F.left(last_name, delete_index), F.substr(last_name, delete_index + 2)
    )
    variants = spellings.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(last_name)))
    ).select(*blocking_keys, last_name, F.xxhash64(deletion_variant).alias("variant"))
    join_keys = [*blocking_keys, "variant"]
    shared_variants = materialize(
        drop_singleton_keys(variants, join_keys).distinct(), "variants"
    )
    return (
        skew_join(
            shared_variants,
            shared_variants.withColumnRenamed("last", "other"),
            join_keys,
        )
        .filter(
            (last_name < F.col("other")) & (F.levenshtein(last_name, "other", 1) == 1)
        )
        .select(*blocking_keys, last_name, "other")
        .distinct()
    )


def duplicate_entities(
    spark: SparkSession, data_dir: str, radius_km: float = 2.0
) -> DataFrame:
    """Find entities listed under two ids with the same name and state and nearby coordinates."""
    return find_duplicate_entities(Feeds(spark, data_dir).raw("places"), radius_km)


def similar_contact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts at the same entity whose names differ by at most one typo."""
    return find_similar_name_pairs(Feeds(spark, data_dir).contacts)
