"""Nearest-neighbour search from a customer's unmapped entities to its mapped ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.geo import has_valid_coordinates
from civicroster.operators.entities import (
    filter_with_place_id,
    filter_by_customer,
    place_ids,
)
from civicroster.operators.spatial import find_nearest_site
from civicroster.plans.defaults import CUSTOMER
from civicroster.sources.feeds import Feeds
from civicroster.sources.scratch import materialize


def find_nearest_mapped_entity(
    places: DataFrame,
    mappings: DataFrame,
    customer_id: str = CUSTOMER,
    radius_km: float = 50.0,
) -> DataFrame:
    """Return each unmapped entity with the nearest mapped entity within the radius, if any.

    Entities without valid coordinates are excluded.
    """
    mapped_ids = place_ids(filter_by_customer(mappings, customer_id)).withColumn(
        "mapped", F.lit(True)
    )
    locations = materialize(
        filter_with_place_id(places)
        .filter(has_valid_coordinates(F.col("lat"), F.col("long")))
        .groupBy("place_id")
        .agg(F.min(F.struct("lat", "long")).alias("location"))
        .join(mapped_ids, "place_id", "left")
        .select(F.col("place_id").alias("id"), "location.*", "mapped"),
        "locations",
    )
    unmapped_df = locations.filter(F.col("mapped").isNull())
    nearest_df = find_nearest_site(unmapped_df, locations.filter("mapped"), radius_km)
    result_df = unmapped_df.select("id").join(nearest_df, "id", "left")
    return result_df.toDF("place_id", "nearest_place_id", "distance_km")


def nearest_customer_entity(
    spark: SparkSession,
    data_dir: str,
    customer_id: str = CUSTOMER,
    radius_km: float = 50.0,
) -> DataFrame:
    """Find the nearest entity in a customer's CRM for each entity that is not in it."""
    feeds = Feeds(spark, data_dir)
    return find_nearest_mapped_entity(
        feeds.places, feeds.mappings, customer_id, radius_km
    )
