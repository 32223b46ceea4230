"""Streaming jobs that upsert contact updates and generate saved search alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.operators.entities import place_ids
from civicroster.operators.frames import cached, not_null, union_all
from civicroster.operators.joins import with_membership
from civicroster.plans.loading.guarded import quarantine_of
from civicroster.plans.loading.merges import upsert
from civicroster.plans.search.saved import SavedSearches
from civicroster.sources.feeds import Feeds
from civicroster.sources.keyed import KeyedTable
from civicroster.sources.warehouse import Warehouse
from civicroster.streaming.running import read_cleaned_stream, run_stream
from civicroster.tables import CONTACTS, PLACES


def upsert_contact_stream(
    updates: DataFrame, places: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert a stream of cleaned updates into the contacts table and return the table.

    Updates with a null contact ID or an unknown place are quarantined with a rejection reason.
    """
    rejection_reason = F.when(F.col("contact_id").isNull(), "null_key").when(
        F.col("place_id").isNotNull() & ~F.col("known"), "unknown_place"
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        flagged_df = with_membership(batch_df, place_ids(places), "place_id", "known")
        with cached(
            flagged_df.withColumn("reason", rejection_reason).drop("known")
        ) as checked_df:
            quarantine_of(warehouse, CONTACTS).append(
                not_null(checked_df, "reason"), batch
            )
            upsert(
                checked_df.filter(F.isnull("reason")).drop("reason"),
                CONTACTS,
                warehouse,
                batch,
            )

    run_stream(updates, warehouse, "contact_upserts", process_batch)
    return warehouse.read(CONTACTS)


def upsert_search_alerts(
    updates: DataFrame, searches: SavedSearches, warehouse: Warehouse
) -> DataFrame:
    """Upsert one alert per saved search and matching contact, keeping the earliest match time."""
    key = ["search_id", "contact_id"]
    schema = "search_id bigint, contact_id string, first_matched_at timestamp"
    alerts = KeyedTable(
        warehouse.table("alerts", schema),
        key,
        lambda df: df.groupBy(key).agg(
            F.min("first_matched_at").alias("first_matched_at")
        ),
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        matched_at = F.col("updated_at").alias("first_matched_at")
        alerts.merge(searches.matches(batch_df).select(*key, matched_at), batch)

    run_stream(updates, warehouse, "search_alerts", process_batch)
    return alerts.read()


def stream_contact_upserts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the contacts table from a stream of updates, quarantining invalid records.

    A place is known if it exists in the places feed or the target warehouse.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, target)
    places = union_all(
        df.select("place_id") for df in (feeds.places, warehouse.read(PLACES))
    )
    return upsert_contact_stream(
        read_cleaned_stream(feeds, "contact_updates"), places, warehouse
    )


def stream_search_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Generate one alert per saved search and contact when an incoming update matches."""
    feeds = Feeds(spark, data_dir)
    searches = SavedSearches(
        feeds.raw("saved_searches"), feeds.places, feeds.techstacks
    )
    updates = read_cleaned_stream(feeds, "contact_updates")
    return upsert_search_alerts(updates, searches, Warehouse(spark, target))
