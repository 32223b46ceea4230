"""Reports on the status of contact syncs to customer CRMs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.contact import is_failure
from civicroster.functions.text import normalize_text
from civicroster.operators.cleaning import passes_filter
from civicroster.operators.entities import customer_places, place_contacts
from civicroster.operators.frames import count_rows
from civicroster.operators.joins import salted_join, skew_join
from civicroster.operators.merging import current_sync_status
from civicroster.sources.feeds import Feeds
from civicroster.sources.scratch import materialize
from civicroster.tables import CONTACTS

STALE_BEFORE = datetime(2024, 5, 1, tzinfo=UTC)

_SYNC_KEY_COLUMNS = ["contact_id", "customer_id"]


def find_unsynced_contacts(
    contacts: DataFrame, mappings: DataFrame, sync_status: DataFrame
) -> DataFrame:
    """Return contacts at each customer's mapped entities whose current status is not ``synced``."""
    return (
        salted_join(place_contacts(contacts), customer_places(mappings), "place_id")
        .select(_SYNC_KEY_COLUMNS)
        .distinct()
        .join(current_sync_status(sync_status), _SYNC_KEY_COLUMNS, "left")
        .filter(~F.col("synced_status").eqNullSafe("synced"))
        .select("customer_id", "contact_id", "synced_status", "last_synced_at")
    )


def summarize_sync_health(
    sync_status: DataFrame, stale_before: datetime = STALE_BEFORE
) -> DataFrame:
    """Count each customer's contacts by current status. Syncs with no valid timestamp are stale."""
    status = F.col("synced_status")
    synced_at = F.col("last_synced_at")
    is_synced = normalize_text(status) == "synced"
    return (
        current_sync_status(sync_status)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("contacts"),
            F.count_if(is_synced).alias("synced"),
            F.count_if(is_failure(status)).alias("failed"),
            F.count_if(
                is_synced & (synced_at.isNull() | (synced_at < stale_before))
            ).alias("stale"),
            (F.count_if(is_synced) / F.count("*")).alias("synced_share"),
            F.max(synced_at).alias("last_synced_at"),
        )
    )


def find_orphaned_syncs(
    sync_status: DataFrame, raw_contacts: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return sync pairs that have no reachable contact at an entity mapped by the customer.

    Takes raw contacts to distinguish unknown contacts from those dropped by cleaning. Each pair is
    first checked against one of its contact's places. Other places are checked only if that fails,
    without building the cross product of the contact's places and customers.
    """
    is_reachable = passes_filter(raw_contacts, CONTACTS)
    mapped_places = customer_places(mappings)
    contact_places = raw_contacts.select(
        "contact_id",
        is_reachable.alias("reachable"),
        F.when(is_reachable, F.col("place_id")).alias("place_id"),
    )
    known_contacts = contact_places.groupBy("contact_id").agg(
        F.bool_or("reachable").alias("reachable"),
        F.min("place_id").alias("place_id"),
        (F.min("place_id") != F.max("place_id")).alias("has_others"),
    )
    pairs = skew_join(
        count_rows(sync_status, _SYNC_KEY_COLUMNS, "sync_rows"),
        known_contacts,
        "contact_id",
        "left",
    )
    unmapped = skew_join(pairs, mapped_places, ["place_id", "customer_id"], "left_anti")
    orphan_candidates = materialize(unmapped, "syncs")

    multi_place_contacts = (
        orphan_candidates.filter("has_others").select("contact_id").distinct()
    )
    places_to_recheck = place_contacts(
        skew_join(contact_places, multi_place_contacts, "contact_id", "left_semi")
    )
    matched_pairs = (
        skew_join(places_to_recheck, mapped_places, "place_id")
        .select(_SYNC_KEY_COLUMNS)
        .distinct()
    )
    problem = (
        F.when(F.col("reachable").isNull(), "unknown_contact")
        .when(~F.col("reachable"), "dropped_contact")
        .otherwise("unmapped_entity")
    )
    orphans = orphan_candidates.join(matched_pairs, _SYNC_KEY_COLUMNS, "left_anti")
    return orphans.select(*_SYNC_KEY_COLUMNS, problem.alias("problem"), "sync_rows")


def sync_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contacts at each customer's mapped entities that are not synced to its CRM."""
    feeds = Feeds(spark, data_dir)
    return find_unsynced_contacts(feeds.contacts, feeds.mappings, feeds.sync_status)


def sync_health_by_customer(
    spark: SparkSession, data_dir: str, stale_before: datetime = STALE_BEFORE
) -> DataFrame:
    """Count the currently synced, failed and stale contacts for each customer."""
    return summarize_sync_health(Feeds(spark, data_dir).sync_status, stale_before)


def sync_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sync table, which has no foreign key, with the contacts and mappings."""
    feeds = Feeds(spark, data_dir)
    return find_orphaned_syncs(feeds.sync_status, feeds.raw("contacts"), feeds.mappings)
