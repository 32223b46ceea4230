"""Merges incremental deliveries into the tables used by searches and into a history table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.operators.entities import filter_with_place_id, place_ids
from civicroster.operators.frames import not_null
from civicroster.operators.merging import greatest_per_key, highest_ranked
from civicroster.operators.timeline import versions
from civicroster.plans.search.standard import standard_searches
from civicroster.sources.concurrency import side_by_side
from civicroster.sources.feeds import Feeds
from civicroster.sources.keyed import KeyedTable
from civicroster.sources.scratch import materialize
from civicroster.sources.warehouse import Warehouse
from civicroster.tables import (
    CONTACT_SYNC_STATUS,
    CONTACTS,
    CUSTOMER_MAPPINGS,
    DEFAULT_LOAD_TIME,
    PLACES,
    TECHSTACKS,
    TableSpec,
)


def upsert(
    updates: DataFrame, table: TableSpec, warehouse: Warehouse, batch: str | None = None
) -> None:
    """Upserts cleaned contact or place updates into their table.

    Updates take precedence over loaded rows, and the latest update wins. The merge is idempotent
    and independent of delivery order. Updates with a null key are dropped.
    """
    valid_updates = not_null(updates, *table.key)
    warehouse.keyed(table).merge(
        valid_updates.withColumn("origin", F.lit("inserted")), batch
    )


class PlaceHistory:
    """SCD Type 2 history of each entity's name, population and parent.

    Observations are stored alongside the versions to handle late-arriving updates. An update can
    fall between two identical observations that were collapsed into one version, and the versions
    alone would not show that the values later reverted. Each merge writes a new revision of the
    affected entities' versions.
    """

    TRACKED = ("entity_name", "population", "parent_id")

    def __init__(self, warehouse: Warehouse):
        tracked_ddl = "entity_name string, population double, parent_id string"
        validity_ddl = "valid_from timestamp, valid_to timestamp"
        schema = f"place_id string, version int, {tracked_ddl}, {validity_ddl}, revision bigint"
        self._versions = KeyedTable(
            warehouse.table("place_history", schema),
            ["place_id"],
            lambda df: highest_ranked(df, "place_id", "revision"),
        )
        self._observations = KeyedTable(
            warehouse.table(
                "place_observations",
                f"place_id string, seen_at timestamp, {tracked_ddl}",
            ),
            ["place_id"],
            lambda df: greatest_per_key(df, ["place_id", "seen_at"], self.TRACKED),
        )

    def start_from(self, places: DataFrame) -> None:
        """Records cleaned places as the initial snapshot, ordered before all updates."""
        self._observe(
            places.withColumn("updated_at", F.lit(None).cast("timestamp_ltz"))
        )

    def merge(self, updates: DataFrame) -> None:
        """Merges cleaned updates by event time, however late. Skips rows with no timestamp."""
        self._observe(not_null(updates, "updated_at"))

    def exists(self) -> bool:
        return self._versions.table.exists()

    def read(self) -> DataFrame:
        return self._versions.read().drop("revision")

    def _observe(self, places: DataFrame) -> None:
        """Stores the observations and recomputes versions for the affected entities only."""
        self._observations.merge(
            filter_with_place_id(places).select(
                "place_id",
                F.col("updated_at").alias("seen_at"),
                F.col("display_name").alias("entity_name"),
                F.col("pop_estimate_2022").alias("population"),
                "parent_id",
            )
        )
        observations = materialize(self._observations.lookup(place_ids(places)), "seen")
        rebuilt_versions = versions(observations, "place_id", "seen_at", self.TRACKED)
        new_revision = rebuilt_versions.withColumn(
            "revision", F.lit(self._versions.merge_count())
        )
        self._versions.merge(materialize(new_revision, "versions"))


def upsert_contacts(
    spark: SparkSession, data_dir: str, target: str | None = None, compact: bool = False
) -> DataFrame:
    """Upserts contact updates into the contacts table, leaving one current row per contact.

    The table is initialised from the contacts feed if it does not exist. With ``compact``, the data
    files are also rewritten to hold one row per contact.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, target)
    contacts = warehouse.keyed(CONTACTS)
    if not contacts.table.exists():
        contacts.merge(feeds.contacts)
    upsert(feeds.contact_updates, CONTACTS, warehouse)
    if compact:
        contacts.compact()
    return contacts.read()


def upsert_sync_status(
    spark: SparkSession, data_dir: str, target: str | None = None, compact: bool = False
) -> DataFrame:
    """Upserts sync status records, leaving one current row per contact and customer.

    With ``compact``, the data files are also rewritten to hold one row per key.
    """
    table = Warehouse(spark, target).keyed(CONTACT_SYNC_STATUS)
    table.merge(Feeds(spark, data_dir).sync_status)
    if compact:
        table.compact()
    return table.read()


def merge_place_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merges the entity updates into a history of names, populations and parents."""
    feeds = Feeds(spark, data_dir)
    history = PlaceHistory(Warehouse(spark, target))
    if not history.exists():
        history.start_from(feeds.places)
    history.merge(feeds.place_updates)
    return history.read()


def merge_then_search(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Upserts the place and contact updates, then runs the standard searches on the warehouse.

    Missing tables are loaded from their feeds first. The searches do not run if any step fails.
    """
    feeds = Feeds(spark, data_dir, load_time)
    warehouse = Warehouse(spark, target)
    updates = {PLACES: feeds.place_updates, CONTACTS: feeds.contact_updates}

    def load_and_upsert(table: TableSpec) -> None:
        if not warehouse.has_table(table.name):
            warehouse.write(table, feeds.read(table))
        if table in updates:
            upsert(updates[table], table, warehouse)

    side_by_side(
        spark, load_and_upsert, [PLACES, TECHSTACKS, CUSTOMER_MAPPINGS, CONTACTS]
    )
    return standard_searches(warehouse)
