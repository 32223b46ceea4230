"""Loads one feed into its typed table."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicroster.operators.cleaning import passes_filter, clean_columns
from civicroster.sources.csv_files import CsvFiles
from civicroster.sources.database import Database
from civicroster.sources.feeds import Feeds
from civicroster.sources.warehouse import Warehouse
from civicroster.tables import (
    CONTACT_SYNC_STATUS,
    CONTACTS,
    CUSTOMER_MAPPINGS,
    DEFAULT_LOAD_TIME,
    PLACES,
    TECHSTACKS,
    TableSpec,
    get_table_spec,
)

log = logging.getLogger(__name__)

Target = Warehouse | Database


class UnusableFeedError(Exception):
    """Raised when a table's feed is missing or all of its files were rejected."""

    def __init__(self, table: TableSpec, reason: str):
        super().__init__(f"{table.name} was left as it is: {reason}")
        self.table = table


def require_usable_feed(files: CsvFiles, table: TableSpec) -> None:
    """Raises :class:`UnusableFeedError` if the table has input files and all were rejected."""
    rejected_paths = [file.path for file in files.refused(table)]
    if rejected_paths and not files.accepted(table):
        raise UnusableFeedError(
            table, f"all its files were refused: {', '.join(rejected_paths)}"
        )


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a feed load. ``rows_read`` excludes malformed records."""

    rows_malformed: int = 0
    rows_read: int = 0
    rows_stored: int = 0

    @property
    def rows_removed(self) -> int:
        return self.rows_read - self.rows_stored


def load_feed(
    feed: DataFrame | CsvFiles,
    table: TableSpec,
    target: Target,
    mode: str = "append",
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> LoadCounts:
    """Cleans a DataFrame or CSV feed and writes it to the target, matching columns by name.

    The table is created if it does not exist. Counts are collected during the write, and are zero
    if ``ignore`` mode skips it. Overwriting from CSV requires at least one accepted file: with no
    files the table is left unchanged, and if all were rejected :class:`UnusableFeedError` is
    raised.
    """
    if isinstance(feed, CsvFiles):
        if mode == "overwrite":
            require_usable_feed(feed, table)
        if mode in ("append", "overwrite") and not feed.accepted(table):
            mode = "ignore"
        records = feed.judged_records(table, load_time).drop("file_path", "rewritten")
    else:
        flags = {"well_formed": F.lit(True), "kept": passes_filter(feed, table)}
        records = clean_columns(feed, table, load_time).withColumns(flags)

    metrics = [
        F.count_if(~F.col("well_formed")).alias("rows_malformed"),
        F.count_if("well_formed").alias("rows_read"),
        F.count_if("kept").alias("rows_stored"),
    ]
    observation = Observation()
    observed_df = records.observe(observation, *metrics)
    if not target.write(
        table, observed_df.filter("kept").drop("well_formed", "kept"), mode
    ):
        log.info("%s: exists and is left as it is", table.name)
        return LoadCounts()

    counts = LoadCounts(**observation.get)
    log.info(
        "%s: %d malformed, %d read, %d removed, %d stored",
        table.name,
        counts.rows_malformed,
        counts.rows_read,
        counts.rows_removed,
        counts.rows_stored,
    )
    return counts


def _load_and_read(feeds: Feeds, table: TableSpec, target: str | None) -> DataFrame:
    warehouse = Warehouse(feeds.spark, target)
    load_feed(feeds.delivered(table), table, warehouse, load_time=feeds.load_time)
    return warehouse.read(table)


def load_places(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Casts numeric columns, fills in missing names and appends the entity feed to ``places``."""
    return _load_and_read(Feeds(spark, data_dir, load_time), PLACES, target)


def load_techstacks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Trims technology names and appends the rows with a non-blank name to ``techstacks``."""
    return _load_and_read(Feeds(spark, data_dir, load_time), TECHSTACKS, target)


def load_customer_mappings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Drops mappings missing a customer or CRM id and appends the rest to ``customer_mappings``."""
    return _load_and_read(Feeds(spark, data_dir, load_time), CUSTOMER_MAPPINGS, target)


def load_contacts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Normalises emails and phones, and appends the rows that have either to ``contacts``."""
    return _load_and_read(Feeds(spark, data_dir, load_time), CONTACTS, target)


def load_contact_sync_status(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Appends the sync status records that have both ids, including those for unknown contacts."""
    return _load_and_read(
        Feeds(spark, data_dir, load_time), CONTACT_SYNC_STATUS, target
    )


def typed_table_load(
    spark: SparkSession,
    data_dir: str,
    table: str = "contacts",
    feeds: str = "contacts,contact_updates",
    target: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Appends a comma-separated list of feeds, whose schemas may differ, to one typed table."""
    spec = get_table_spec(table)
    warehouse = Warehouse(spark, target)
    for feed_name in feeds.split(","):
        load_feed(
            Feeds(spark, data_dir).raw(feed_name), spec, warehouse, load_time=load_time
        )
    return warehouse.read(spec)
