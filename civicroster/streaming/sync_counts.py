"""Running counts over the stream of sync reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.contact import is_failure
from civicroster.functions.times import utc_date
from civicroster.operators.frames import cached, not_null
from civicroster.operators.merging import SYNC_PRECEDENCE, current_sync_status
from civicroster.sources.feeds import Feeds
from civicroster.sources.keyed import KeyedTable
from civicroster.sources.warehouse import Warehouse
from civicroster.streaming.running import read_cleaned_stream, merge_stream, run_stream
from civicroster.tables import CONTACT_SYNC_STATUS


def count_by_status(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain contact counts per customer and current sync status.

    For each contact-customer pair in a micro-batch, decrement its old status and increment its new
    one. Counts are merged before statuses to keep replays idempotent: either the counts have
    already been merged, or the stored statuses are still unchanged.
    """
    key = ["customer_id", "synced_status"]
    state_table = warehouse.table("streamed_sync_status", CONTACT_SYNC_STATUS.schema)
    statuses = KeyedTable(state_table, CONTACT_SYNC_STATUS.key, current_sync_status)
    schema = "customer_id string, synced_status string, contacts bigint"
    counts = KeyedTable.of_sums(warehouse.table("sync_state_counts", schema), key)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(current_sync_status(batch_df)) as incoming_df:
            counts.merge(
                _compute_status_deltas(statuses.lookup(incoming_df), incoming_df), batch
            )
            statuses.merge(incoming_df, batch)

    run_stream(reports, warehouse, "sync_state_counts", process_batch)
    return counts.read()


def _compute_status_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return ``contacts`` deltas per incoming key: -1 for its old status and +1 for its new one."""
    join_keys = list(CONTACT_SYNC_STATUS.key)
    report = F.struct(*SYNC_PRECEDENCE)
    joined_df = incoming_df.select(*join_keys, report.alias("arrived")).join(
        existing_df.select(*join_keys, report.alias("stored")), join_keys, "left"
    )
    deltas = [
        F.struct(
            record["synced_status"].alias("synced_status"),
            F.lit(delta).alias("contacts"),
        )
        for record, delta in (
            (F.col("stored"), -1),
            (F.greatest("stored", "arrived"), 1),
        )
    ]
    return not_null(joined_df.select("customer_id", F.inline(F.array(deltas))))


def count_by_day(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain counts of distinct reports and failures per customer and UTC event date."""
    key = ["customer_id", "sync_day"]
    schema = "customer_id string, sync_day date, reports bigint, failures bigint"
    counts = KeyedTable.of_sums(warehouse.table("sync_daily_counts", schema), key)
    increments = deduplicate_stream(not_null(reports, "last_synced_at")).select(
        "customer_id",
        utc_date(F.col("last_synced_at")).alias("sync_day"),
        F.lit(1).alias("reports"),
        is_failure(F.col("synced_status")).cast("int").alias("failures"),
    )
    merge_stream(increments, warehouse, "sync_daily_counts", counts)
    return counts.read()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its first and last batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def stream_sync_state_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain running counts of each customer's contacts by current sync status."""
    reports = read_cleaned_stream(Feeds(spark, data_dir), "contact_sync_status")
    return count_by_status(reports, Warehouse(spark, target))


def stream_sync_daily_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count sync reports and failures per customer and day, ignoring duplicate reports."""
    reports = read_cleaned_stream(Feeds(spark, data_dir), "contact_sync_status")
    return count_by_day(reports, Warehouse(spark, target))
