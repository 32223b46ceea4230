"""Match contact changes with the sync reports that confirm them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicroster.functions.times import period_index, shift_timestamp
from civicroster.operators.frames import cached, not_null, union_all
from civicroster.operators.joins import skew_join
from civicroster.operators.timeline import aggregate_future_events
from civicroster.sources.feeds import Feeds
from civicroster.sources.keyed import KeyedTable
from civicroster.sources.warehouse import Warehouse
from civicroster.streaming.running import read_cleaned_stream, run_stream

DEADLINE = timedelta(hours=168)

_CHANGE_KEY_COLUMNS = ["contact_id", "updated_at"]
_CONTACT_WEEK_COLUMNS = ["contact_id", "week"]


def sync_events(updates: DataFrame, reports: DataFrame) -> DataFrame:
    """Union contact changes and successful syncs. Change events have a null ``customer_id``."""
    changes = updates.select("contact_id", F.col("updated_at").alias("at"))
    syncs = reports.filter(F.col("synced_status") == "synced").select(
        "contact_id", F.col("last_synced_at").alias("at"), "customer_id"
    )
    events = not_null(changes).unionByName(not_null(syncs), allowMissingColumns=True)
    return events.withColumn("week", period_index(F.col("at"), DEADLINE))


def compute_confirmations(changes: DataFrame, syncs: DataFrame) -> DataFrame:
    """Return each distinct change's first sync time and synced customer count within the deadline.

    Both values are running aggregates over the contact's timeline. This avoids joining changes to
    syncs or customers, which would be quadratic for a contact with many events.
    """
    sync_times = syncs.select("contact_id", "at", F.col("at").alias("next_sync"))
    events = union_all(
        [sync_times, _build_confirmation_deltas(syncs)], fill_missing=True
    )
    aggregates = {"next_sync": F.min, "customers": F.sum}
    within_deadline = F.col("next_sync") <= shift_timestamp(F.col("at"), DEADLINE)
    return aggregate_future_events(
        changes, events, "contact_id", "at", aggregates
    ).select(
        "contact_id",
        F.col("at").alias("updated_at"),
        F.when(within_deadline, F.col("next_sync")).alias("first_synced_at"),
        F.coalesce("customers", F.lit(0)).alias("customers"),
    )


def _build_confirmation_deltas(syncs: DataFrame) -> DataFrame:
    """Build ``customers`` deltas whose sum from a change onward counts its confirming customers.

    A customer's syncs in one week confirm changes in the interval from ``DEADLINE`` before the
    first sync through the last sync. Each interval emits +1 at its end and -1 just before its
    start, and is clipped so that it does not overlap the customer's previous interval.
    """
    week_window = Window.partitionBy("contact_id", "customer_id").orderBy("week")
    exclusive_start = shift_timestamp(
        F.col("first"), -DEADLINE - timedelta(microseconds=1)
    )
    deltas = [
        F.struct(F.col(boundary).alias("at"), F.lit(delta).alias("customers"))
        for boundary, delta in (("last", 1), ("before", -1))
    ]
    return (
        syncs.groupBy("contact_id", "customer_id", "week")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumn(
            "before", F.greatest(exclusive_start, F.lag("last").over(week_window))
        )
        .select("contact_id", F.inline(F.array(deltas)))
    )


def track_confirmations(
    updates: DataFrame, reports: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Maintain one confirmation row per change, allowing unbounded lag between the two streams.

    The event log is bucketed by week. Each micro-batch reads its own and adjacent weeks, and
    recomputes only the changes its events can affect. Events can only add confirmations, so results
    are merged by keeping the earliest sync time and the highest customer count.
    """
    schema = "contact_id string, at timestamp, customer_id string, week bigint"
    event_log = KeyedTable(
        warehouse.table("sync_events", schema),
        _CONTACT_WEEK_COLUMNS,
        lambda df: df.distinct(),
        part=F.col("week"),
    )
    results = KeyedTable(
        warehouse.table(
            "change_confirmations",
            "contact_id string, updated_at timestamp, first_synced_at timestamp, customers bigint",
        ),
        _CHANGE_KEY_COLUMNS,
        lambda df: df.groupBy(_CHANGE_KEY_COLUMNS).agg(
            F.min("first_synced_at").alias("first_synced_at"),
            F.max("customers").alias("customers"),
        ),
    )
    is_change = F.col("customer_id").isNull()

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df):
            event_log.merge(batch_df, batch)
            lookup_weeks = F.explode(F.sequence(F.col("week") - 1, F.col("week") + 1))
            with cached(
                event_log.lookup(batch_df.withColumn("week", lookup_weeks))
            ) as events:
                affected_df = _filter_to_contact_weeks(
                    _explode_deadline_weeks(events.filter(is_change)), batch_df
                )
                changes = affected_df.drop("week").distinct()
                with cached(changes):
                    results.merge(
                        compute_confirmations(changes, events.filter(~is_change)), batch
                    )

    run_stream(sync_events(updates, reports), warehouse, "sync_delay", process_batch)
    return results.read()


def _explode_deadline_weeks(changes: DataFrame) -> DataFrame:
    """Explode each change into one row for each of the two weeks its deadline window overlaps."""
    week = period_index(F.col("at"), DEADLINE)
    return changes.select(
        "contact_id", "at", F.explode(F.array(week, week + 1)).alias("week")
    )


def _filter_to_contact_weeks(events: DataFrame, keys_df: DataFrame) -> DataFrame:
    return skew_join(
        events,
        keys_df.select(_CONTACT_WEEK_COLUMNS).distinct(),
        _CONTACT_WEEK_COLUMNS,
        "left_semi",
    )


def stream_update_to_sync_delay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track which contact changes sync to a CRM within a week, when, and for how many customers."""
    updates = read_cleaned_stream(Feeds(spark, data_dir), "contact_updates")
    reports = read_cleaned_stream(Feeds(spark, data_dir), "contact_sync_status")
    return track_confirmations(updates, reports, Warehouse(spark, target))
