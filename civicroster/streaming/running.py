"""Read feeds as streams and run streaming queries over the available data or until stopped."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from civicroster.operators.cleaning import clean
from civicroster.sources.feeds import Feeds
from civicroster.sources.folders import literal_path
from civicroster.sources.keyed import KeyedTable
from civicroster.sources.warehouse import Warehouse
from civicroster.tables import CONTACT_SYNC_STATUS, CONTACTS, TECHSTACKS

FILES_PER_BATCH = 1000
# Set this to a trigger interval such as "1 minute" to run streams until they are stopped.
INTERVAL_SETTING = "spark.civicroster.stream.interval"

# Maps each streaming feed to the table spec used to clean it and its source schema.
_FEEDS = {
    "techstacks": (
        TECHSTACKS,
        "tech_id bigint, name string, place_id string, type string",
    ),
    "contact_sync_status": (
        CONTACT_SYNC_STATUS,
        "contact_id string, customer_id string, synced_status string, last_synced_at string",
    ),
    "contact_updates": (
        CONTACTS,
        "contact_id string, place_id string, first_name string, last_name string, emails string, "
        "phone string, url string, title string, department string, created_at string, "
        "updated_at timestamp",
    ),
}

# The default state store keeps all state on the heap; RocksDB keeps it on disk. Changelog
# checkpointing uploads only each micro-batch's changes, and disabling row counts saves a lookup.
_STATE_STORE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader, overriding the 7-day ``maxFileAge`` that skips older files."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def read_cleaned_stream(
    feeds: Feeds, feed: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream cleaned rows from ``<feed>.parquet``, either a single file or a landing directory."""
    table, schema = _FEEDS[feed]
    if not feeds.location(feed).exists():
        raise FileNotFoundError(feeds.location(feed).path)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    path_glob = f"{literal_path(feeds.folder.path)}/{{{feed}.parquet}}"
    return clean(
        create_file_stream_reader(feeds.spark, schema, files_per_batch).parquet(
            path_glob
        ),
        table,
    )


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch`` on each micro-batch with a batch name that is stable across replays."""
    interval = stream.sparkSession.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
        )
        .option("checkpointLocation", warehouse.checkpoint_path(name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_stream(
    stream: DataFrame, warehouse: Warehouse, name: str, target: KeyedTable
) -> None:
    """Merge a stateful stream into ``target``. Each micro-batch emits only its updated keys."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        if target.has_merged(batch):
            # Already merged, but a replayed batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            target.merge(batch_df, batch)

    with _state_store_defaults(stream.sparkSession):
        run_stream(stream, warehouse, name, process_batch)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for state store settings that the session has not set."""
    defaults = {
        f"spark.sql.streaming.stateStore.{key}": value
        for key, value in _STATE_STORE_SETTINGS.items()
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
