"""Exports each customer's mapped entities as CSV files, partitioned by customer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.operators.frames import not_null
from civicroster.plans.search.standard import mapped_entities
from civicroster.sources.feeds import Feeds
from civicroster.sources.folders import literal_path
from civicroster.sources.versioned import publish_version, staging_folder
from civicroster.sources.warehouse import Warehouse

# Escape quotes by doubling them, as spreadsheets and CRM importers expect, and preserve leading
# and trailing whitespace.
EXTRACT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ROWS_PER_FILE = 1_000_000


def write_extracts(
    places: DataFrame, mappings: DataFrame, techstacks: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Writes the extracts, then their manifest, and returns the manifest.

    Each run is published as ``customer_extracts/version=N``, containing
    ``extracts/folder=<folder>/*.csv`` and ``manifest``. It atomically replaces the previous version
    once complete. The manifest lists each customer's ``folder``, with counts computed from the
    written files.
    """
    spark = warehouse.spark
    root = warehouse.folder / "customer_extracts"
    staging = staging_folder(root)
    mappings = not_null(mappings, "customer_id")
    folder = _folder_name(F.col("customer_id"))

    extracts = mapped_entities(places, mappings, techstacks).withColumn(
        "folder", folder
    )
    extracts = extracts.drop("customer_id")
    # Rebalance so that small customers get a single file and large ones are split across tasks.
    writer = (
        extracts.hint("rebalance", "folder")
        .write.partitionBy("folder")
        .options(**EXTRACT_CSV_OPTIONS)
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(f"{staging.path}/extracts")

    reader = spark.read.schema(extracts.schema).options(**EXTRACT_CSV_OPTIONS)
    counts = (
        reader.csv(literal_path(f"{staging.path}/extracts"))
        .groupBy("folder")
        .agg(
            F.count("*").alias("extract_rows"),
            F.count_distinct(_restore_empty_string("place_id")).alias("entities"),
            F.count_distinct("external_crm_id").alias("crm_accounts"),
            F.count_if(F.col("technologies").isNull()).alias(
                "rows_without_technologies"
            ),
        )
    )
    customers = mappings.select("customer_id").distinct().withColumn("folder", folder)
    manifest = customers.join(counts, "folder")
    manifest.write.parquet(f"{staging.path}/manifest")

    published = publish_version(root, staging)
    return spark.read.schema(manifest.schema).parquet(
        literal_path(f"{published.path}/manifest")
    )


def _folder_name(customer_id: Column) -> Column:
    """Builds a filesystem-safe name, with a hash so ids differing only in case do not collide."""
    prefix = F.substring(F.regexp_replace(customer_id, "[^A-Za-z0-9]", "_"), 1, 40)
    return F.concat_ws("-", prefix, F.substring(F.sha2(customer_id, 256), 1, 24))


def _restore_empty_string(column_name: str) -> Column:
    """Converts nulls back to empty strings, which the CSV reader parses as null."""
    return F.coalesce(column_name, F.lit(""))


def export_customer_extracts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Writes each customer's mapped entities to a separate folder and returns the manifest."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, target)
    return write_extracts(
        feeds.places, feeds.mappings, feeds.techstacks, warehouse
    ).drop("folder")
