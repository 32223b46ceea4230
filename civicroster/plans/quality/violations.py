"""Finds violations of the declared table constraints.

The first five jobs report on every table that a constraint applies to. The other five return the
full violating rows of a single table, so they can be sent back to the data provider.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import row_digest
from civicroster.operators.cleaning import passes_filter
from civicroster.operators.constraints import (
    has_overlong_text,
    key_violations,
    lacks_required_value,
    orphans,
    stored_length,
)
from civicroster.operators.frames import count_rows, union_all
from civicroster.operators.joins import skew_join
from civicroster.sources.feeds import Feeds
from civicroster.tables import CONTACT_SYNC_STATUS, TABLES, TableSpec, get_table_spec


def find_key_violations(feed: DataFrame, table: TableSpec) -> DataFrame:
    """Finds null and duplicate keys among the raw rows that pass the cleaning filter.

    ``variants`` is the number of distinct rows per key, so 1 means exact duplicates. Keys are
    counted using only the key column, and full rows are compared only for violating keys.
    """
    # Wrap the key in an array to make the join null-safe, so rows with null keys also match.
    valid_df = feed.filter(passes_filter(feed, table)).withColumn(
        "_key", F.array(table.record_id)
    )
    key = F.col("_key")[0]
    row_count = F.col("row_count")
    invalid_keys = count_rows(valid_df, ["_key"], "row_count").filter(
        (row_count > 1) | key.isNull()
    )
    return (
        skew_join(valid_df, invalid_keys, "_key")
        .groupBy(key.alias("key_value"), row_count)
        .agg(F.count_distinct(row_digest(*feed.columns)).alias("variants"))
    )


def find_duplicate_sync_keys(sync_status: DataFrame) -> DataFrame:
    """Finds duplicate (contact, customer) keys, with distinct status counts and sync time range."""
    return (
        sync_status.groupBy(*CONTACT_SYNC_STATUS.key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("synced_status").alias("statuses"),
            F.min("last_synced_at").alias("first_synced_at"),
            F.max("last_synced_at").alias("last_synced_at"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_null_violations(feed: DataFrame, table: TableSpec) -> DataFrame:
    """Returns one row for each null value in a required column."""
    null_cols = [
        F.when(F.isnull(field.name), field.name)
        for field in table.fields
        if field.required
    ]
    column_name = F.explode(F.array_compact(F.array(null_cols))).alias("column_name")
    return feed.filter(lacks_required_value(table)).select(column_name, table.record_id)


def find_length_violations(df: DataFrame, table: TableSpec) -> DataFrame:
    """Returns one row for each string that exceeds its column's maximum length."""
    length_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            table.record_id,
            stored_length(field.name).alias("text_length"),
            F.lit(field.max_length).alias("max_length"),
        )
        for field in table.text_fields
    ]
    lengths = df.filter(has_overlong_text(table)).select(
        F.inline(F.array(length_structs))
    )
    return lengths.filter(F.col("text_length") > F.col("max_length"))


def _check_tables(
    tables: list[TableSpec], check: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    return union_all(check(table).select(table.label, "*") for table in tables)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds null and duplicate single-column keys, separating exact duplicates from conflicts."""
    feeds = Feeds(spark, data_dir)
    tables = [table for table in TABLES if len(table.key) == 1]
    return _check_tables(
        tables, lambda table: find_key_violations(feeds.raw(table.name), table)
    )


def check_sync_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds the (contact, customer) pairs that violate the sync table's composite key."""
    return find_duplicate_sync_keys(Feeds(spark, data_dir).sync_status)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the contacts, technologies and mappings that reference a nonexistent entity."""
    feeds = Feeds(spark, data_dir)
    places = feeds.places
    return _check_tables(
        [table for table in TABLES if table.links_to_place],
        lambda table: orphans(
            feeds.read(table).select(table.record_id, "place_id"), places
        ),
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the null values in required columns of the raw feeds."""
    feeds = Feeds(spark, data_dir)
    tables = [
        table for table in TABLES if any(field.required for field in table.fields)
    ]
    return _check_tables(
        tables, lambda table: find_null_violations(feeds.raw(table.name), table)
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the cleaned strings that exceed their column's maximum length."""
    feeds = Feeds(spark, data_dir)
    return _check_tables(
        list(TABLES), lambda table: find_length_violations(feeds.read(table), table)
    )


def check_primary_key(
    spark: SparkSession, data_dir: str, table: str = "places"
) -> DataFrame:
    """Returns one table's cleaned rows with a null or duplicate key."""
    spec = get_table_spec(table)
    return key_violations(Feeds(spark, data_dir).read(spec), spec)


def check_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the cleaned sync status records with a duplicate (contact, customer) key."""
    return key_violations(Feeds(spark, data_dir).sync_status, CONTACT_SYNC_STATUS)


def check_foreign_key(
    spark: SparkSession, data_dir: str, table: str = "contacts"
) -> DataFrame:
    """Returns one table's cleaned rows that reference a nonexistent entity."""
    feeds = Feeds(spark, data_dir)
    return orphans(feeds.read(get_table_spec(table)), feeds.places)


def check_not_null(
    spark: SparkSession, data_dir: str, table: str = "customer_mappings"
) -> DataFrame:
    """Returns one table's raw rows with a null in a required column."""
    return (
        Feeds(spark, data_dir)
        .raw(table)
        .filter(lacks_required_value(get_table_spec(table)))
    )


def check_max_length(
    spark: SparkSession, data_dir: str, table: str = "contacts"
) -> DataFrame:
    """Returns one table's cleaned rows where a string exceeds its column's maximum length."""
    spec = get_table_spec(table)
    return Feeds(spark, data_dir).read(spec).filter(has_overlong_text(spec))
