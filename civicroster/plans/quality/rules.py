"""Dry runs of the cleaning logic for a single rule, filter or table.

These jobs write nothing. Use them to preview a load or assess the impact of changing a rule.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.contact import normalized_email, normalized_phone
from civicroster.functions.numbers import to_int, to_number
from civicroster.functions.text import empty_if_null, trimmed
from civicroster.functions.times import to_instant
from civicroster.operators.cleaning import cleaned_values, passes_filter, clean_columns
from civicroster.operators.frames import union_all
from civicroster.sources.feeds import Feeds
from civicroster.tables import (
    CONTACT_SYNC_STATUS,
    CONTACTS,
    CUSTOMER_MAPPINGS,
    TABLES,
    TECHSTACKS,
    Rule,
    TableSpec,
    as_text,
    named_or_unknown,
    status_or_unknown,
)


def compute_rule_effects(
    feed: DataFrame, table: TableSpec, rule: Rule
) -> DataFrame | None:
    """Returns raw and cleaned values for the rule's columns, or ``None`` if the feed has none."""
    cleaned_cols = cleaned_values(feed, table)
    comparisons = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.name).cast("string").alias("raw_value"),
            cleaned_cols[field.name].alias("cleaned_value"),
        )
        for field in table.fields
        if field.rule is rule and field.name in cleaned_cols
    ]
    return (
        feed.select(table.label, table.record_id, F.inline(F.array(comparisons)))
        if comparisons
        else None
    )


def _build_rule_report(
    spark: SparkSession,
    data_dir: str,
    rule: Rule,
    tables: tuple[TableSpec, ...] = TABLES,
) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    rule_tables = [
        table for table in tables if any(field.rule is rule for field in table.fields)
    ]
    effects = (
        compute_rule_effects(feeds.raw(table.name), table, rule)
        for table in rule_tables
    )
    reports = [df for df in effects if df is not None]
    if not reports:
        raise ValueError(
            f"no feed in {data_dir} has a column that {rule.__name__} applies to"
        )
    return union_all(reports)


def _read_valid_raw_rows(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    feed = Feeds(spark, data_dir).raw(table.name)
    return feed.filter(passes_filter(feed, table))


def coerce_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows how coordinates, populations and codes are cast to numbers, or null if invalid."""
    return _build_rule_report(spark, data_dir, to_number)


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows how level codes are truncated to integers, or set to null if invalid."""
    return _build_rule_report(spark, data_dir, to_int)


def coerce_id_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows how the sync feed's ids are cast to strings for use as join keys."""
    return _build_rule_report(spark, data_dir, as_text, (CONTACT_SYNC_STATUS,))


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows how raw timestamps are parsed, or set to null if not in ISO format."""
    return _build_rule_report(spark, data_dir, to_instant)


def default_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows which entity names are replaced by the placeholder."""
    return _build_rule_report(spark, data_dir, named_or_unknown)


def fill_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows how null names, titles and departments are replaced with empty strings."""
    return _build_rule_report(spark, data_dir, empty_if_null)


def default_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows which sync statuses are replaced by the placeholder."""
    return _build_rule_report(spark, data_dir, status_or_unknown)


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows how URLs and technology names are trimmed."""
    return _build_rule_report(spark, data_dir, trimmed)


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows how emails are trimmed and lower-cased."""
    return _build_rule_report(spark, data_dir, normalized_email)


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows how phone numbers are reduced to digits and plus signs."""
    return _build_rule_report(spark, data_dir, normalized_phone)


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows each row's audit timestamps, using the load time for columns missing from the feed."""
    feeds = Feeds(spark, data_dir)

    def select_audit_columns(table: TableSpec) -> DataFrame:
        cleaned_df = clean_columns(feeds.raw(table.name), table, feeds.load_time)
        audit_cols = [field.name for field in table.fields if field.audit]
        return cleaned_df.select(table.label, table.record_id, *audit_cols)

    audited_tables = [
        table for table in TABLES if any(field.audit for field in table.fields)
    ]
    return union_all(map(select_audit_columns, audited_tables), fill_missing=True)


def filter_reachable_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the raw contacts that have an email or phone number after normalisation."""
    return _read_valid_raw_rows(spark, data_dir, CONTACTS)


def filter_named_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the raw technology rows with a non-blank name."""
    return _read_valid_raw_rows(spark, data_dir, TECHSTACKS)


def filter_complete_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the raw mappings that have both a customer id and a CRM id."""
    return _read_valid_raw_rows(spark, data_dir, CUSTOMER_MAPPINGS)


def filter_keyed_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the raw sync status records where both ids are non-null."""
    return _read_valid_raw_rows(spark, data_dir, CONTACT_SYNC_STATUS)


def clean_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the cleaned places that a load would write."""
    return Feeds(spark, data_dir).places


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the cleaned contacts that a load would write."""
    return Feeds(spark, data_dir).contacts


def clean_techstacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the cleaned technology rows that a load would write."""
    return Feeds(spark, data_dir).techstacks


def clean_customer_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the cleaned CRM mappings that a load would write."""
    return Feeds(spark, data_dir).mappings


def clean_contact_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the cleaned sync status records that a load would write."""
    return Feeds(spark, data_dir).sync_status
