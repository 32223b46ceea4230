"""Applies a table's cleaning rules to a feed as a filter and a projection, with no shuffle.

To tolerate schema drift, a rule or filter is skipped unless the feed has all of its columns,
matched case-sensitively. Rows are not deduplicated.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicroster.tables import DEFAULT_LOAD_TIME, Field, RowFilter, TableSpec

ColumnResolver = Callable[[str], Column]


def clean(
    feed: DataFrame, table: TableSpec, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Filter and clean the feed's rows for storage. Works on batch and streaming DataFrames."""
    return clean_columns(feed.filter(passes_filter(feed, table)), table, load_time)


def passes_filter(feed: DataFrame, table: TableSpec) -> Column:
    """Return the table's row filter predicate, valid for raw or cleaned rows. Never null."""
    row_filter = table.row_filter
    if row_filter is None or not set(row_filter.columns) <= set(feed.columns):
        return F.lit(True)
    return _filter_condition(row_filter)


def clean_columns(feed: DataFrame, table: TableSpec, load_time: datetime) -> DataFrame:
    """Clean column values without filtering rows. Columns not in the table spec pass through.

    Missing audit columns are added. Nulls in audit columns that the feed supplies are preserved.
    """
    missing_audit_cols = [
        f.name for f in table.fields if f.audit and f.name not in feed.columns
    ]
    cleaned = feed.withColumns(cleaned_values(feed, table))
    return cleaned.select(
        "*", *(F.lit(load_time).alias(name) for name in missing_audit_cols)
    )


def cleaned_values(feed: DataFrame, table: TableSpec) -> dict[str, Column]:
    """Return the cleaning expression for each table column present in the feed.

    Numeric and time columns already of the target type are skipped, making cleaning idempotent.
    """
    source_types = {column.name: column.dataType for column in feed.schema}
    return {
        field.name: _cleaned(field)
        for field in table.fields
        if field.name in source_types
        and (field.is_text or source_types[field.name] != field.data_type)
    }


def is_changed_by_cleaning(
    table: TableSpec, cleaned_cols: Mapping[str, Column]
) -> Column:
    """Return a predicate that is true if any cleaned text value differs from its raw value."""
    cols_with_rules = [
        field.name
        for field in table.text_fields
        if field.has_rule and field.name in cleaned_cols
    ]
    return reduce(
        or_,
        (~cleaned_cols[name].eqNullSafe(F.col(name)) for name in cols_with_rules),
        F.lit(False),
    )


def cleaned_values_mixed(
    table: TableSpec, has_column: ColumnResolver, load_time: datetime
) -> dict[str, Column]:
    """Like :func:`cleaned_values`, for records from files with different schemas.

    The records have every table column as a string, and ``has_column(name)`` indicates per row
    whether the source file contained that column.
    """
    return {
        field.name: F.when(has_column(field.name), _cleaned(field)).otherwise(
            F.lit(load_time if field.audit else None)
        )
        for field in table.fields
        if field.has_rule
    }


def passes_filter_mixed(
    table: TableSpec, has_column: ColumnResolver, raw_value: ColumnResolver
) -> Column:
    """Like :func:`passes_filter`, for mixed schemas. ``raw_value(name)`` is the source value."""
    if table.row_filter is None:
        return F.lit(True)
    filter_cols = table.row_filter.columns
    return ~reduce(and_, map(has_column, filter_cols)) | table.row_filter.keeps(
        *map(raw_value, filter_cols)
    )


# Cache these expressions: they take many JVM calls to build and are the same for every feed.
@cache
def _cleaned(field: Field) -> Column:
    return field.rule(F.col(field.name).cast("string"))


@cache
def _filter_condition(row_filter: RowFilter) -> Column:
    return row_filter.keeps(
        *(F.col(name).cast("string") for name in row_filter.columns)
    )
