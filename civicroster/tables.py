"""Schemas, cleaning rules and constraints for the five tables.

Cleaning, validation and loading are all driven by these specs, so adding a column or a rule only
requires a change to this module.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from civicroster.functions.contact import (
    is_reachable,
    normalized_email,
    normalized_phone,
)
from civicroster.functions.numbers import to_int, to_long, to_number
from civicroster.functions.text import (
    empty_if_null,
    is_blank,
    is_non_empty,
    null_if_empty,
    trimmed,
)
from civicroster.functions.times import to_instant

# Audit timestamp used when the caller passes no load time. Fixed so that runs are reproducible.
DEFAULT_LOAD_TIME = datetime(2024, 6, 1, tzinfo=UTC)

# Placeholders for a missing entity name and a missing sync status.
UNKNOWN_ENTITY = "Unknown Entity"
UNKNOWN_STATUS = "unknown"

Rule = Callable[[Column], Column]


def as_text(value: Column) -> Column:
    """Cast to string, so that numeric source ids still join with string ids."""
    return value.cast("string")


def named_or_unknown(name: Column) -> Column:
    """Replace a null or empty name with ``UNKNOWN_ENTITY``. Space-only names are preserved."""
    return F.coalesce(null_if_empty(name), F.lit(UNKNOWN_ENTITY))


def status_or_unknown(status: Column) -> Column:
    """Replace a null status with ``UNKNOWN_STATUS``. Empty strings are preserved."""
    return F.coalesce(status, F.lit(UNKNOWN_STATUS))


def is_named(name: Column) -> Column:
    """Return true unless the name is null, empty or only spaces."""
    return ~is_blank(name)


def is_complete_mapping(customer_id: Column, external_crm_id: Column) -> Column:
    """Return true if neither id is null or empty. Space-only ids are accepted."""
    return is_non_empty(customer_id) & is_non_empty(external_crm_id)


def has_sync_key(contact_id: Column, customer_id: Column) -> Column:
    """Return true if neither id is null. Empty ids are accepted."""
    return contact_id.isNotNull() & customer_id.isNotNull()


@dataclass(frozen=True)
class Field:
    """A column definition. ``rule`` converts the raw string to the stored value.

    An ``audit`` column defaults to the load time when the column is absent from the feed.
    ``max_length`` applies to string columns only.
    """

    name: str
    rule: Rule = as_text
    data_type: DataType = StringType()
    max_length: int = 255
    required: bool = False
    audit: bool = False

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    @property
    def has_rule(self) -> bool:
        """Whether cleaning can change the raw string value."""
        return self.rule is not as_text


@dataclass(frozen=True)
class RowFilter:
    """A predicate over ``columns`` that selects the rows to keep.

    ``keeps`` never returns null and gives the same result before and after cleaning. It can
    therefore run first, so a job that only needs row ids avoids cleaning the other columns.
    """

    keeps: Callable[..., Column]
    columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``links_to_place`` makes ``place_id`` a nullable FK to ``places``."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    row_filter: RowFilter | None = None
    links_to_place: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def text_fields(self) -> list[Field]:
        return [field for field in self.fields if field.is_text]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def label(self) -> Column:
        """The ``table_name`` column for reports that span multiple tables."""
        return F.lit(self.name).alias("table_name")

    @property
    def record_id(self) -> Column:
        """The ``record_id`` column for reports: the table's first column cast to string."""
        return F.col(self.fields[0].name).cast("string").alias("record_id")


_CREATED_AT = Field("created_at", to_instant, TimestampType(), audit=True)
_UPDATED_AT = Field("updated_at", to_instant, TimestampType(), audit=True)

PLACES = TableSpec(
    name="places",
    key=("place_id",),
    fields=(
        Field("place_id"),
        Field("state_abbr", max_length=2),
        Field("lat", to_number, DoubleType()),
        Field("long", to_number, DoubleType()),
        Field("pop_estimate_2022", to_number, DoubleType()),
        Field("place_fips", to_number, DoubleType()),
        Field("sum_lev", to_int, IntegerType()),
        Field("url", trimmed),
        Field("lsadc", to_number, DoubleType()),
        Field("display_name", named_or_unknown),
        Field("parent_id"),
        Field("address"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

TECHSTACKS = TableSpec(
    name="techstacks",
    key=("tech_id",),
    fields=(
        Field("tech_id", to_long, LongType()),
        Field("name", trimmed, required=True),
        Field("place_id"),
        Field("type"),
        _CREATED_AT,
    ),
    row_filter=RowFilter(is_named, ("name",)),
    links_to_place=True,
)

CUSTOMER_MAPPINGS = TableSpec(
    name="customer_mappings",
    key=("mapping_id",),
    fields=(
        Field("mapping_id", to_long, LongType()),
        Field("customer_id", required=True),
        Field("external_crm_id", required=True),
        Field("place_id"),
        Field("account_owner"),
        _CREATED_AT,
    ),
    row_filter=RowFilter(is_complete_mapping, ("customer_id", "external_crm_id")),
    links_to_place=True,
)

CONTACTS = TableSpec(
    name="contacts",
    key=("contact_id",),
    fields=(
        Field("contact_id"),
        Field("place_id"),
        Field("first_name", empty_if_null),
        Field("last_name", empty_if_null),
        Field("emails", normalized_email),
        Field("phone", normalized_phone),
        Field("url", trimmed),
        Field("title", empty_if_null),
        Field("department", empty_if_null),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    row_filter=RowFilter(is_reachable, ("emails", "phone")),
    links_to_place=True,
)

# Sync rows may reference contacts that were never delivered, so the table has no foreign key.
CONTACT_SYNC_STATUS = TableSpec(
    name="contact_sync_status",
    key=("contact_id", "customer_id"),
    fields=(
        Field("contact_id"),
        Field("customer_id", required=True),
        Field("synced_status", status_or_unknown, max_length=50),
        Field("last_synced_at", to_instant, TimestampType()),
    ),
    row_filter=RowFilter(has_sync_key, ("contact_id", "customer_id")),
)

# In load order: places is first because three other tables reference it.
TABLES = (PLACES, TECHSTACKS, CUSTOMER_MAPPINGS, CONTACTS, CONTACT_SYNC_STATUS)


def get_table_spec(name: str) -> TableSpec:
    """Look up a table spec by name."""
    for table in TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"unknown table {name!r}; expected one of {[t.name for t in TABLES]}"
    )
