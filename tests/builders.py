"""Builders for small test inputs: DataFrames, raw feed directories and source files."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.operators.frames import create_report_df

_PLACE_COLUMNS = (
    "place_id state_abbr lat long pop_estimate_2022 place_fips sum_lev url lsadc display_name "
    "parent_id address"
)
_CONTACT_COLUMNS = "contact_id place_id first_name last_name emails phone url title department created_at"
FEED_COLUMNS = {
    "places": _PLACE_COLUMNS,
    "place_updates": f"{_PLACE_COLUMNS} updated_at",
    "contacts": _CONTACT_COLUMNS,
    "contact_updates": f"{_CONTACT_COLUMNS} updated_at",
    "techstacks": "tech_id name place_id type",
    "customer_mappings": "mapping_id customer_id external_crm_id place_id account_owner",
    "contact_sync_status": "contact_id customer_id synced_status last_synced_at",
    "feed_lines": "file_path line_no line_text",
    "saved_searches": "search_id title_keyword email_keyword technology population_above",
}
_NON_STRING_TYPES = {
    **dict.fromkeys(["tech_id", "mapping_id", "line_no", "search_id"], pa.int64()),
    "population_above": pa.float64(),
    "updated_at": pa.timestamp("us", "UTC"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_report_df(spark, rows, schema)


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_feed_table(feed: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the raw feed's full schema, filling omitted values with null."""
    schema = pa.schema(
        (n, _NON_STRING_TYPES.get(n, pa.string())) for n in FEED_COLUMNS[feed].split()
    )
    rows = list(rows)
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, schema)


def write_feeds(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    assert set(rows) <= set(FEED_COLUMNS)
    for feed in FEED_COLUMNS:
        add_to_feed(data_dir, feed, rows.get(feed, []))
    return str(data_dir)


def add_to_feed(data_dir: Path | str, feed: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a new Parquet file to the feed's directory."""
    feed_dir = Path(data_dir) / f"{feed}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(make_feed_table(feed, rows), feed_dir / f"_{name}")
    (feed_dir / f"_{name}").rename(feed_dir / name)


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def with_failing_partition(rows: DataFrame) -> DataFrame:
    """Append a partition whose task fails while the other partitions are being written."""
    first_field = rows.schema.fields[0]
    error_col = (
        F.raise_error("made-up failure")
        .cast(first_field.dataType)
        .alias(first_field.name)
    )
    return rows.unionByName(
        rows.sparkSession.range(1).select(error_col), allowMissingColumns=True
    )
