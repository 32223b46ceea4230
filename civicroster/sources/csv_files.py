"""CSV ingestion that resolves each file's columns from its own header.

Spark's CSV reader applies one schema to all files by position, which mislabels columns under schema
drift. To avoid this, each file's header is read first, files that share a header are read in one
scan, and the scans are unioned by column name. Records are read once, in splits, and never
shuffled. Every value is read as a string, so ids keep their leading zeros.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.csv import split_fields
from civicroster.operators.cleaning import (
    passes_filter_mixed,
    is_changed_by_cleaning,
    cleaned_values_mixed,
)
from civicroster.operators.frames import computed_once, create_report_df, union_all
from civicroster.sources.folders import TextHeadReader, literal_path
from civicroster.tables import TABLES, TableSpec, get_table_spec

log = logging.getLogger(__name__)

FEED_NAME = rf"(?:^|/)({'|'.join(table.name for table in TABLES)})\.csv"
_FEED_PATH_PATTERN = rf"^(.*{FEED_NAME})(?:/.*)?$"
_OPEN_FILES = 32


def scan_csv(
    spark: SparkSession, paths: str | list[str], infer_types: bool = True
) -> DataFrame:
    """Read files that share one header, dropping malformed records; for exploring a new feed.

    Schema inference turns all-digit ids and phones into numbers, so loads use :class:`CsvFiles`
    instead. Column pruning is disabled so that a count matches the rows that a full read returns.
    """
    reader = spark.read.options(header=True, mode="DROPMALFORMED", columnPruning=False)
    return reader.csv(paths, inferSchema=infer_types)


def table_of_path(path: str) -> TableSpec | None:
    """Return the table spec for a file named ``<table>.csv`` or under a directory of that name."""
    match = re.match(_FEED_PATH_PATTERN, path)
    return get_table_spec(match[2]) if match else None


def decode_path(uri: Column) -> Column:
    """Decode Spark's percent-encoded file URI, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


@dataclass(frozen=True)
class CsvPart:
    """A single physical CSV file. ``stamp`` changes whenever the file is modified."""

    path: str
    stamp: str
    table: TableSpec
    names: tuple[str, ...]

    @property
    def file_path(self) -> str:
        """The logical file path: the enclosing ``<table>.csv`` directory, if any, else ``path``."""
        return re.sub(_FEED_PATH_PATTERN, r"\1", self.path)

    @property
    def offending_names(self) -> list[str]:
        """The unknown and duplicate header columns, any of which causes the part to be rejected."""
        known, header = self.table.columns, self.names
        return [
            name
            for i, name in enumerate(header)
            if name not in known or name in header[:i]
        ]


@dataclass(frozen=True)
class CsvFiles:
    """A set of input CSV files. Each part file has its own header, validated independently."""

    spark: SparkSession
    parts: tuple[CsvPart, ...]

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        paths: str | Sequence[str],
        table: TableSpec | None = None,
    ) -> "CsvFiles":
        """List the files at the given paths recursively. A missing path raises an error.

        If ``table`` is given, all files are assigned to it. Otherwise the table is inferred from
        each path: unrecognized files are skipped in a directory, but raise if passed explicitly.
        """
        paths = [paths] if isinstance(paths, str) else list(paths)
        uris = (
            spark.read.text(paths, recursiveFileLookup=True).inputFiles()
            if paths
            else []
        )
        files = sorted(unquote(uri).replace(":///", ":/", 1) for uri in uris)
        tables = {path: table or table_of_path(path) for path in files}
        suffixes = tuple(f"/{path.rpartition('/')[2]}" for path in paths)
        if unrecognized := [
            path for path in files if not tables[path] and path.endswith(suffixes)
        ]:
            raise ValueError(f"the name of {unrecognized[0]} does not tell its table")

        feed_paths = [path for path in files if tables[path]]
        with ThreadPoolExecutor(_OPEN_FILES) as pool:
            file_metadata = list(pool.map(TextHeadReader(spark).read, feed_paths))
        columns_by_header = _parse_headers(
            spark, {header for _, header in file_metadata}
        )
        parts = (
            CsvPart(path, stamp, tables[path], columns_by_header[header])
            for path, (stamp, header) in zip(feed_paths, file_metadata, strict=True)
        )
        return cls(spark, tuple(parts))

    def __add__(self, other: "CsvFiles") -> "CsvFiles":
        return CsvFiles(self.spark, self.parts + other.parts)

    @property
    def fingerprint(self) -> str:
        """A hash of the file listing that is stable as long as the files are unchanged."""
        listing = sorted(
            (part.path, part.stamp, part.table.name) for part in self.parts
        )
        return sha256(repr(listing).encode()).hexdigest()

    def accepted(self, table: TableSpec) -> list[CsvPart]:
        return [
            part
            for part in self.parts
            if part.table is table and not part.offending_names
        ]

    def refused(self, table: TableSpec) -> list[CsvPart]:
        return [
            part for part in self.parts if part.table is table and part.offending_names
        ]

    def log_refusals(self) -> None:
        """Log a warning for each rejected part."""
        for part in self.parts:
            if part.offending_names:
                log.warning(
                    "refused %s because its header has %s",
                    part.path,
                    part.offending_names,
                )

    def raw(self, table: TableSpec) -> DataFrame:
        """Return well-formed records as strings, with the columns present in any accepted part."""
        input_cols = {
            name for part in self.accepted(table) for name in part.names
        } or table.columns
        records = self._records(table).filter("well_formed")
        return records.select([name for name in table.columns if name in input_cols])

    def judged_records(self, table: TableSpec, load_time: datetime) -> DataFrame:
        """Return the cleaned records of the table's accepted parts, with validation flags.

        Each record has the table's columns, resolved by name, plus ``file_path`` and the flags
        ``well_formed``, ``kept`` and ``rewritten``. Only ``kept`` records should be written; the
        others are included for row counts.
        """
        is_supplied = partial(_is_supplied, table)
        cleaned_cols = cleaned_values_mixed(table, is_supplied, load_time)
        flags = {
            "kept": F.col("well_formed")
            & passes_filter_mixed(table, is_supplied, F.col),
            "rewritten": is_changed_by_cleaning(table, cleaned_cols),
        }
        return self._records(table).withColumns(cleaned_cols | flags).drop("supplied")

    def cleaned(self, table: TableSpec, load_time: datetime) -> DataFrame:
        """Return the valid, cleaned rows to load into the table."""
        return (
            self.judged_records(table, load_time).filter("kept").select(table.columns)
        )

    def verdicts(self) -> DataFrame:
        """Return each ``file_path`` and ``table_name``, ``refused`` if any part was rejected."""
        rejected_by_file: dict[tuple[str, str], bool] = defaultdict(bool)
        for part in self.parts:
            rejected_by_file[part.file_path, part.table.name] |= bool(
                part.offending_names
            )
        rows = [
            (*file_key, is_rejected)
            for file_key, is_rejected in rejected_by_file.items()
        ]
        return create_report_df(
            self.spark, rows, "file_path string, table_name string, refused boolean"
        )

    def ledger(self) -> DataFrame:
        """Return each file's validation result and its malformed, removed and stored row counts."""

        def count_by_file(table: TableSpec) -> DataFrame:
            well_formed = F.col("well_formed")
            passes_filter = passes_filter_mixed(
                table, partial(_is_supplied, table), F.col
            )
            per_file = self._records(table).groupBy("file_path", table.label)
            return per_file.agg(
                F.count_if(~well_formed).alias("rows_malformed"),
                F.count_if(well_formed & ~passes_filter).alias("rows_removed"),
                F.count_if(well_formed & passes_filter).alias("rows_stored"),
            )

        row_counts = union_all(map(count_by_file, TABLES))
        return (
            self.verdicts()
            .join(row_counts, ["file_path", "table_name"], "left")
            .fillna(0)
        )

    def _records(self, table: TableSpec) -> DataFrame:
        """Read columns as strings, plus ``file_path``, ``well_formed`` and a ``supplied`` mask."""
        paths_by_header = defaultdict(list)
        for part in self.accepted(table):
            if part.names:
                paths_by_header[part.names].append(literal_path(part.path))
        scans = [
            self._scan(table, cols, paths) for cols, paths in paths_by_header.items()
        ]
        if not scans:
            ddl = "".join(f"`{name}` string, " for name in ("part", *table.columns))
            scans = [
                create_report_df(
                    self.spark, [], f"{ddl}well_formed boolean, supplied int"
                )
            ]
        # The generator is an optimizer barrier, so cleaning is compiled once, not once per header.
        union_df = union_all(scans).withColumn(
            "supplied", computed_once(F.col("supplied"))
        )
        file_path = F.regexp_replace(
            decode_path(F.col("part")), _FEED_PATH_PATTERN, "$1"
        )
        return union_df.withColumn("file_path", file_path).drop("part")

    def _scan(
        self, table: TableSpec, cols: tuple[str, ...], paths: list[str]
    ) -> DataFrame:
        schema = "".join(f"`{name}` string, " for name in cols) + "malformed string"
        options = {
            "header": True,
            "columnNameOfCorruptRecord": "malformed",
            "columnPruning": False,
        }
        records = self.spark.read.schema(schema).options(**options).csv(paths)
        return records.selectExpr(
            "_metadata.file_path AS part",
            *(
                f"`{name}`" if name in cols else f"string(NULL) `{name}`"
                for name in table.columns
            ),
            # Spark disallows querying only the corrupt record column, so reference a second one.
            f"malformed || nvl(`{cols[0]}`, '') IS NULL AS well_formed",
            f"{sum(1 << table.columns.index(name) for name in cols)} AS supplied",
        )


@cache
def _is_supplied(table: TableSpec, name: str) -> Column:
    return F.col("supplied").bitwiseAND(1 << table.columns.index(name)) != 0


def _parse_headers(
    spark: SparkSession, headers: set[str]
) -> dict[str, tuple[str, ...]]:
    """Map each distinct header line to its column names. An empty file has no columns."""
    lines = create_report_df(spark, zip(headers), "line string")
    max_fields = max((header.count(",") + 1 for header in headers), default=0)
    parsed = lines.select("line", split_fields("line", max_fields)).collect()
    return {line: tuple(cols) if line else () for line, cols in parsed}
