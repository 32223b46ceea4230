"""A directory of Parquet tables with support for atomic multi-table commits."""

import logging
from collections.abc import Sequence
from threading import Lock
from urllib.parse import quote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicroster.operators.merging import MERGE_RULES
from civicroster.sources.folders import Folder, literal_path
from civicroster.sources.keyed import KeyedTable
from civicroster.sources.scratch import scratch_path
from civicroster.sources.versioned import (
    StagedBatch,
    Table,
    current_version,
    publish_batches,
    publish_version,
    staging_folder,
)
from civicroster.tables import TableSpec

log = logging.getLogger(__name__)

_PUBLISHERS = {"append": publish_batches, "overwrite": publish_version}


class Warehouse:
    """A directory of tables. The path defaults to a new location in the shared scratch directory.

    ``has_table``, ``read`` and ``write`` match the database interface, so a load can target either.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or scratch_path(spark, "warehouse"))
        self._completing = Lock()

    def table(
        self, name: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a handle to a derived table, which may not exist yet."""
        self._complete_commits()
        return Table(self.folder / name, schema, partition_by)

    def table_of(self, table: TableSpec) -> Table:
        """Return one of the five declared tables as a load target."""
        return self.table(table.name, table.schema)

    def keyed(self, table: TableSpec) -> KeyedTable:
        """Return a declared table as a :class:`KeyedTable` for upserts."""
        rule = MERGE_RULES[table]
        return KeyedTable(self.table(table.name, rule.schema), table.key, rule.combine)

    def has_table(self, name: str) -> bool:
        self._complete_commits()
        return current_version(self.folder / name).exists()

    def read(self, table: TableSpec) -> DataFrame:
        """Return the table's current rows, including changes merged since it was loaded."""
        stored_table = (
            self.keyed(table) if table in MERGE_RULES else self.table_of(table)
        )
        return stored_table.read().select(table.columns)

    def write(self, table: TableSpec, rows: DataFrame, mode: str = "append") -> bool:
        return self.table_of(table).write(rows, mode)

    def commit(
        self,
        batches: Sequence[StagedBatch],
        mode: str = "append",
        name: str | None = None,
        receipt: DataFrame | None = None,
    ) -> None:
        """Atomically append to or overwrite several tables, with one staged batch per table.

        The batches are collected in one staging directory, committed by renaming it, and then
        published to their tables. If publishing is interrupted, it is completed the next time any
        table is opened. A named commit also persists ``receipt`` as commit metadata.
        """
        staged_commit = staging_folder(self.folder)
        staged_commit.create()
        for batch in batches:
            batch.folder.move_to(
                staged_commit / mode / batch.table.folder.path.rpartition("/")[2]
            )
        if name:
            receipt.write.parquet((staged_commit / "receipt").path)
        staged_commit.move_to(
            self.folder / "_committed" / _commit_folder(name or uuid4().hex)
        )
        try:
            self._complete_commits()
        except (OSError, Py4JJavaError) as error:
            log.warning(
                "the rows are committed, and the next reader will move them in: %s",
                error,
            )

    def receipt(self, name: str) -> DataFrame | None:
        """Return the receipt stored with the named commit, or ``None`` if there is none."""
        self._complete_commits()
        folder = self.folder / "_completed" / _commit_folder(name) / "receipt"
        return (
            self.spark.read.parquet(literal_path(folder.path))
            if folder.exists()
            else None
        )

    def rebuild(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a derived table with ``rows`` and return the stored result."""
        table = self.table(name, rows.schema)
        table.replace(rows)
        return table.read()

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept alongside the tables it writes to."""
        return f"{self.folder.path}/_checkpoints/{stream_name}"

    def _complete_commits(self) -> None:
        with self._completing:
            for name in (self.folder / "_committed").names("commit-"):
                commit = self.folder / "_committed" / name
                for mode, publish in _PUBLISHERS.items():
                    for table_name in (commit / mode).names(""):
                        publish(self.folder / table_name, commit / mode / table_name)
                commit.move_to(self.folder / "_completed" / name)


def _commit_folder(name: str) -> str:
    return f"commit-{quote(name, safe='')}"
