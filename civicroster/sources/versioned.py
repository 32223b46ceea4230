"""Versioned Parquet tables with atomic writes.

A table is a directory laid out as ``version=N/batch=NAME/*.parquet``. The highest version holds the
current data and can be opened by any Parquet reader. Data is written to a hidden staging directory
and then renamed into place, as a new batch for an append or as the next version for an overwrite.
A failed write therefore leaves the table unchanged, and each batch directory acts as a durable
commit marker. Nothing is deleted; expiring old versions is left to the storage retention policy.

A table supports one writer at a time and requires a file system with atomic directory renames.
"""

from collections.abc import Sequence
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from civicroster.operators.frames import conform_to_schema
from civicroster.sources.folders import Folder, literal_path
from civicroster.sources.save_modes import should_write


class Table:
    """A versioned table with a fixed schema. It reads as empty until the first write creates it."""

    def __init__(
        self, folder: Folder, schema: StructType | str, partition_by: Sequence[str] = ()
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        return current_version(self.folder).exists()

    def batches(self, prefix: str = "") -> list[str]:
        """Return the batch names in the current version, optionally filtered by prefix."""
        folder_names = current_version(self.folder).names(f"batch={prefix}")
        return [unquote(name.removeprefix("batch=")) for name in folder_names]

    def size_in_bytes(self) -> int:
        version = current_version(self.folder)
        return sum((version / name).size_in_bytes() for name in version.names("batch="))

    def batch_folder(self, batch: str) -> Folder:
        return current_version(self.folder) / _folder_name(batch)

    def has_batch(self, batch: str | None) -> bool:
        return batch is not None and self.batch_folder(batch).exists()

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given batches, unaffected by later writes."""
        version = current_version(self.folder)
        if not version.exists():
            return conform_to_schema(self.spark.range(0).select(), self.schema)
        paths = [version.path]
        if batches is not None:
            paths = [f"{version.path}/{_folder_name(batch)}" for batch in batches]
        df = self.spark.read.schema(self.schema).parquet(*map(literal_path, paths))
        return df.select(self.schema.names)

    def stage(self, rows: DataFrame, batch: str | None = None) -> "StagedBatch":
        """Conform rows to the schema by column name and write them to hidden staging storage."""
        staged = StagedBatch(
            self, _folder_name(uuid4().hex if batch is None else batch)
        )
        writer = conform_to_schema(rows, self.schema).write
        writer.parquet(staged.rows_folder.path, partitionBy=self.partition_by or None)
        return staged

    def write(
        self, rows: DataFrame, mode: str = "append", batch: str | None = None
    ) -> bool:
        """Write rows using the given save mode and return whether they were written.

        Appending a named batch is idempotent: an existing batch is skipped, so a delivery or
        micro-batch can safely be retried.
        """
        if not should_write(mode, self.folder.path, self.exists()):
            return False
        if mode == "append" and self.has_batch(batch):
            return False
        staged = self.stage(rows, batch)
        publish = publish_version if mode == "overwrite" else publish_batches
        publish(self.folder, staged.folder)
        return True

    def append(self, rows: DataFrame, batch: str | None = None) -> bool:
        """Append rows unless the named batch exists, and return whether they were written."""
        return self.write(rows, "append", batch)

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.write(rows, "overwrite", batch)


class StagedBatch:
    """A fully written batch that can be published with a single rename."""

    def __init__(self, table: Table, name: str):
        self.table = table
        self.folder = staging_folder(table.folder)
        self.rows_folder = self.folder / name
        self._name = name

    def read(self) -> DataFrame:
        """Read the staged rows. The result is valid only while the batch remains staged."""
        reader = self.table.spark.read.schema(self.table.schema)
        return reader.parquet(literal_path(self.rows_folder.path))

    def hand_over(self, partition: str, target_table: Table) -> "StagedBatch":
        """Move one partition of this batch into a new staged batch for ``target_table``."""
        target_batch = StagedBatch(target_table, self._name)
        partition_folder = self.rows_folder / partition
        partition_folder.create()
        partition_folder.move_to(target_batch.rows_folder)
        return target_batch


def staging_folder(parent: Folder) -> Folder:
    """Return a unique staging directory that is hidden from readers of ``parent``."""
    return parent / f"_staging/{uuid4().hex}"


def current_version(parent: Folder) -> Folder:
    """Return the latest version directory, which does not exist before the first write."""
    return parent / max(parent.names("version="), default=_version_name(0))


def publish_version(parent: Folder, staged: Folder) -> Folder:
    """Publish a fully written staging directory as the next version of ``parent``."""
    version_number = int(current_version(parent).path.rpartition("=")[2])
    version = parent / _version_name(version_number + 1)
    staged.move_to(version)
    return version


def publish_batches(parent: Folder, staged: Folder) -> None:
    """Append fully written staged batches to the current version of ``parent``."""
    version = current_version(parent)
    if not version.exists():
        publish_version(parent, staged)
    for name in staged.names("batch="):
        (staged / name).move_to(version / name)


def _version_name(version_number: int) -> str:
    return f"version={version_number:08d}"


def _folder_name(batch: str) -> str:
    if not batch:
        raise ValueError("a batch name must not be empty")
    return f"batch={quote(batch, safe='')}"
