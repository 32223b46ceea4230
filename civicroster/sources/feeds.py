"""Reader for a directory of raw feeds, each named ``<feed>.csv`` or ``<feed>.parquet``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from civicroster.operators.cleaning import clean
from civicroster.operators.frames import conform_to_schema
from civicroster.sources.csv_files import CsvFiles
from civicroster.sources.folders import Folder, literal_path
from civicroster.sources.warehouse import Warehouse
from civicroster.tables import (
    CONTACT_SYNC_STATUS,
    CONTACTS,
    CUSTOMER_MAPPINGS,
    DEFAULT_LOAD_TIME,
    PLACES,
    TABLES,
    TECHSTACKS,
    TableSpec,
)

# Feeds that support CSV input, mapped to the table spec that defines their columns.
_CSV_FEEDS = {
    **{table.name: table for table in TABLES},
    "contact_updates": CONTACTS,
    "place_updates": PLACES,
}


class Feeds:
    """Reader for raw and cleaned feeds. :meth:`read` and the properties return cleaned data.

    Cleaning is lazy, so a job evaluates only the columns and rules it uses. The directory may also
    be a warehouse, in which case the stored table is read in place of the cleaned feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        load_time: datetime = DEFAULT_LOAD_TIME,
    ):
        self.spark = spark
        self.folder = Folder(spark, data_dir)
        self.load_time = load_time

    def location(self, feed: str) -> Folder:
        return self.folder / f"{feed}.parquet"

    def raw(self, feed: str) -> DataFrame:
        """Read a feed with its source columns, raising an error if it is missing.

        For CSV, return only well-formed records, with numeric IDs cast to match the Parquet types.
        """
        csv_files = self._csv_files(feed)
        if csv_files is None:
            return self.spark.read.parquet(literal_path(self.location(feed).path))
        df = csv_files.raw(_CSV_FEEDS[feed])
        id_fields = (
            field for field in _CSV_FEEDS[feed].fields if field.data_type == LongType()
        )
        return df.withColumns(
            {f.name: f.rule(df[f.name]) for f in id_fields if f.name in df.columns}
        )

    def delivered(self, table: TableSpec) -> DataFrame | CsvFiles:
        """Return the table's feed for loading, in a form that allows counting malformed records."""
        return self._csv_files(table.name) or self.raw(table.name)

    def read(self, table: TableSpec) -> DataFrame:
        """Return the cleaned feed for a table."""
        warehouse = Warehouse(self.spark, self.folder.path)
        if not self.location(table.name).exists() and warehouse.has_table(table.name):
            return warehouse.read(table)
        return self._cleaned(table.name)

    def all_raw(self) -> dict[TableSpec, DataFrame]:
        return {table: self.raw(table.name) for table in TABLES}

    def all_cleaned(self) -> dict[TableSpec, DataFrame]:
        """Return all five cleaned feeds in their table schemas, with missing columns as null."""
        return {
            table: conform_to_schema(self.read(table), table.schema) for table in TABLES
        }

    @property
    def places(self) -> DataFrame:
        return self.read(PLACES)

    @property
    def techstacks(self) -> DataFrame:
        return self.read(TECHSTACKS)

    @property
    def mappings(self) -> DataFrame:
        return self.read(CUSTOMER_MAPPINGS)

    @property
    def contacts(self) -> DataFrame:
        return self.read(CONTACTS)

    @property
    def sync_status(self) -> DataFrame:
        return self.read(CONTACT_SYNC_STATUS)

    @property
    def contact_updates(self) -> DataFrame:
        """Full-record contact updates, each with its own ``updated_at``."""
        return self._cleaned("contact_updates")

    @property
    def place_updates(self) -> DataFrame:
        """Full-record place updates, each with its own ``updated_at``."""
        return self._cleaned("place_updates")

    def _cleaned(self, feed: str) -> DataFrame:
        if csv_files := self._csv_files(feed):
            return csv_files.cleaned(_CSV_FEEDS[feed], self.load_time)
        return clean(self.raw(feed), _CSV_FEEDS[feed], self.load_time)

    def _csv_files(self, feed: str) -> CsvFiles | None:
        csv_location = self.folder / f"{feed}.csv"
        if feed not in _CSV_FEEDS or not csv_location.exists():
            return None
        csv_files = CsvFiles.from_paths(
            self.spark, literal_path(csv_location.path), _CSV_FEEDS[feed]
        )
        csv_files.log_refusals()
        return csv_files
