"""Read and write relational database tables over JDBC."""

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from math import ceil
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from civicroster.operators.frames import conform_to_schema, create_report_df
from civicroster.sources.save_modes import should_write
from civicroster.sources.scratch import is_local, materialize
from civicroster.tables import TableSpec

log = logging.getLogger(__name__)

STAGING_ATTEMPTS = 3
ROWS_PER_SLICE = 100_000


@dataclass(frozen=True)
class Database:
    """A connection to PostgreSQL or Derby. The URL and password are kept out of ``repr`` and logs.

    ``max_connections`` limits the number of concurrent write tasks, and ``batch_size`` is the
    number of rows sent or fetched at a time. The database's JDBC jar must be on Spark's classpath.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    max_connections: int = 16
    batch_size: int = 5000

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database for testing, visible only to a local session's JVM."""
        if not is_local(spark):
            raise RuntimeError(
                "executors cannot reach an embedded database; name a server instead"
            )
        return cls(spark, f"jdbc:derby:memory:trial{uuid4().hex};create=true")

    def has_table(self, name: str) -> bool:
        """Return whether the table is readable. Connection errors surface on the next write."""
        try:
            self._select(name)
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def write(self, table: TableSpec, rows: DataFrame, mode: str = "append") -> bool:
        """Write the rows using the given save mode, and return whether they were written.

        The table is created if needed. The rows are materialized first, so they are computed once
        at full cluster parallelism before being sent over the limited JDBC connections.
        """
        if not should_write(mode, table.name, self.has_table(table.name)):
            return False
        self.commit(
            {table: materialize(conform_to_schema(rows, table.schema), table.name)},
            mode,
        )
        return True

    def commit(
        self, tables: Mapping[TableSpec, DataFrame], mode: str = "append"
    ) -> None:
        """Atomically append to or overwrite several tables, in the given order.

        Tasks write to staging tables, then one transaction moves the rows to the target tables. Any
        failure, including a constraint violation, leaves every target unchanged. The DataFrames are
        read more than once, so they should already be materialized.
        """
        staging_tables = {table: f"{table.name}_{uuid4().hex[:12]}" for table in tables}
        try:
            for table, rows in tables.items():
                self._stage(
                    conform_to_schema(rows, table.schema), table, staging_tables[table]
                )
            statement_groups = (
                self._moving(staging_tables[table], table, mode) for table in tables
            )
            self.execute(
                *(statement for group in statement_groups for statement in group)
            )
        finally:
            for staging in filter(self.has_table, staging_tables.values()):
                self.execute(f"DROP TABLE {staging}")

    def read(self, table: TableSpec, num_partitions: int | None = None) -> DataFrame:
        """Read the whole table in parallel, range-partitioned on its first key column.

        ``num_partitions`` defaults to a value based on the row count. Fewer partitions are used if
        the table has too few distinct keys. Rows with a null key go to the first partition. The
        key's index avoids a sort when computing the bounds and a full table scan per partition.
        """
        if num_partitions is not None and num_partitions < 1:
            raise ValueError("slices must be at least 1")
        row_count = self._count(table.name)
        num_partitions = num_partitions or min(
            self.max_connections, ceil(row_count / ROWS_PER_SLICE)
        )
        key = self._comparable_key(table)
        bounds = (
            self._cut_points(table, key, row_count, num_partitions)
            if row_count and num_partitions > 1
            else []
        )
        ranges = None
        if bounds:
            ranges = [
                f"{key} IS NULL OR {key} <= {bounds[0]}",
                *(
                    f"{key} > {lower} AND {key} <= {upper}"
                    for lower, upper in pairwise(bounds)
                ),
                f"{key} > {bounds[-1]}",
            ]
        return conform_to_schema(self._select(table.name, ranges), table.schema)

    def execute(self, *statements: str) -> None:
        """Execute statements that return no rows in a single transaction."""
        java = self.spark._jvm.java
        credentials = java.util.Properties()
        for name, value in {"user": self.user, "password": self.password}.items():
            if value is not None:
                credentials.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, credentials)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def _stage(self, rows: DataFrame, table: TableSpec, staging: str) -> None:
        """Write the rows to the staging table exactly once.

        If an executor is lost just after a task commits, Spark retries the task and duplicates its
        rows. A row count check detects this, and the staging table is then reloaded.
        """
        expected_count = rows.count()
        options = {**self._options(), "numPartitions": str(self.max_connections)}
        # Creating the table from the input would add NOT NULL constraints on non-nullable columns.
        empty_df = create_report_df(self.spark, [], table.schema.toDDL())
        for _ in range(STAGING_ATTEMPTS):
            empty_df.write.jdbc(self.url, staging, "overwrite", options)
            rows.write.jdbc(self.url, staging, "append", options)
            actual_count = self._count(staging)
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d", staging, actual_count, expected_count
            )
        raise RuntimeError(
            f"no attempt left exactly {expected_count} rows in {staging}"
        )

    def _moving(self, staging: str, table: TableSpec, mode: str) -> list[str]:
        """Build the SQL statements that publish the staged rows to the target table.

        If the target does not exist, the staging table is renamed and, where possible, indexed.
        """
        if self.has_table(table.name):
            columns = ", ".join(f'"{name}"' for name in table.columns)
            delete = [f"DELETE FROM {table.name}"] if mode == "overwrite" else []
            return [
                *delete,
                f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging}",
            ]
        rename = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        index = f'CREATE INDEX {table.name}_by_key ON {table.name} ("{table.key[0]}")'
        return [
            rename.format(staging, table.name),
            *([] if self._key_is_clob(table) else [index]),
        ]

    def _count(self, name: str) -> int:
        return self._select(f"(SELECT COUNT(*) AS n FROM {name}) counted").first()[0]

    def _cut_points(
        self, table: TableSpec, key: str, row_count: int, num_partitions: int
    ) -> list[str]:
        """Return evenly spaced partition bounds as SQL literals, in the database's sort order.

        At most ``num_partitions - 1`` bounds are returned.
        """
        ordered_sql = (
            f"SELECT {key} AS k FROM {table.name} WHERE {key} IS NOT NULL ORDER BY 1"
        )
        window = "" if self._is_derby else "ORDER BY k"
        numbered_sql = (
            f"SELECT k, ROW_NUMBER() OVER ({window}) AS n FROM ({ordered_sql}) ordered"
        )
        is_bound = f"MOD(n, {ceil(row_count / num_partitions)}) = 0 AND n < {row_count}"
        bounds = self._select(
            f"(SELECT n, k FROM ({numbered_sql}) numbered WHERE {is_bound}) cuts"
        )
        return list(
            dict.fromkeys(_sql_literal(value) for _, value in sorted(bounds.collect()))
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _key_is_clob(self, table: TableSpec) -> bool:
        """Return whether the first key column is stored as a CLOB.

        Spark writes strings to Derby as CLOBs, which can be neither indexed nor compared.
        """
        return self._is_derby and table.fields[0].is_text

    def _comparable_key(self, table: TableSpec) -> str:
        column = f'"{table.key[0]}"'
        return f"CAST({column} AS VARCHAR(255))" if self._key_is_clob(table) else column

    def _select(self, source: str, ranges: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, source, predicates=ranges, properties=self._options()
        )

    def _options(self) -> dict[str, str]:
        options = {
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
            "pushDownPredicate": "false" if self._is_derby else None,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }


def _sql_literal(value: str | int) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )
