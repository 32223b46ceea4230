"""Shared DataFrame helpers for the corpus operators."""

import os
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from civicroster.llm.memory import release_native_memory
from civicroster.operators.joins import repartition_for_compute
from civicroster.sources.folders import literal_path
from civicroster.sources.scratch import is_local, scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the Python workers' ``PYTHONPATH`` in local mode.

    On a cluster, install the library on the executors or submit it with ``--py-files``.
    """
    if is_local(spark):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).parents[2])
        paths = [
            *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
            root,
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


def empty_if_null(name: str) -> Column:
    """Cast a column to string and replace nulls with empty strings, keeping its name."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid conflicts with other columns."""
    return docs.select(F.col("doc_id").cast("long"), empty_if_null("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it matches no existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def flatten_struct(
    df: DataFrame, struct_col: str, extra_cols: Mapping[str, Column]
) -> DataFrame:
    """Select a struct's fields followed by ``extra_cols``, which replace fields of the same name.

    Operators temporarily nest the caller's columns in a struct to avoid name collisions.
    """
    replaced = {name.lower() for name in extra_cols}
    fields = (
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in replaced
    )
    columns = {name: F.col(struct_col)[name] for name in fields} | dict(extra_cols)
    return df.select(*(column.alias(name) for name, column in columns.items()))


def choose_group_count(spark: SparkSession, total: int | None, group_size: int) -> int:
    """Return a group count high enough to limit group size and use every core."""
    return max(spark.sparkContext.defaultParallelism, -(-(total or 0) // group_size))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to the shared scratch directory as Parquet and read it back.

    This makes generated ids stable, and the result survives executor loss. Upstream shuffle files
    are no longer needed, so Spark is asked to clean them up immediately rather than at the next
    garbage collection. Native memory used for query planning is returned to the operating system.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    release_native_memory(spark)
    return spark.read.schema(df.schema).parquet(literal_path(path))


def explode_copies(df: DataFrame, key: str, chunk_size: int = 1000) -> DataFrame:
    """Repeat each row ``copies`` times, in chunks distributed across tasks."""
    start_col = unique_column_name(df, "first")
    copy_col = unique_column_name(df, "copy")
    copies = F.col("copies")
    chunks = df.withColumn(
        start_col, F.explode(F.sequence(F.lit(1), copies, F.lit(chunk_size)))
    )
    copy_ids = F.sequence(start_col, F.least(F.col(start_col) + chunk_size - 1, copies))
    return (
        repartition_for_compute(chunks, key, start_col)
        .withColumn(copy_col, F.explode(copy_ids))
        .drop(start_col, copy_col, "copies")
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``amount`` over all preceding rows in ``order_by`` order.

    The ordering must have no ties. Sums are computed within range partitions, and only the totals,
    one per shuffle partition, are moved to a single partition. The input is read twice, so
    materialize it first.
    """
    partition_col = unique_column_name(df, "range")
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        ),
        partition_col,
    )

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding), F.lit(0))

    totals = partitioned.groupBy(partition_col).agg(F.sum(amount).alias(name))
    offsets = totals.withColumn(
        name, sum_preceding(F.col(name), Window.orderBy(partition_col))
    )
    local_sum = sum_preceding(
        amount, Window.partitionBy(partition_col).orderBy(*order_by)
    )
    return (
        partitioned.join(F.broadcast(offsets), partition_col)
        .withColumn(name, F.col(name) + local_sum)
        .drop(partition_col)
    )
