"""Small helpers for shaping DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=fill_missing), dfs)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match the schema. Missing ones become null; extra ones raise."""
    extra_columns = [name for name in rows.columns if name not in schema.names]
    if extra_columns:
        raise ValueError(
            f"columns {extra_columns} are not among the table's {schema.names}"
        )
    types = {field.name: field.dataType for field in rows.schema}
    casts = {
        field.name: (F.col(field.name) if field.name in types else F.lit(None)).cast(
            field.dataType
        )
        for field in schema
        if types.get(field.name) != field.dataType
    }
    return rows.withColumns(casts).select(schema.names)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def not_null(rows: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any of the given columns (all columns by default).

    Unlike ``dropna``, this predicate is pushed down to the Parquet scan and matches the one Spark
    infers for joins, so plan branches stay identical and can reuse the same exchange.
    """
    return rows.where(reduce(and_, map(F.isnotnull, names or rows.columns)))


def computed_once(expr: Column) -> Column:
    """Wrap an expensive, frequently referenced expression so it is evaluated only once.

    Spark would inline the expression into every downstream filter on it, but cannot push a
    predicate through a generator.
    """
    return F.explode(F.array(expr))


def count_rows(rows: DataFrame, by: Sequence[str], count_col: str) -> DataFrame:
    """Return the row count of each group in ``count_col``."""
    return rows.groupBy(*by).agg(F.count("*").alias(count_col))


def top_rows(
    rows: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task emits only its local top rows."""
    top_df = rows.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_rows_per_group(
    rows: DataFrame,
    by: str,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark applies the row number limit in every task before the shuffle, so a skewed group is
    already truncated when it reaches the window.
    """
    row_number = F.row_number().over(Window.partitionBy(by).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
