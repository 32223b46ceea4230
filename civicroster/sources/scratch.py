"""Intermediate results, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts the lineage of iterative jobs and outlives lost executors. Unlike a
checkpoint it also has a known size, from which Spark decides whether to broadcast it.
"""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicroster.sources.folders import literal_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicroster-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_dir = f"civicroster-{spark.sparkContext.applicationId}"
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute the DataFrame once by writing it to Parquet, and return a scan of the result."""
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


def materialize_with_count(
    df: DataFrame, prefix: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count rows matching ``condition`` (default: all) in one pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialize(
        df.observe(observation, count_expr.alias("rows")), prefix
    )
    return materialized_df, observation.get["rows"]
