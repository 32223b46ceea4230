"""Helpers to create, configure and inspect the shared test SparkSession."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from io import StringIO
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Spark broadcasts small inputs and coalesces them into one partition. Disable both so that test
# data is shuffled like a large dataset.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def start_session(scratch_dir: Path) -> SparkSession:
    """Start a local session in a DST time zone to expose time-zone-dependent results."""
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    spark = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{jit_options} -Dderby.system.home={scratch_dir}",
        )
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "catalog"))
        .config("spark.checkpoint.dir", str(scratch_dir / "shared"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_feeds_dir(scale: str) -> str:
    """Return the sample feeds directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_and_measure_shuffle(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Run the job and return its rows and the size in bytes of its remaining shuffle files."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    result_df = job()
    rows = [tuple(row) for row in result_df.collect()]
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    return rows, shuffle_bytes
