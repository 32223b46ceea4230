"""Verify that reports are unchanged after shuffle output is lost, as on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from civicroster.llm import queries
from tests.compare import collect_sorted_rows
from tests.session import get_sample_feeds_dir, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister each new shuffle's first map output once, and yield the affected shuffle IDs."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_shuffle_ids = get_shuffle_ids()
    lost_shuffle_ids = set()
    stop_event = Event()

    def remove_map_outputs() -> None:
        while not stop_event.wait(0.02):
            for shuffle_id in (
                get_shuffle_ids() - existing_shuffle_ids - lost_shuffle_ids
            ):
                missing_partitions = tracker.findMissingPartitions(shuffle_id)
                if (
                    missing_partitions.isDefined()
                    and missing_partitions.get().isEmpty()
                ):
                    status = tracker.shuffleStatuses().get(shuffle_id)
                    if status.isDefined():
                        status.get().removeMapOutput(0, shuffle_server_id)
                        tracker.incrementEpoch()
                        lost_shuffle_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_map_outputs)
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "report",
    [
        queries.stored_token_digests,
        queries.repeated_passage_digests,
        queries.packed_pieces,
        pytest.param(queries.near_duplicate_groups, marks=pytest.mark.exhaustive),
        pytest.param(queries.benchmark_contamination, marks=pytest.mark.exhaustive),
        pytest.param(queries.quality_verdicts, marks=pytest.mark.exhaustive),
        pytest.param(queries.page_texts, marks=pytest.mark.exhaustive),
    ],
)
def test_report_is_unchanged_after_shuffle_output_loss(spark, report):
    data_dir = get_sample_feeds_dir("sf0.001")
    expected = collect_sorted_rows(report(spark, data_dir))
    with settings(spark, MANY_PARTITIONS_CONF), losing_shuffle_output(
        spark
    ) as lost_shuffle_ids:
        assert collect_sorted_rows(report(spark, data_dir)) == expected
    assert lost_shuffle_ids
