"""Batch boundaries, arrival order, crashes and restarts must not change a stream's result."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from civicroster.expected import expected_sql
from civicroster.jobs import all_jobs
from civicroster.sources.versioned import Table
from civicroster.streaming.contacts import stream_contact_upserts
from civicroster.streaming.running import INTERVAL_SETTING
from civicroster.streaming.technologies import stream_entity_technologies
from tests.awkward import generate_edge_case_feeds
from tests.builders import add_to_feed
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.session import settings

STREAMED_FEEDS = {
    "stream_contact_upserts": ["contact_updates"],
    "stream_search_alerts": ["contact_updates"],
    "stream_sync_state_counts": ["contact_sync_status"],
    "stream_sync_daily_counts": ["contact_sync_status"],
    "stream_entity_technologies": ["techstacks"],
    "stream_update_to_sync_delay": ["contact_updates", "contact_sync_status"],
}


@contextmanager
def crash_after_first_write():
    """Inject and expect a failure after the first table write, before the micro-batch commits."""
    original_write = Table.write

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "write", write_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield


@pytest.mark.parametrize("name", STREAMED_FEEDS)
def test_stream_matches_sql_after_three_batches_and_crash_recovery(
    spark, feeds_with, tmp_path, name
):
    rows_by_feed = generate_edge_case_feeds(seed=2)
    streamed_feeds = STREAMED_FEEDS[name]
    data_dir = feeds_with(
        **{**rows_by_feed, **{feed: rows_by_feed[feed][::3] for feed in streamed_feeds}}
    )

    def run_stream():
        return all_jobs()[name](spark, data_dir, target=str(tmp_path))

    def append_batch(batch_index: int) -> None:
        for feed in streamed_feeds:
            add_to_feed(
                data_dir,
                feed,
                rows_by_feed[feed][batch_index::3] + rows_by_feed[feed][:30:3],
            )

    run_stream()
    append_batch(1)
    with crash_after_first_write():
        run_stream()
    append_batch(2)
    assert assert_matches_sql(run_stream(), data_dir, expected_sql(name)) > 0


def test_stream_with_trigger_interval_waits_for_new_data(spark, feeds_with, tmp_path):
    data_dir = feeds_with(techstacks=[{"place_id": "P1", "name": "Maps"}])
    with settings(spark, {INTERVAL_SETTING: "1 second"}), ThreadPoolExecutor() as pool:
        future = pool.submit(stream_entity_technologies, spark, data_dir, str(tmp_path))
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_to_feed(data_dir, "techstacks", [{"place_id": "P1", "name": "Accela"}])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result()) == [("P1", "Accela, Maps", 2)]
