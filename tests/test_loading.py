"""Tests for table contents after loads and merges, including failed ones. All data is synthetic."""

import csv
import json
from collections import Counter
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest

from civicroster.expected import expected_sql
from civicroster.plans.loading.extracts import write_extracts
from civicroster.plans.loading.merges import PlaceHistory, upsert
from civicroster.plans.loading.single_table import load_techstacks
from civicroster.plans.quality.dry_run import DryRun
from civicroster.sources.csv_files import CsvFiles
from civicroster.sources.feeds import Feeds
from civicroster.sources.folders import Folder
from civicroster.tables import CONTACT_SYNC_STATUS, CONTACTS
from tests.builders import with_failing_partition, utc, write_files
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql

VALID_FEEDS = {
    "places": [{"place_id": "P1", "state_abbr": "AA   "}],
    "techstacks": [{"tech_id": 1, "name": "Accela", "place_id": "P1"}],
    "customer_mappings": [
        {"mapping_id": 1, "customer_id": "A", "external_crm_id": "7"}
    ],
    "contacts": [{"contact_id": "1", "place_id": "P1", "phone": "1"}],
    "contact_sync_status": [{"contact_id": "unknown", "customer_id": "A"}],
}


def test_dry_run_counts_and_lists_violations_per_file(spark, tmp_path):
    files = {
        "a/places.csv": "place_id,state_abbr\nP1,Texas\nbroken",
        "a/techstacks.csv": "tech_id,name,place_id\n1, A,P1\n2, ,P1",
        "b/techstacks.csv": "tech_id,place_id\n01,P9",
        "c/techstacks.csv": "colour\nred",
    }
    dry_run = DryRun(CsvFiles.from_paths(spark, write_files(tmp_path, files)))
    report = collect_sorted_rows(dry_run.report())
    assert [row[2:-1] for row in report] == [
        (False, 1, 0, 1, 0, 0, 0, 1, 0),
        (False, 0, 1, 1, 1, 1, 0, 0, 0),
        (False, 0, 0, 1, 0, 1, 1, 0, 1),
        (True, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    preview_names = [
        [row["name"] for row in json.loads(file_report[-1])]
        for file_report in report[1:]
    ]
    assert preview_names == [["A"], [None], []]
    violations = [row[2] for row in collect_sorted_rows(dry_run.offending_rows())]
    assert violations == ["too_long", "bad_key", "bad_key,bad_reference,missing_value"]


def test_single_table_load_reads_csv_and_appends(spark, tmp_path):
    data_dir = write_files(
        tmp_path / "feeds", {"techstacks.csv": "name,tech_id\n A ,1\nbroken\n"}
    )
    for _ in range(2):
        loaded_df = load_techstacks(spark, data_dir, str(tmp_path / "tables"))
    assert collect_sorted_rows(loaded_df.select("tech_id", "name")) == [
        (1, "A"),
        (1, "A"),
    ]


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing the library's `except Exception` handlers."""


def crash_at_rename(monkeypatch: pytest.MonkeyPatch, should_crash) -> None:
    original_move_to = Folder.move_to

    def move_or_crash(folder: Folder, destination: Folder) -> None:
        if should_crash(destination.path):
            raise SimulatedCrash
        original_move_to(folder, destination)

    monkeypatch.setattr(Folder, "move_to", move_or_crash)


@pytest.mark.parametrize("step", range(6))
def test_multi_table_commit_is_atomic_on_crash(spark, warehouse, step):
    staged = [
        warehouse.table(name, "id long").stage(spark.range(1, numPartitions=1))
        for name in "ab"
    ]
    step_counter = count()
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedCrash):
        crash_at_rename(monkeypatch, lambda _: next(step_counter) == step)
        warehouse.commit(staged)
    assert [warehouse.has_table(name) for name in "ba"] == [step > 2] * 2


def test_contact_upsert_handles_split_replayed_and_failed_batches(
    spark, awkward_dir, warehouse
):
    feeds = Feeds(spark, awkward_dir)
    table = warehouse.keyed(CONTACTS)
    newer_df = feeds.contact_updates.filter("updated_at > '2024-04-10'")
    warehouse.write(CONTACTS, feeds.contacts)
    for batch_df in (newer_df, feeds.contact_updates.exceptAll(newer_df), newer_df):
        upsert(batch_df, CONTACTS, warehouse)
    with pytest.raises(Exception, match="made-up failure"):
        upsert(with_failing_partition(feeds.contacts), CONTACTS, warehouse)
    assert_matches_sql(table.read(), awkward_dir, expected_sql("upsert_contacts"))


def test_late_arriving_sync_status_does_not_overwrite_newer_rows(
    spark, awkward_dir, warehouse
):
    sync_df = Feeds(spark, awkward_dir).sync_status
    table = warehouse.keyed(CONTACT_SYNC_STATUS)
    newer_df = sync_df.filter("last_synced_at > '2024-04-10'")
    for batch_df in (newer_df, sync_df.exceptAll(newer_df), newer_df):
        table.merge(batch_df)
    assert_matches_sql(table.read(), awkward_dir, expected_sql("upsert_sync_status"))


def test_late_arriving_update_splits_scd2_version(spark, feeds_with, warehouse):
    def make_place(name: str, **fields) -> dict:
        return {"place_id": "P1", "display_name": name, **fields}

    updates = [
        make_place("Elm", updated_at=utc("2024-05-01")),
        make_place("Oak", updated_at=utc("2024-04-01")),
    ]
    feeds = Feeds(spark, feeds_with(places=[make_place("Elm")], place_updates=updates))
    history = PlaceHistory(warehouse)
    history.start_from(feeds.places)
    history.merge(feeds.place_updates.filter("display_name = 'Elm'"))
    assert history.read().count() == 1
    history.merge(feeds.place_updates)
    assert collect_sorted_rows(
        history.read().select("version", "entity_name", "valid_from", "valid_to")
    ) == [
        (1, "Elm", None, datetime(2024, 4, 1)),
        (2, "Oak", datetime(2024, 4, 1), datetime(2024, 5, 1)),
        (3, "Elm", datetime(2024, 5, 1), None),
    ]


def test_each_extract_contains_exactly_its_customers_rows(
    spark, awkward_dir, warehouse
):
    feeds = Feeds(spark, awkward_dir)
    write_extracts(
        feeds.places, feeds.mappings.replace("B", "Former"), feeds.techstacks, warehouse
    )
    manifest_df = write_extracts(
        feeds.places, feeds.mappings, feeds.techstacks, warehouse
    )
    customer_by_partition = {
        f"folder={row.folder}": row.customer_id for row in manifest_df.collect()
    }

    actual = Counter()
    latest_version_dir = max(
        Path(warehouse.folder.path).glob("customer_extracts/version=*")
    )
    for file in latest_version_dir.glob("extracts/*/*.csv"):
        header, *records = csv.reader(file.read_text(encoding="utf-8").splitlines())
        assert header[:2] == ["place_id", "entity_name"]
        for record in records:
            record[3] = float(record[3]) if record[3] else ""
            actual[customer_by_partition[file.parent.name], *record] += 1
    expected = collect_sorted_rows(
        run_sql(awkward_dir, expected_sql("mapped_entities"))
    )
    assert actual == Counter(
        tuple("" if v is None else v for v in row) for row in expected
    )
