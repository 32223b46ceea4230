"""Tests for CSV ingestion. The test data is synthetic and some of it is intentionally malformed."""

import gzip
from random import Random

import pytest
from pyspark.errors import AnalysisException

from civicroster.jobs import all_jobs
from civicroster.sources.csv_files import CsvFiles, scan_csv
from civicroster.tables import DEFAULT_LOAD_TIME, PLACES, TECHSTACKS
from tests.builders import FEED_COLUMNS, write_files
from tests.compare import collect_sorted_rows
from tests.session import settings

TECHSTACKS_CSV = """tech_id,name,place_id
1,Accela,P1
2,TooFew
3,TooMany,P1,extra
4,"",P2
5,"Maps, \\"Pro\\"",P2
"""
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


def technologies(files: CsvFiles) -> list[tuple]:
    cleaned_df = files.cleaned(TECHSTACKS, DEFAULT_LOAD_TIME)
    return collect_sorted_rows(cleaned_df.select("tech_id", "name", "place_id"))


def test_scan_csv_infers_types_and_drops_malformed_records(spark, tmp_path):
    df = scan_csv(spark, write_files(tmp_path, {"a.csv": TECHSTACKS_CSV}))
    assert collect_sorted_rows(df) == [
        (1, "Accela", "P1"),
        (4, None, "P2"),
        (5, 'Maps, "Pro"', "P2"),
    ]
    assert df.count() == 3


@pytest.mark.parametrize("read", [scan_csv, CsvFiles.from_paths])
def test_missing_path_raises(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "absent"))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    data_dir = write_files(
        tmp_path,
        {
            "plain/techstacks.csv": TECHSTACKS_CSV,
            "from windows+/techstacks.csv": "\ufeffplace_id,name,tech_id\r\n007, Desk ,6\r\n",
            "nameless/techstacks.csv": "\n  \ntech_id\n7\n\n",
            "parts/techstacks.csv/0": "tech_id,name\n8,A\n",
            "parts/techstacks.csv/1": "name,tech_id\nB,9\n",
            "capital/techstacks.csv": "tech_id,Name\n10,A\n",
            "twice/techstacks.csv": "name,name\nA,B\n",
            "blank/techstacks.csv": "\n",
            "no bytes/techstacks.csv": "",
            "mixed/techstacks.csv/0": "tech_id,name\n11,A\n",
            "mixed/techstacks.csv/1": "colour\nred\n",
            "other/old_techstacks.csv": TECHSTACKS_CSV,
        },
    )
    files = CsvFiles.from_paths(spark, data_dir)
    assert technologies(files) == [
        (1, "Accela", "P1"),
        (5, 'Maps, "Pro"', "P2"),
        (6, "Desk", "007"),
        (7, None, None),
        (8, "A", None),
        (9, "B", None),
        (11, "A", None),
    ]
    assert {
        row[0].split("/")[-2]: row[2:] for row in collect_sorted_rows(files.ledger())
    } == {
        "plain": (False, 2, 1, 2),
        "from windows+": (False, 0, 0, 1),
        "nameless": (False, 0, 0, 1),
        "parts": (False, 0, 0, 2),
        "capital": (True, 0, 0, 0),
        "twice": (True, 0, 0, 0),
        "blank": (False, 0, 0, 0),
        "no bytes": (False, 0, 0, 0),
        "mixed": (True, 0, 0, 1),
    }


def test_reads_compressed_part_files(spark, tmp_path):
    (tmp_path / "techstacks.csv").mkdir()
    (tmp_path / "techstacks.csv/0.gz").write_bytes(
        gzip.compress(b"tech_id,name\n1,A\n")
    )
    assert technologies(CsvFiles.from_paths(spark, str(tmp_path))) == [(1, "A", None)]


def test_repeated_header_line_is_read_as_data(spark, tmp_path):
    data_dir = write_files(tmp_path, {"techstacks.csv": "name,type\ntype,name\n" * 100})
    with settings(spark, SMALL_SPLITS_CONF):
        names = [
            name for _, name, _ in technologies(CsvFiles.from_paths(spark, data_dir))
        ]
    assert names == ["name"] * 99 + ["type"] * 100


def test_table_read_skips_files_of_other_tables(spark, tmp_path):
    places_path = tmp_path / "places.csv/0.gz"
    places_path.parent.mkdir()
    places_path.write_bytes(gzip.compress(b"place_id\nP1\n"))
    files = CsvFiles.from_paths(
        spark, write_files(tmp_path, {"techstacks.csv": TECHSTACKS_CSV})
    )

    places_path.write_bytes(b"corrupted on purpose once its header has been read")
    assert len(technologies(files)) == 2
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.cleaned(PLACES, DEFAULT_LOAD_TIME).collect()


def test_unrecognized_file_name_requires_explicit_table(spark, tmp_path):
    path = f"{write_files(tmp_path, {'uses_2024.csv': TECHSTACKS_CSV})}/uses_2024.csv"
    with pytest.raises(ValueError, match="uses_2024.csv"):
        CsvFiles.from_paths(spark, path)
    assert len(technologies(CsvFiles.from_paths(spark, path, TECHSTACKS))) == 2


@pytest.mark.parametrize("job", ["check_primary_keys"])
def test_reports_match_for_csv_and_parquet(spark, tmp_path, feeds_with, job):
    feeds = {
        "places": [
            {"place_id": "007", "url": " a "},
            {"place_id": "007", "lat": "1.5"},
        ],
        "techstacks": [
            {"tech_id": 1, "name": " A"},
            {"tech_id": 1, "name": "B"},
            {"tech_id": 2},
        ],
        "customer_mappings": [{"customer_id": "A", "external_crm_id": "01"}],
        "contacts": [{"contact_id": "1", "emails": "A@B"}, {"contact_id": "2"}],
        "contact_sync_status": [{"contact_id": "1", "customer_id": "A"}],
    }

    def to_csv(feed: str) -> str:
        columns = FEED_COLUMNS[feed].split()[::-1]
        records = (
            [str(row.get(column, "")) for column in columns] for row in feeds[feed]
        )
        return "\n".join(map(",".join, [columns, *records]))

    files = {f"{feed}.csv": to_csv(feed) for feed in feeds}
    data_dirs = write_files(tmp_path, files), feeds_with(**feeds)
    csv_rows, parquet_rows = (
        collect_sorted_rows(all_jobs()[job](spark, data_dir)) for data_dir in data_dirs
    )
    assert csv_rows == parquet_rows != []
