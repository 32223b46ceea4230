"""Test data quality checks and reports on small synthetic feeds with hand-computed results."""

import math
from datetime import datetime

import pytest

from civicroster.jobs import all_jobs
from tests.awkward import feed_lines
from tests.builders import records, utc, write_feeds
from tests.compare import collect_sorted_rows

APRIL = datetime(2024, 4, 1)
MAY = datetime(2024, 5, 2)

FEEDS = {
    "places": records(
        "place_id state_abbr pop_estimate_2022",
        ("P1", "AA  ", "100"),
        ("P1", "AA  ", "1.5e2"),
        ("P2", " BB", "many"),
        (None, "CC", "7"),
    ),
    "contacts": records(
        "contact_id place_id first_name last_name emails phone title created_at",
        ("1", "P1", "Jo", "Smith", "jo@a", None, "Finance Director", "2020-01-01"),
        ("1", "P1", "Jo", "Smith", "jo@a", None, "Finance Director", "2020-01-01"),
        ("2", "P1", " JO", "Smyth", " JO@A", "555-0100", " ", "2021-01-01"),
        ("3", "p1", "Al", "Jones", None, "1", "Deputy clerk of court", None),
        ("4", "P9", "Cy", "Gone", " ", "none", "Finance", None),
        ("5", "P2", "Di", "Brown", "di@b", None, "Clerk", None),
    ),
    "contact_updates": records(
        "contact_id place_id first_name last_name emails title updated_at",
        ("1", "P1", "Jo", "Smith", "JO@A ", "Finance Director", utc("2024-04-01")),
        ("5", "P1", "Di", "Brown", "di@b", "Mayor", utc("2024-05-02")),
        ("4", "P9", "Cy", "Back", "cy@c", None, None),
        ("6", "P1", "No", "Way", None, None, None),
    ),
    "techstacks": records(
        "tech_id name place_id",
        (1, "A", "P1"),
        (1, None, "P9"),
        (2, "x" * 256, ""),
        (3, "B", None),
    ),
    "customer_mappings": records(
        "mapping_id customer_id external_crm_id place_id account_owner",
        (1, "A", "a1", "P1", "Kim"),
        (2, "A", "a2", "P1", "Kim"),
        (3, "A", "a3", "P2", None),
        (4, "B", None, "P1", "Lee"),
    ),
    "contact_sync_status": records(
        "contact_id customer_id synced_status last_synced_at",
        ("1", "A", "synced", "2024-04-01"),
        ("1", "A", "failed: timeout", "2024-05-02"),
        ("1", "A", None, "never"),
        ("2", "A", "synced", "2024-04-01"),
        ("01", "A", " SYNCED", "2024-05-02"),
        ("4", "A", "pending", None),
        ("1", "B", "synced", "never"),
        ("5", None, "synced", None),
    ),
    "feed_lines": feed_lines(
        {
            "a/techstacks.csv": [
                "",
                "name,tech_id,Type",
                '"1,5",007,""',
                "2,+8,",
                "3,x",
            ],
            "b/other.csv": ["size,day", "1,2024-02-29", "1e3, 2024-03-01T00:00:00Z"],
        }
    ),
}


def expected_title_score(num_keywords: int, word_count: int) -> float:
    """Return the BM25 score given titles of 2, 4 and 1 words, with each keyword in one title."""
    return (
        num_keywords
        * math.log(1 + 2.5 / 1.5)
        * 2.2
        / (1 + 1.2 * (0.25 + 0.75 * word_count / (7 / 3)))
    )


# These jobs return full rows, but the first column is enough to identify them.
EXPECTED_IDS = {
    ("check_primary_key", "places"): [None, "P1", "P1"],
    ("check_composite_key",): ["1", "1", "1"],
    ("check_foreign_key", "contacts"): ["3"],
    ("check_not_null", "customer_mappings"): [4],
    ("check_max_length", "places"): ["P2"],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("by-hand"), **FEEDS)


@pytest.mark.parametrize("call", EXPECTED_IDS, ids="-".join)
def test_constraint_checks_return_violating_rows(spark, data_dir, call):
    violations = collect_sorted_rows(all_jobs()[call[0]](spark, data_dir, *call[1:]))
    assert [row[0] for row in violations] == EXPECTED_IDS[call]
