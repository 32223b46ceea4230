"""Test searches on small synthetic feeds with hand-computed results."""

import re

import pytest
from pyspark.sql import functions as F

from civicroster.expected import expected_sql
from civicroster.plans.search.directory import EntityDirectory, build_entity_directory
from civicroster.plans.search.lookups import search_contacts_unkeyed_counts
from civicroster.plans.search.refresh import StoredTitleSearch
from civicroster.plans.search.saved import SavedSearches
from civicroster.sources.feeds import Feeds
from tests.builders import make_df, records, utc, write_feeds
from tests.compare import collect_sorted_rows, run_sql
from tests.session import get_physical_plan, settings


@pytest.fixture(scope="module")
def towns(tmp_path_factory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("towns"),
        places=records(
            "place_id display_name pop_estimate_2022 state_abbr",
            ("P1", "Birch", "50000", "AA"),
            ("P2", "Alder", "10000", "BB"),
            ("P3", "Cedar", "20000", None),
        ),
        contacts=records(
            "contact_id place_id emails title",
            ("1", "P1", "bob@a.example", "Finance Director"),
            ("2", "P1", "al@a.example", "VP FINANCE"),
            ("3", "P2", "bobbi@b.example", "Financial Analyst"),
            ("4", "P3", "cy@c.example", "Refinance Lead"),
            ("5", None, "bob@d.example", "Finance"),
        ),
        techstacks=records(
            "name place_id",
            ("Maps", "P1"),
            ("Accela", "P1"),
            ("Accela", "P1"),
            ("Accela", "P2"),
        ),
        customer_mappings=records(
            "customer_id external_crm_id place_id",
            ("CustomerA", "A1", "P1"),
            ("CustomerA", "A1", "P1"),
            ("CustomerA", "A3", "P3"),
            ("CustomerB", "B2", "P2"),
        ),
    )


def test_search_without_join_key_matches_unrelated_contacts(spark, towns):
    assert collect_sorted_rows(search_contacts_unkeyed_counts(spark, towns)) == [
        ("P1", 2, 4, 2)
    ]


def test_read_state_uses_partition_pruning(spark, towns, warehouse):
    for _ in range(2):
        rebuilt_df = build_entity_directory(spark, towns, warehouse.folder.path)
    assert rebuilt_df.count() == 3
    directory = EntityDirectory(warehouse)
    assert collect_sorted_rows(
        directory.read_state("AA").select("place_id", "contacts")
    ) == [("P1", 2)]
    assert collect_sorted_rows(directory.read_state(None).select("place_id")) == [
        ("P3",)
    ]
    assert (
        "= AA)]"
        in get_physical_plan(directory.read_state("AA")).split("PartitionFilters")[1]
    )


def test_saved_searches_match_contact_versions_from_both_feeds(spark, awkward_dir):
    feeds = Feeds(spark, awkward_dir)
    columns = ["search_id", "contact_id", "place_id"]
    searches = SavedSearches(
        feeds.raw("saved_searches"), feeds.places, feeds.techstacks
    )
    contact_versions_df = feeds.contacts.unionByName(feeds.contact_updates)
    expected = run_sql(awkward_dir, expected_sql("saved_search_matches")).select(
        columns
    )
    assert set(
        collect_sorted_rows(searches.matches(contact_versions_df).select(columns))
    ) == set(collect_sorted_rows(expected))


def test_stored_search_refresh_tracks_contact_moves_and_is_idempotent(
    spark, towns, warehouse
):
    def make_contact_update(place_id: str, updated_at: str):
        update_df = make_df(
            spark,
            "place_id string, updated_at timestamp",
            [(place_id, utc(updated_at))],
        )
        return update_df.withColumns(
            {"contact_id": F.lit("4"), "title": F.lit("Finance")}
        )

    feeds = Feeds(spark, towns)
    search = StoredTitleSearch(warehouse, feeds.places)
    search.start_from(feeds.contacts)
    expected_april = [("P2", 0, 1, "entered"), ("P3", 1, 0, "left")]
    assert (
        collect_sorted_rows(
            search.refresh(make_contact_update("P2", "2024-04-01"), "april")
        )
        == expected_april
    )
    expected_may = [("P1", 2, 3, "stayed"), ("P2", 1, 0, "left")]
    assert (
        collect_sorted_rows(
            search.refresh(make_contact_update("P1", "2024-05-01"), "may")
        )
        == expected_may
    )
    assert (
        collect_sorted_rows(
            search.refresh(make_contact_update("P3", "2024-03-01"), "late")
        )
        == []
    )
    assert (
        collect_sorted_rows(
            search.refresh(make_contact_update("P2", "2024-04-01"), "april")
        )
        == expected_april
    )
    assert collect_sorted_rows(search.read()) == [("P1", 3)]
