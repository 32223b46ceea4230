"""Tests for row filters and feed cleaning under schema drift. All rows are synthetic."""

from datetime import datetime

import pytest

from civicroster.operators.cleaning import clean
from civicroster.sources.feeds import Feeds
from civicroster.tables import (
    CONTACT_SYNC_STATUS,
    CONTACTS,
    CUSTOMER_MAPPINGS,
    TABLES,
    TECHSTACKS,
)
from tests.builders import make_df, utc
from tests.compare import collect_sorted_rows
from tests.session import get_physical_plan

MISSING_VALUES = [None, "", "  "]


@pytest.mark.parametrize(
    ("table", "columns", "other", "kept"),
    [
        (CONTACTS, "emails string, phone string", "n/a", []),
        (CONTACTS, "emails string, phone string", "+", [None, "", ""]),
        (CONTACTS, "phone string, emails string", " ", []),
        (TECHSTACKS, "name string, type string", "x", []),
        (CUSTOMER_MAPPINGS, "customer_id string, external_crm_id string", "x", ["  "]),
        (CUSTOMER_MAPPINGS, "external_crm_id string, customer_id string", "x", ["  "]),
        (CONTACT_SYNC_STATUS, "contact_id string, customer_id string", "x", ["", "  "]),
    ],
)
def test_filters_apply_table_specific_missing_value_rules(
    spark, table, columns, other, kept
):
    feed_df = make_df(spark, columns, [(value, other) for value in MISSING_VALUES])
    assert [row[0] for row in clean(feed_df, table).collect()] == kept


def test_skips_filter_when_required_columns_are_missing(spark):
    assert clean(make_df(spark, "emails string", [(None,)]), CONTACTS).count() == 1


def test_columns_match_case_sensitively_and_others_pass_through(spark):
    row = clean(
        make_df(spark, "Emails string, note string", [(" A ", " B ")]), CONTACTS
    ).first()
    assert (row.Emails, row.note) == (" A ", " B ")


def test_only_absent_audit_columns_default_to_load_time(spark):
    cleaned_df = clean(
        make_df(spark, "created_at string", [(None,)]), CONTACTS, utc("2030-01-02")
    )
    assert collect_sorted_rows(cleaned_df.select("created_at", "updated_at")) == [
        (None, datetime(2030, 1, 2))
    ]


def test_casts_numeric_ids_to_strings(spark):
    feed_df = make_df(spark, "customer_id int, external_crm_id bigint", [(42, 7)])
    assert collect_sorted_rows(
        clean(feed_df, CUSTOMER_MAPPINGS).drop("created_at")
    ) == [("42", "7")]


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_cleaning_is_idempotent_and_needs_no_shuffle(spark, awkward_dir, table):
    cleaned_df = Feeds(spark, awkward_dir).read(table)
    assert collect_sorted_rows(
        clean(cleaned_df, table, utc("2030-01-02"))
    ) == collect_sorted_rows(cleaned_df)
    assert "Exchange" not in get_physical_plan(cleaned_df)
