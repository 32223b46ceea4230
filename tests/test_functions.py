"""Unit tests for column expressions. All email addresses and phone numbers are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicroster.functions.contact import (
    is_well_formed_address,
    normalized_email,
    normalized_phone,
)
from civicroster.functions.csv import max_field_count, split_fields
from civicroster.functions.numbers import to_int, to_long, to_number
from civicroster.functions.text import contains_keyword, empty_if_null, trimmed, words
from civicroster.functions.times import (
    javascript_instant,
    shift_timestamp,
    to_instant,
    utc_date,
)
from civicroster.tables import named_or_unknown, status_or_unknown
from tests import session
from tests.builders import make_df, utc

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

EXAMPLES = {
    to_number: {
        " 12 ": 12.0,
        "040": 40.0,
        "-.5": -0.5,
        "1.20E+03": 1200.0,
        "16777217": 16777217.0,
        **dict.fromkeys(
            [None, "", "1,200", "n/a", "NaN", "Infinity", "12d", "\t1", "1\n", "١"]
        ),
    },
    to_int: {
        "040": 40,
        "7.9": 7,
        "-7.9": -7,
        "1e2": 100,
        "2147483648": None,
        "x": None,
    },
    to_long: {"9007199254740993": 2**53 + 1, " 7.0 ": 7, "9" * 20: None, "": None},
    trimmed: {" A.example ": "A.example", " ": "", "\ta\xa0": "\ta\xa0", None: None},
    empty_if_null: {None: "", "": "", " Al ": " Al "},
    named_or_unknown: {None: "Unknown Entity", "": "Unknown Entity", " ": " "},
    status_or_unknown: {None: "unknown", "": "", "OK": "OK"},
    normalized_email: {
        " ÉB@X.Example ": "éb@x.example",
        "A@x; B@y": "a@x; b@y",
        None: None,
    },
    normalized_phone: {
        "+1 (202) 555-0100": "+12025550100",
        "555-0100 x12": "555010012",
        "1+2": "1+2",
        "n/a ١٢": "",
        None: None,
    },
    is_well_formed_address: {
        "é@b.example": True,
        **dict.fromkeys(
            ["@b.c", "a@b", "a@@b.c", "a@b..c", "a@b.c.", "a\xa0@b.c"], False
        ),
    },
    words: {"Café_Mgr (50%)": ["café", "mgr", "50"], "--": []},
    to_instant: {
        "2024-03-05": utc("2024-03-05"),
        " 2024-03-10 02:30:00 ": utc("2024-03-10T02:30"),
        "2024-03-05T10:20:30.25Z": utc("2024-03-05T10:20:30.25"),
        "2024-03-05T10:20:30-05:00": utc("2024-03-05T15:20:30"),
        **dict.fromkeys([None, "2024", "2024-3-5", "2023-02-29", "1709634030", "now"]),
        **dict.fromkeys(["2024-03-05 10:20", "2024-03-05 24:00:00", "Tue Mar 05 2024"]),
    },
    javascript_instant: {
        "Tue Mar 05 2024 10:20:30 GMT-0500": utc("2024-03-05T15:20:30"),
        " Xyz Dec 31 2023 23:00:00 GMT+0530 (Any Zone) ": utc("2023-12-31T17:30"),
        **dict.fromkeys([None, "Fri Feb 30 2024 10:20:30 GMT+0000", "2024-03-05"]),
    },
}


def evaluate(spark, function, texts) -> list:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return df.select(function(F.col("text"))).toArrow().column(0).to_pylist()


def parse_fields(spark, lines: list[str]) -> list:
    max_fields = (
        make_df(spark, "text string", zip(lines))
        .agg(max_field_count(F.col("text")))
        .first()[0]
    )
    return evaluate(spark, lambda _: split_fields("text", max_fields), lines)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function, ansi):
    expected = EXAMPLES[function]
    with session.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(expected, evaluate(spark, function, expected), strict=True))
            == expected
        )


def test_keyword_match_is_literal_and_case_insensitive(spark):
    texts = ["CAFÉ_50%", "café 500", None]
    matches = evaluate(spark, lambda text: contains_keyword(text, "é_50%"), texts)
    assert matches == [True, False, None]


def test_utc_date_and_shift_timestamp_ignore_session_time_zone(spark):
    before_dst_change = ["2024-03-10T01:00:00Z"]
    dates = evaluate(spark, lambda text: utc_date(to_instant(text)), before_dst_change)
    shifted = evaluate(
        spark,
        lambda text: shift_timestamp(to_instant(text), timedelta(1)),
        before_dst_change,
    )
    assert (dates, shifted) == ([date(2024, 3, 10)], [utc("2024-03-11T01:00")])


def test_split_fields_handles_very_long_quoted_field(spark):
    line = 'a,"' + 'x\\",' * 50_000 + '",'
    assert parse_fields(spark, [line]) == [["a", 'x",' * 50_000, ""]]


_FIELDS = st.text(' a,"\\é#\t\uffff', max_size=5)


@few_large_examples
@given(st.lists(st.lists(_FIELDS, min_size=1, max_size=5), min_size=30))
def test_csv_records_round_trip(spark, records):
    def serialize_field(field: str) -> str:
        escaped = field.replace("\\", "\\\\").replace('"', '\\"')
        return f'"{escaped}"' if "," in field or '"' in field else field

    lines = [",".join(map(serialize_field, record)) for record in records]
    assert parse_fields(spark, lines) == records


_ZONES = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
_TIMES = st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=_ZONES)


@few_large_examples
@given(st.lists(_TIMES, min_size=30))
def test_timestamps_round_trip(spark, timestamps):
    iso_strings = [ts.isoformat() for ts in timestamps]
    javascript_strings = [
        ts.strftime("%a %b %d %Y %H:%M:%S GMT%z") for ts in timestamps
    ]
    instants = [ts.astimezone(UTC) for ts in timestamps]
    assert evaluate(spark, to_instant, iso_strings) == instants
    truncated_instants = [instant.replace(microsecond=0) for instant in instants]
    assert evaluate(spark, javascript_instant, javascript_strings) == truncated_instants
