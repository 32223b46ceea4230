"""Timestamp parsing and arithmetic. All results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
_ISO_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]{_TIME_PATTERN}(?:\.\d++)?+(?:Z|[+-]\d\d:\d\d)?+)?+\z"

_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_JS_DATE_PATTERN = (
    rf"^[A-Za-z]{{3}} ({'|'.join(_MONTHS)}) (\d{{2}}) ({_YEAR_PATTERN}) ({_TIME_PATTERN})"
    r" GMT([+-]\d{2})(\d{2})(?: \(.*\))?\z"
)


def to_instant(text: Column) -> Column:
    """Parse an ISO date with optional time, fraction and offset (default UTC); null if invalid."""
    trimmed = F.trim(text)
    suffix = (
        F.when(F.octet_length(trimmed) == len("YYYY-MM-DD"), "T00:00:00Z")
        .when(
            trimmed.endswith("Z")
            | F.substring(trimmed, -len("+HH:MM"), 1).isin("+", "-"),
            "",
        )
        .otherwise("Z")
    )
    return F.when(
        trimmed.rlike(_ISO_PATTERN), F.concat(trimmed, suffix).try_cast("timestamp_ltz")
    )


def javascript_instant(text: Column) -> Column:
    """A real date written like ``Tue Mar 05 2024 10:20:30 GMT-0500 (EST)``; otherwise null.

    The numeric offset decides. The weekday and the optional zone name are not checked.
    """
    trimmed = F.trim(text)
    month = F.array_position(F.lit(_MONTHS), F.substring(trimmed, 5, 3)).cast("string")
    iso = F.replace(
        F.regexp_replace(trimmed, _JS_DATE_PATTERN, "$3-MM-$2T$4$5:$6"),
        F.lit("MM"),
        month,
    )
    return F.when(trimmed.rlike(_JS_DATE_PATTERN), iso.try_cast("timestamp_ltz"))


def period_index(timestamp: Column, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / int(period.total_seconds()))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def shift_timestamp(timestamp: Column, delta: timedelta) -> Column:
    """Shift the timestamp by an exact duration. Adding an interval would be affected by DST."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + delta // timedelta(microseconds=1)
    )
