"""Predicates and transformations for string columns.

The feeds represent missing values as null, ``''`` or spaces. The cleaning rules treat these
differently, so each function documents which it handles. Trimming removes U+0020 only.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "


def is_non_empty(text: Column) -> Column:
    """Return true unless the text is null or empty; spaces count as content. Never null."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Return true for null, empty or spaces-only text. Never null."""
    return text.isNull() | (F.trim(text) == "")


def trimmed(text: Column) -> Column:
    """Remove leading and trailing spaces."""
    return F.trim(text)


def normalize_text(text: Column) -> Column:
    """Trim and lowercase the text so that manually entered values can be compared."""
    return F.lower(F.trim(text))


def empty_if_null(text: Column) -> Column:
    """Replace null with ``''``."""
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: Column) -> Column:
    """Replace ``''`` with null."""
    return F.nullif(text, F.lit(""))


def contains_keyword(text: Column, keyword: str | Column) -> Column:
    """Check for a literal, case-insensitive substring. ``%`` and ``_`` are not wildcards."""
    return F.lower(text).contains(F.lower(F.lit(keyword)))


def words(text: Column) -> Column:
    """Tokenize the text into lowercase runs of letters and decimal digits, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase the text and keep only letters and decimal digits."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", "")


def collect_sorted_set(text: Column | str) -> Column:
    """Aggregate: collect the distinct non-null values into an array sorted by code point.

    Intended for low-cardinality columns, such as technologies or customers. Values are
    deduplicated before the shuffle, so a group's cost depends on its distinct count rather than
    its row count.
    """
    return F.sort_array(F.collect_set(text))


def concat_distinct(text: Column | str) -> Column:
    """Aggregate: join :func:`collect_sorted_set` with commas, or return null if it is empty."""
    values = collect_sorted_set(text)
    return F.when(F.size(values) > 0, F.array_join(values, LIST_SEPARATOR))


def row_digest(*columns: Column | str) -> Column:
    """Return a SHA-256 hash of the values, for comparing rows without shuffling every column."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
