"""Column expressions for emails, phone numbers and sync statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicroster.functions.text import normalize_text, is_blank

# Space, tab, line breaks and the non-breaking space.
_WHITESPACE = r" \t\n\r\xa0"
_EMAIL_PATTERN = (
    rf"^[^@{_WHITESPACE}]++@[^@.{_WHITESPACE}]++(?:\.[^@.{_WHITESPACE}]++)++\z"
)


def normalized_email(emails: Column) -> Column:
    """Trim and lowercase the whole field without splitting or validating it."""
    return normalize_text(emails)


def normalized_phone(phone: Column) -> Column:
    """Keep only ASCII digits and plus signs, regardless of their position."""
    return F.regexp_replace(phone, "[^0-9+]", "")


def is_reachable(emails: Column, phone: Column) -> Column:
    """Return true if the email or phone field is non-empty after normalization. Never null."""
    return ~is_blank(emails) | (phone.isNotNull() & phone.rlike("[0-9+]"))


def is_well_formed_address(address: Column) -> Column:
    """Return true for ``local@label.label`` without whitespace. Non-ASCII letters are allowed."""
    return address.rlike(_EMAIL_PATTERN)


def is_failure(status: Column) -> Column:
    """Return true for ``failed`` (case-insensitive), optionally followed by an error message."""
    return normalize_text(status).startswith("failed")
