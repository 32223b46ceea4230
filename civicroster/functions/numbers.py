"""String-to-number casts that return null for invalid input, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept 'NaN', 'Infinity', '12d', hexadecimal floats and tabs.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_integer(text: Column) -> Column:
    """Return true for one or more ASCII digits with an optional sign and surrounding spaces."""
    return text.rlike(_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Return true for a decimal with optional sign, fraction, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def to_number(text: Column) -> Column:
    """Cast to double, returning null for non-numeric text."""
    return F.when(is_number(text), text.try_cast("double"))


def to_int(text: Column) -> Column:
    """Cast to int, truncating toward zero. Return null on invalid input or 32-bit overflow."""
    return to_number(text).try_cast("int")


def to_long(text: Column) -> Column:
    """Cast like :func:`to_int`, but to 64 bits. Integers skip the double cast to stay exact."""
    return F.when(is_integer(text), text.try_cast("long")).otherwise(
        to_number(text).try_cast("long")
    )
