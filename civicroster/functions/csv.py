"""Parse individual CSV lines the same way as Spark's CSV file reader.

Fields are comma-delimited and may be double-quoted. Inside quotes, a backslash escapes a quote or
a backslash. Leading and trailing spaces are preserved, and a trailing comma adds a field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPICAL_FIELD_COUNT = 30
# Spark's parser accepts at most this many fields, regardless of how many quoted commas they hold.
_PARSER_MAX_COLUMNS = 20_480
_QUOTED_FIELD = r'(?s)(?<![^,])"[^"\\]*+(?:\\.[^"\\]*+)*+"(?![^,])'

# ``from_csv`` treats U+FFFF as a line separator and would leak the text after it into the next
# row. A carriage return, which no line contains, is used as its placeholder during parsing.
_LINE_END, _STAND_IN = "\uffff", "\r"


def is_blank_line(line: Column) -> Column:
    """Return true if the line has only spaces and control characters, and so is not a record."""
    return ~line.rlike(r"[^\x00-\x20]")


def max_field_count(line: Column) -> Column:
    """Aggregate: return the ``max_fields`` bound that :func:`split_fields` needs for the lines."""
    quoted_line_bound = F.when(line.contains('"'), _field_count_upper_bound(line))
    return F.coalesce(F.max(quoted_line_bound), F.lit(0))


def split_fields(line_col: str, max_fields: int) -> Column:
    """Split ``line_col`` into an array of fields, given the bound from :func:`max_field_count`."""
    upper_bound = _field_count_upper_bound(F.col(line_col))
    fields = F.when(~F.col(line_col).contains('"'), F.split(line_col, ","))
    for width in sorted({_TYPICAL_FIELD_COUNT, max(max_fields, _TYPICAL_FIELD_COUNT)}):
        fields = fields.when(
            upper_bound <= width, _parse_line(line_col, min(width, _PARSER_MAX_COLUMNS))
        )
    return fields


def _field_count_upper_bound(line: Column) -> Column:
    """Return an upper bound on the field count. A stray quote may make any comma a delimiter."""
    unquoted_text = F.regexp_replace(line, _QUOTED_FIELD, "")
    return F.size(
        F.split(F.when(unquoted_text.contains('"'), line).otherwise(unquoted_text), ",")
    )


def _parse_line(line_col: str, width: int) -> Column:
    """Parse a line with ``from_csv``, preserving trailing empty fields.

    Spark pads short records with nulls, so an empty last field must not parse as null. Quoted
    empty strings are read as a sentinel character that no value contains during parsing, and a
    placeholder letter is appended after a trailing comma. Both are removed afterwards.
    """
    field_names = [f"_{index}" for index in range(width)]
    has_trailing_comma = F.col(line_col).endswith(",")
    schema = ", ".join(f"{name} string" for name in field_names)
    fields_sql = ", ".join(f"record.{name}" for name in field_names)
    line_sql = f"replace({line_col}, '{_LINE_END}', '{_STAND_IN}') || if({line_col} LIKE '%,', 'x', '')"
    record_sql = f"from_csv({line_sql}, '{schema}', map('emptyValue', '{_LINE_END}'))"
    joined_sql = f"transform(array({record_sql}), record -> array_join(array({fields_sql}), '\n', ''))[0]"
    padding_pattern = F.when(has_trailing_comma, r"x\n*\z").otherwise(r"\n+\z")
    text = F.regexp_replace(F.expr(joined_sql), padding_pattern, "")
    return F.split(F.translate(text, _STAND_IN + _LINE_END, _LINE_END), "\n")
