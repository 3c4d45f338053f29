"""CSV line validation and numeric field parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length, regexp_extract, when

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LENIENT_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+[^,]*+'
_MAX_PARSED_FIELDS = 20_000


def truncate_fields(line: Column, max_fields: int) -> Column:
    """Truncate the line to ``max_fields`` fields if it could exceed Spark's CSV column limit."""
    prefix_pattern = rf"\A{_LENIENT_FIELD}(?:,{_LENIENT_FIELD}){{0,{max_fields - 1}}}"
    may_exceed_limit = octet_length(line) >= _MAX_PARSED_FIELDS
    return when(may_exceed_limit, regexp_extract(line, prefix_pattern, 0)).otherwise(
        line
    )


def is_well_formed(line: Column, field_count: int) -> Column:
    """Check whether the line has exactly ``field_count`` fields and valid quoting."""
    return line.rlike(rf"\A{','.join([_FIELD] * field_count)}\z")


def to_long(field: Column) -> Column:
    """Parse digits with an optional minus sign as a long; null if invalid or out of range."""
    return when(field.rlike(r"\A-?\d+\z"), field.try_cast("long"))


def to_double(field: Column) -> Column:
    """Parse decimal or scientific notation as a double; null for e.g. "12,50", "NaN" or "1d"."""
    is_number = field.rlike(r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z")
    return when(is_number, field.try_cast("double"))


def is_plain_decimal(field: Column) -> Column:
    """Check whether the field is digits with an optional minus sign and fractional part."""
    return coalesce(field.rlike(r"\A-?\d++(?:\.\d++)?\z"), lit(False))
