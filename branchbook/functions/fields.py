"""Column expressions for strict parsing of raw CSV lines.

Spark's CSV reader checks only the columns a query reads, repairs malformed quoting and accepts values
such as ``1.5f`` or ``2024-1-5``. Validation must return the same rows for every query and identify the
invalid field, so lines are split and cast here with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# A field is either quoted, with backslash escapes, or ends at the next comma. Possessive quantifiers keep
# matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!")[^,]*+'
_LINE_PATTERN = rf"(?s)\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Accepted formats for each data type.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A(?:NaN|[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}(?:-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))?)?)?\z"
)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"(?s)({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Return null if it is empty."""
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.regexp_replace(unquoted, r'\\(["\\])', "$1"))
        .otherwise(field)
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``. Return null if it is null or invalid."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    text = F.trim(text)
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return F.when(text.rlike(_DATE_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP_PATTERN), _parse_utc_timestamp(text))
    return text.try_cast(data_type)


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse a well-formed timestamp, converting it to UTC if it ends with an offset."""
    # The cast ignores the time zone, but is much faster when there is none to look up.
    local_time = F.substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    has_offset = (F.octet_length(text) > len("yyyy-MM-ddTHH:mm:ss")) & F.substring(
        text, -6, 1
    ).isin("+", "-")
    utc_time = F.convert_timezone(F.substring(text, -6, 6), F.lit("UTC"), local_time)
    return F.when(has_offset, utc_time).otherwise(local_time)
