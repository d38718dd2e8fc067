"""Strict conversions from strings to typed values.

Spark's casts are too lenient for input feeds: they accept exponents, fractional integers and timestamps without
a time. Each conversion validates the format first, and returns null for malformed input and for invalid or
out-of-range values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from remanso.functions.text import is_full_match, trim_to_null
from remanso.schemas import MONEY, TIMESTAMP

# Standard string formats.
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?\d+(?:\.\d+)?"
BOOLEAN_PATTERN = r"(?i:true|false)"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"
ISO_TIMESTAMP_PATTERN = DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d+)?"
ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

# Brazilian locale formats: "R$ 1.234,56" and "14/03/2025 15:05" (UTC-3).
LOCAL_AMOUNT_PATTERN = r"(?:R\$ )?-?(?:\d+|\d{1,3}(?:\.\d{3})++),\d\d"
LOCAL_TIMESTAMP_PATTERN = r"\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d(?::\d\d)?"
LOCAL_ZONE_OFFSET = "-03:00"

_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_PATTERNS_BY_TYPE = {
    IntegralType: INTEGER_PATTERN,
    FractionalType: DECIMAL_PATTERN,
    BooleanType: BOOLEAN_PATTERN,
    DateType: DATE_PATTERN,
}


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a string that exactly matches the standard format for `data_type`."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampType):
        return F.when(
            is_full_match(text, TIMESTAMP_PATTERN), _to_timestamp_in_zone(text, "Z")
        )
    for type_class, pattern in _PATTERNS_BY_TYPE.items():
        if isinstance(data_type, type_class):
            return F.when(is_full_match(text, pattern), text.try_cast(data_type))
    raise ValueError(f"no text form for type {data_type.simpleString()}")


def convert_text(text: Column | str, data_type: DataType) -> Column:
    """Parse a field from a text extract, trimming surrounding spaces and treating blanks as null."""
    if isinstance(data_type, StringType):
        return trim_to_null(text)
    return parse_value(F.trim(text), data_type)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional fractional seconds and zone offset, defaulting to UTC."""
    with_offset = F.when(
        is_full_match(text, ISO_TIMESTAMP_PATTERN + ZONE_OFFSET_PATTERN),
        text.try_cast("timestamp"),
    )
    return with_offset.when(
        is_full_match(text, ISO_TIMESTAMP_PATTERN), _to_timestamp_in_zone(text, "Z")
    )


def parse_local_amount(text: Column, data_type: DataType = MONEY) -> Column:
    """Parse an amount with a decimal comma, optional thousands separators (dots) and an optional currency symbol."""
    normalized = F.translate(text, ",.R$ ", ".")
    return F.when(
        is_full_match(text, LOCAL_AMOUNT_PATTERN), normalized.try_cast(data_type)
    )


def parse_local_time(text: Column) -> Column:
    """Parse a day-first local timestamp, with or without seconds."""
    with_seconds = F.rpad(text, len("dd/MM/yyyy HH:mm:ss"), ":00")
    year_first = F.regexp_replace(with_seconds, r"\A(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1")
    return F.when(
        is_full_match(text, LOCAL_TIMESTAMP_PATTERN),
        _to_timestamp_in_zone(year_first, LOCAL_ZONE_OFFSET),
    )


def parse_local_format(text: Column, data_type: DataType) -> Column:
    """Parse an amount or timestamp in the Brazilian format; return null for any other type."""
    if isinstance(data_type, FractionalType):
        return parse_local_amount(text, data_type)
    return (
        parse_local_time(text)
        if isinstance(data_type, TimestampType)
        else F.lit(None).cast(data_type)
    )


def convert_typed(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Convert a non-string value more strictly than a cast, regardless of the session time zone.

    Return null when converting a fractional value to an integer, or between numeric, datetime and boolean
    types. Dates and timestamps without a time zone are treated as UTC.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, _DATETIME_TYPES):
        timestamp_ntz = (
            _to_utc_timestamp_ntz(value)
            if source_type == TIMESTAMP
            else value.cast("timestamp_ntz")
        )
        if target_type == TIMESTAMP:
            return _to_timestamp_in_zone(timestamp_ntz.cast("string"), "Z")
        return (
            timestamp_ntz
            if isinstance(target_type, (*_DATETIME_TYPES, StringType))
            else F.lit(None)
        ).cast(target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        converted = value.try_cast(target_type)
        return (
            F.when(converted == value, converted)
            if isinstance(target_type, IntegralType)
            else converted
        )
    if isinstance(source_type, NumericType | BooleanType) and not isinstance(
        target_type, StringType
    ):
        return F.lit(None).cast(target_type)
    return value.try_cast(target_type)


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def _to_timestamp_in_zone(timestamp_text: Column, zone: str) -> Column:
    return F.concat(timestamp_text, F.lit(zone)).try_cast("timestamp")
