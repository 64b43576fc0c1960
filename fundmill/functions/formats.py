"""Parsers for the publishers' text formats. Malformed values parse to null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ENCODING = "ISO-8859-1"
SEPARATOR = ";"

_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE = _DATE + r" [0-9]{2}:[0-9]{2}"
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.when(text != "", text)


def parse_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and decimal part as a double."""
    return _cast_if_matches(text, _NUMBER, "double")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE, "date")


def parse_compact_date(text: Column) -> Column:
    """Parse a valid yyyyMMdd date from the start of the text."""
    return parse_date(
        F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    )


def parse_minute(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm as a timestamp without a time zone."""
    return _cast_if_matches(text, _MINUTE, "timestamp_ntz")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Only lines with a quote need the slow path."""
    field_pattern = F.lit(f"({_QUOTED_FIELD}|[^{SEPARATOR}]*+){SEPARATOR}")
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(SEPARATOR)), field_pattern, 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, SEPARATOR)
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape doubled quotes inside it."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
