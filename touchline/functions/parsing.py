"""Strict string parsers. Malformed input returns null instead of raising an error or being coerced."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Accepted formats. Spark's own casts are more lenient and allow values such as "2020-1", "1d" or "Infinity".
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
_INTEGER_PATTERN = r"\A[ \t\r\n]*[+-]?\d+[ \t\r\n]*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (as midnight) into a timestamp without time zone."""
    text = text.cast("string")
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign and surrounding whitespace."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_double(text: Column) -> Column:
    """Parse a double from ASCII digits with an optional sign, decimal point, exponent and surrounding whitespace."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
