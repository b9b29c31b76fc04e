"""Strict parsers for strings from point-of-sale systems. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, rtrim, typeof, when

# Spark's own casts also accept "2024", "1e3" or a zone offset; these patterns do not.
_TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z? *\z"
_PRICE_PATTERN = r"^ *[+-]?\d+(?:\.\d+)? *\z"
# The time zone lookup dominates the cost of the cast, so omit the suffix in UTC sessions.
_UTC_SUFFIX = "if(current_timezone() IN ('UTC', 'Etc/UTC'), '', 'Z')"


def parse_time(time: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, with optional ``T``, fractional seconds and ``Z``.

    Values in a timestamp-typed column are returned unchanged.
    """
    text = time.cast("string")
    utc_text = concat(rtrim(text, lit("Z ")), expr(_UTC_SUFFIX))
    native_timestamp = when(typeof(time) == "timestamp", time.try_cast("timestamp"))
    return native_timestamp.when(
        text.rlike(_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp")
    )


def parse_price(text: Column) -> Column:
    """Parse a plain signed decimal, rounding half away from zero to cents."""
    return when(text.rlike(_PRICE_PATTERN), text.try_cast("decimal(10,2)"))
