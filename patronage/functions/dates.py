"""Date arithmetic that does not depend on the session's time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    month,
    sequence,
    trunc,
    unix_seconds,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400


def is_in_dates(date_col: str, dates: Iterable[date]) -> Column:
    """Like ``isin``, but also handles the year 1 dates reported by an unset point-of-sale clock."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"`{date_col}` IN ({date_literals})") if date_literals else lit(False)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index where consecutive months differ by one, even across year boundaries."""
    return year(date_col) * 12 + month(date_col)


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day in the inclusive range, or no rows if ``end_date < start_date``."""
    return explode(when(start_date <= end_date, sequence(start_date, end_date)))
