"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

WIDE_MONEY = "decimal(38,2)"


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum an amount, optionally filtered by ``where``. Nulls and empty sums count as 0."""
    amount = col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else when(where, amount)
    return coalesce(F.sum(filtered_amount), lit(0)).cast(WIDE_MONEY)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to cents; null unless the denominator is positive.

    Spark reduces the scale to 6 when dividing maximum-precision decimals, and double rounding would
    turn 0.0049999 into 0.01. A lower-precision numerator gives the quotient a scale of at least 14.
    """
    return when(
        denominator > 0, F.round(numerator.try_cast("decimal(24,2)") / denominator, 2)
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(amount: Column | str) -> Column:
    """Return the unrounded mean of non-null amounts; ``avg`` would round decimals to six places."""
    return ratio(F.sum(amount), count(amount))


def rounded_mean(amount: Column | str) -> Column:
    """Return the mean of non-null amounts, rounded to cents."""
    return rounded_ratio(F.sum(amount), count(amount))
