"""Customer lifetime value (CLV): each customer's cumulative spend, including options.

Lines are aggregated to one row per customer and day before any window function runs. This limits
skew: even a shared counter account contributes at most one row per calendar day to a task.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_sub,
    datediff,
    greatest,
    lead,
    least,
    lit,
    max_by,
    percentile_approx,
    when,
)

from patronage.functions.dates import explode_date_range
from patronage.functions.money import rounded_ratio
from patronage.operators.keys import join_in_runs
from patronage.operators.ranking import exact_quantiles
from patronage.silver.cleaning import prefilter_to_batch_lines, option_amount
from patronage.sources.scratch import materialize
from patronage.tables import CLV, CLV_WITH_OVERFLOW, LINE_KEY

# Quantiles of customer CLV that define the Low and High tier cutoffs.
TIER_QUANTILES = (0.2, 0.8)


class Cutoffs(NamedTuple):
    """CLV thresholds between tiers; ``None`` if no customer has a non-null CLV."""

    low: Decimal | Column | None
    high: Decimal | Column | None

    @classmethod
    def from_properties(cls, properties: Mapping) -> "Cutoffs":
        return cls(*(text and Decimal(text) for text in properties["tier_cutoffs"]))

    def as_properties(self) -> dict:
        """Serialize the cutoffs as properties of the table they were applied to."""
        return {
            "tier_cutoffs": [None if value is None else str(value) for value in self]
        }

    def tag(self, rows: DataFrame) -> DataFrame:
        """Add ``clv_tier``. High takes precedence if the cutoffs are equal; null CLV is Medium."""
        clv = col("clv_to_date").try_cast(CLV.columns["clv_to_date"])
        tier = when(clv >= lit(self.high), "High").when(clv <= lit(self.low), "Low")
        return rows.withColumn("clv_tier", tier.otherwise("Medium"))


class ClvResult(NamedTuple):
    """``CLV_WITH_OVERFLOW`` rows without a load timestamp, plus latest values and tier cutoffs."""

    history: DataFrame
    current: DataFrame
    cutoffs: Cutoffs


def compute_clv(
    lines: DataFrame,
    options: DataFrame,
    quantiles: tuple[float, float] = TIER_QUANTILES,
    relative_error: float = 0.0,
) -> ClvResult:
    """Compute CLV per customer and active day, assigning tiers from the current cutoffs."""
    return compute_clv_from_daily_spend(
        daily_spend(priced_lines(lines, options)), quantiles, relative_error
    )


def compute_clv_from_daily_spend(
    days: DataFrame,
    quantiles: tuple[float, float] = TIER_QUANTILES,
    relative_error: float = 0.0,
) -> ClvResult:
    """Compute the same result as ``compute_clv`` from ``daily_spend`` rows."""
    history = materialize(cast_to_gold_types(with_running_totals(days)))
    current = materialize(latest_snapshots(history))
    cutoffs = tier_cutoffs(current, quantiles, relative_error)
    return ClvResult(cutoffs.tag(history), current, cutoffs)


def clv_daily(
    lines: DataFrame,
    options: DataFrame,
    quantiles: tuple[float, float] = TIER_QUANTILES,
    relative_error: float = 0.0,
) -> DataFrame:
    """Return the ``compute_clv`` history with the Gold table's columns, except ``insert_date``."""
    history = compute_clv(lines, options, quantiles, relative_error).history
    return history.select(*(name for name in CLV.columns if name != "insert_date"))


def cast_to_gold_types(history: DataFrame) -> DataFrame:
    """Cast a history to the Gold types, preserving overflowing spend in ``outsized_spend``."""
    overflows = col("daily_spend").try_cast(CLV.columns["daily_spend"]).isNull()
    with_overflow = history.withColumn(
        "outsized_spend", when(overflows, col("daily_spend"))
    )
    return CLV_WITH_OVERFLOW.conform(with_overflow, with_overflow.columns)


def restore_daily_spend(history: DataFrame) -> DataFrame:
    """Reconstruct the original ``daily_spend`` rows from ``CLV_WITH_OVERFLOW`` rows."""
    spend = coalesce("outsized_spend", "daily_spend").alias("daily_spend")
    return history.select(*CLV.key, spend, "daily_order_count")


def option_revenue(options: DataFrame) -> DataFrame:
    """Sum option revenue for each line that has a paid option or a discount."""
    return (
        options.filter(col("option_price") != 0)
        .groupBy(*LINE_KEY)
        .agg(F.sum(option_amount()).alias("option_revenue"))
    )


def priced_lines(
    lines: DataFrame, options: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return identified customers' lines with ``line_total``, which is null for unpriced items."""
    line_total = col("line_revenue") + coalesce("option_revenue", lit(0))
    customer_lines = lines.filter(col("user_id").isNotNull())
    return join_in_runs(customer_lines, option_revenue(options), LINE_KEY).select(
        "user_id", "order_id", "order_date", line_total.alias("line_total"), *extra_cols
    )


def daily_spend(priced: DataFrame) -> DataFrame:
    """Aggregate spend and distinct order count per customer and active day."""
    return priced.groupBy("user_id", col("order_date").alias("snapshot_date")).agg(
        F.sum("line_total").alias("daily_spend"),
        count_distinct("order_id").alias("daily_order_count"),
    )


def daily_spend_for_subset(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Compute ``daily_spend`` for a small subset of lines, prefiltering options before summing."""
    lines = materialize(
        lines.select(*LINE_KEY, "user_id", "order_date", "line_revenue")
    )
    return daily_spend(priced_lines(lines, prefilter_to_batch_lines(options, lines)))


def daily_history(priced: DataFrame) -> DataFrame:
    """Compute running totals per customer and active day, without casting to the Gold types."""
    return with_running_totals(daily_spend(priced))


def with_running_totals(days: DataFrame) -> DataFrame:
    """Add per-customer running totals to ``daily_spend`` rows."""
    running_window = (
        Window.partitionBy("user_id")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_day = F.min("snapshot_date").over(running_window)
    running_totals = days.withColumns(
        {
            "cumulative_spend": F.sum("daily_spend").over(running_window),
            "order_count_to_date": F.sum("daily_order_count").over(running_window),
            "days_since_first_order": datediff("snapshot_date", first_day),
        }
    )
    spend = col("cumulative_spend")
    order_count = col("order_count_to_date")
    return running_totals.withColumns(
        {"clv_to_date": spend, "avg_order_value": rounded_ratio(spend, order_count)}
    )


def current_values(priced: DataFrame, counts: str | None = None) -> DataFrame:
    """Compute each customer's latest CLV snapshot without building the full history.

    For pre-aggregated input, ``counts`` names the column holding the daily order count.
    """
    spend = F.sum("line_total").try_cast(CLV.columns["clv_to_date"])
    order_count = F.sum(counts) if counts else count_distinct("order_id", "order_date")
    return priced.groupBy("user_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        spend.alias("clv_to_date"),
        order_count.try_cast("int").alias("order_count_to_date"),
    )


def latest_snapshots(history: DataFrame) -> DataFrame:
    """The same rows as ``current_values``, taken from a history that already exists."""
    return history.groupBy("user_id").agg(
        F.min("snapshot_date").alias("first_order_date"),
        F.max("snapshot_date").alias("last_order_date"),
        max_by("clv_to_date", "snapshot_date").alias("clv_to_date"),
        max_by("order_count_to_date", "snapshot_date").alias("order_count_to_date"),
    )


def tier_cutoffs(
    current_clv: DataFrame,
    quantiles: tuple[float, float] = TIER_QUANTILES,
    relative_error: float = 0.0,
) -> Cutoffs:
    """Compute tier cutoffs from current CLV, using exact quantiles or a single-pass sketch."""
    if relative_error == 0:
        return Cutoffs(*exact_quantiles(current_clv, "clv_to_date", quantiles))
    approx_quantiles = percentile_approx(
        "clv_to_date", quantiles, round(1 / relative_error)
    )
    return Cutoffs(*(current_clv.agg(approx_quantiles).first()[0] or (None, None)))


def dense_history(
    history: DataFrame, last_day: date, first_day: date | None = None
) -> DataFrame:
    """Forward-fill daily rows from each customer's first day, or ``first_day``, to ``last_day``.

    Each active day is exploded into the inactive days up to the next one, so the many filled rows
    are never joined or shuffled.
    """
    active_day = col("snapshot_date")
    next_active = lead(active_day).over(
        Window.partitionBy("user_id").orderBy(active_day)
    )
    spans = history.withColumn(
        "span_end", least(date_sub(next_active, 1), lit(last_day))
    )
    span_start = (
        active_day if first_day is None else greatest(active_day, lit(first_day))
    )
    days_inactive = datediff("day", active_day)
    spend = when(days_inactive == 0, col("daily_spend")).otherwise(lit(Decimal(0)))
    return spans.withColumn(
        "day", explode_date_range(span_start, col("span_end"))
    ).select(
        "user_id",
        col("day").alias("snapshot_date"),
        spend.alias("daily_spend"),
        "clv_to_date",
        "order_count_to_date",
        (col("days_since_first_order") + days_inactive).alias("days_since_first_order"),
    )
