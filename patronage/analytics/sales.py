"""Weekly and monthly sales reports. Windows run over one row per restaurant and day or month."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    dense_rank,
    grouping,
    grouping_id,
    lead,
    lit,
    row_number,
    trunc,
    unix_date,
    weekday,
    when,
)

from patronage.functions.dates import explode_date_range, month_number, month_start
from patronage.functions.money import ratio, rounded_ratio, total

_BASE_GRAIN = ("month_start", "restaurant_id", "item_category")
_GROUPING_SETS = {
    "restaurant_category": ("restaurant_id", "item_category"),
    "restaurant": ("restaurant_id",),
    "category": ("item_category",),
    "chain": (),
}
_DISTINCT_COUNT_COLUMNS = {"order_count": "order_id", "customer_count": "user_id"}


def weekly_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and trading days by week (starting Monday), restaurant and category."""
    week = trunc("sales_date", "week").alias("week_start")
    return sales.groupBy(week, "restaurant_id", "item_category").agg(
        total("total_revenue").alias("total_revenue"),
        count("*").cast("int").alias("active_days"),
    )


def monthly_subtotals(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue and exact distinct order and customer counts at four grouping levels.

    Each level is a sum of base-grain aggregates, so lines are not replicated per grouping set.
    """
    # _GROUPING_SETS is ordered by grouping ID.
    level = grouping_id().cast("int")
    distinct_counts = (
        array(*(F.sum(f"{metric}_{name}") for name in _GROUPING_SETS))[level].alias(
            metric
        )
        for metric in _DISTINCT_COUNT_COLUMNS
    )
    return (
        _preaggregate_to_base_grain(lines)
        .groupingSets(
            [["month_start", *columns] for columns in _GROUPING_SETS.values()],
            *_BASE_GRAIN,
        )
        .agg(
            lit(list(_GROUPING_SETS))[level].alias("level"),
            total("revenue").alias("revenue"),
            *distinct_counts,
        )
        .select("level", *_BASE_GRAIN, "revenue", *_DISTINCT_COUNT_COLUMNS)
    )


def _preaggregate_to_base_grain(lines: DataFrame) -> DataFrame:
    """Compute base-grain revenue and additive distinct order and customer counts for each level.

    An order or customer spanning several base-grain rows in a group is counted in only one. The
    windows that select that row run on monthly aggregates, so their size does not depend on how
    many lines an account has.
    """
    id_columns = list(_DISTINCT_COUNT_COLUMNS.values())
    totals_by_id = (
        lines.withColumn("month_start", month_start("order_date"))
        .groupingSets(
            [[*_BASE_GRAIN, column] for column in id_columns], *_BASE_GRAIN, *id_columns
        )
        .agg(when(grouping("order_id") == 0, F.sum("line_revenue")).alias("revenue"))
    )
    id_window = Window.partitionBy("month_start", *id_columns)
    by_restaurant, by_category = map(
        id_window.orderBy, _GROUPING_SETS["restaurant_category"]
    )
    first_row_flags = {
        "restaurant_category": lit(True),
        "restaurant": row_number().over(by_restaurant) == F.rank().over(by_restaurant),
        "category": row_number().over(by_category) == F.rank().over(by_category),
        "chain": row_number().over(by_restaurant) == 1,
    }
    partial_counts = (
        count(when(col(level), col(column))).alias(f"{metric}_{level}")
        for metric, column in _DISTINCT_COUNT_COLUMNS.items()
        for level in _GROUPING_SETS
    )
    grouped = totals_by_id.withColumns(first_row_flags).groupBy(*_BASE_GRAIN)
    return grouped.agg(F.sum("revenue").alias("revenue"), *partial_counts)


def monthly_ranks(lines: DataFrame) -> DataFrame:
    """Rank restaurants by monthly revenue, with prior-month rank and year-over-year growth."""
    revenue = col("revenue")
    year_ago = col("revenue_year_ago")
    monthly_revenue = (
        lines.filter(col("restaurant_id").isNotNull())
        .groupBy(month_start("order_date").alias("month_start"), "restaurant_id")
        .agg(total("line_revenue").alias("revenue"))
    )
    rank = dense_rank().over(Window.partitionBy("month_start").orderBy(revenue.desc()))
    restaurant_window = Window.partitionBy("restaurant_id").orderBy("month_number")
    ranked = monthly_revenue.withColumns(
        {"revenue_rank": rank, "month_number": month_number("month_start")}
    ).withColumns(
        {
            "previous_rank": F.max("revenue_rank").over(
                restaurant_window.rangeBetween(-1, -1)
            ),
            "revenue_year_ago": F.max(revenue).over(
                restaurant_window.rangeBetween(-12, -12)
            ),
        }
    )
    growth = rounded_ratio((revenue - year_ago) * 100, year_ago).try_cast(
        "decimal(18,2)"
    )
    return ranked.withColumn("growth_pct", growth).drop("month_number")


def dense_daily_revenue(lines: DataFrame, end_date: date | None = None) -> DataFrame:
    """Return daily revenue per restaurant from its first sale to its last, or to ``end_date``.

    Dates with no lines are filled with zero revenue and ``traded`` set to false.
    """
    trading_days = (
        lines.filter(col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", "order_date")
        .agg(total("line_revenue").alias("sold"))
    )
    next_sale = lead("order_date").over(
        Window.partitionBy("restaurant_id").orderBy("order_date")
    )
    fill_end_date = coalesce(date_sub(next_sale, 1), lit(end_date), "order_date")
    is_trading_day = col("sales_date") == col("order_date")
    return (
        trading_days.withColumn("quiet_until", fill_end_date)
        .withColumn(
            "sales_date", explode_date_range(col("order_date"), col("quiet_until"))
        )
        .select(
            "restaurant_id",
            "sales_date",
            when(is_trading_day, col("sold")).otherwise(0).alias("revenue"),
            is_trading_day.alias("traded"),
        )
    )


def rolling_revenue(
    lines: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Return daily revenue per restaurant with rolling sums over ``window_days`` calendar days."""
    by_day = Window.partitionBy("restaurant_id").orderBy("sales_date")
    totals = {
        f"revenue_{n}d": F.sum("revenue").over(by_day.rowsBetween(1 - n, 0))
        for n in window_days
    }
    return dense_daily_revenue(lines).drop("traded").withColumns(totals)


def holiday_lift(sales: DataFrame, weeks: int = 4) -> DataFrame:
    """Compare each restaurant's holiday revenue with same-weekday non-holidays within ``weeks``."""
    daily_revenue = (
        sales.filter(col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", "sales_date", "is_holiday")
        .agg(total("total_revenue").alias("revenue"))
        .withColumns(
            {"weekday": weekday("sales_date"), "day_number": unix_date("sales_date")}
        )
    )
    window = (
        Window.partitionBy("restaurant_id", "weekday")
        .orderBy("day_number")
        .rangeBetween(-7 * weeks, 7 * weeks)
    )
    non_holiday_revenue = when(~col("is_holiday"), col("revenue"))
    baseline_days = count(non_holiday_revenue).over(window)
    baseline = col("baseline_revenue")
    with_baseline = daily_revenue.withColumns(
        {
            "baseline_days": baseline_days.cast("int"),
            "baseline_revenue": ratio(
                F.sum(non_holiday_revenue).over(window), baseline_days
            ),
        }
    )
    return with_baseline.filter("is_holiday").select(
        "restaurant_id",
        col("sales_date").alias("holiday_date"),
        "revenue",
        "baseline_days",
        "baseline_revenue",
        when(baseline > 0, ratio(col("revenue"), baseline)).alias("lift"),
    )
