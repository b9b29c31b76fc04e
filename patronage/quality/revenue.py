"""Audits for missing or decreasing revenue between Silver and Gold."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, count, inline, lag, lit, struct, when

from patronage.functions.money import WIDE_MONEY, total
from patronage.gold.clv import option_revenue
from patronage.gold.sales import with_calendar
from patronage.operators.keys import join_large, join_null_safe, union_all
from patronage.quality.constraints import any_null
from patronage.silver.cleaning import option_amount
from patronage.tables import (
    CALENDAR_ATTRIBUTES,
    CLV,
    DISCOUNTS,
    LINE_KEY,
    LOCATIONS,
    OPTION_KEY,
    SALES,
    Table,
)

# Maps each Gold table with additive revenue to the column to sum.
REVENUE_COLUMNS = {
    CLV: "daily_spend",
    SALES: "total_revenue",
    LOCATIONS: "total_revenue",
    DISCOUNTS: "total_revenue",
}


def reconcile_revenue(
    lines: DataFrame, options: DataFrame, gold_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Reconcile each Gold table's revenue with Silver, adjusting for expected differences.

    The locations table excludes lines without a restaurant. Lifetime value excludes guests and
    includes options. Any remaining ``difference`` is revenue that is unaccounted for.
    """
    is_guest = col("user_id").isNull()
    zero = lit(0).cast(WIDE_MONEY)
    include_options = ~is_guest & col("line_revenue").isNotNull()
    silver_totals = join_large(lines, option_revenue(options), LINE_KEY, "left").agg(
        total("line_revenue").alias("silver_total"),
        total("line_revenue", is_guest).alias("of_guests"),
        total("line_revenue", col("restaurant_id").isNull()).alias("unlocated"),
        total("option_revenue", include_options).alias("of_options"),
    )
    excluded_revenue = {CLV: col("of_guests"), LOCATIONS: col("unlocated")}
    adjustments = (
        struct(
            lit(table.name).alias("table_name"),
            col("silver_total"),
            excluded_revenue.get(table, zero).alias("excluded_total"),
            (col("of_options") if table == CLV else zero).alias("option_total"),
        )
        for table in gold_dfs
    )
    gold_totals = union_all(
        df.agg(
            lit(table.name).alias("table_name"),
            total(REVENUE_COLUMNS[table]).alias("gold_total"),
        )
        for table, df in gold_dfs.items()
    )
    expected_total = col("silver_total") - col("excluded_total") + col("option_total")
    return (
        silver_totals.select(inline(array(*adjustments)))
        .join(gold_totals, "table_name")
        .withColumn("difference", col("gold_total") - expected_total)
    )


def find_orphan_options(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Find options with no matching line, and report whether the whole order is also missing.

    The options' line keys are deduplicated first, so each key is joined to the lines only once.
    """
    unmatched_keys = join_large(
        options.select(*LINE_KEY).distinct(), lines, LINE_KEY, "left_anti"
    )
    orders = lines.select("order_id", lit(True).alias("has_lines")).distinct()
    missing_lines = join_null_safe(unmatched_keys, orders, ["order_id"], "left")
    reason = when(col("has_lines"), "line_missing").otherwise("order_missing")
    return join_null_safe(options, missing_lines, LINE_KEY, "inner").select(
        *(col(name).cast("string") for name in OPTION_KEY),
        option_amount().alias("option_revenue"),
        reason.alias("reason"),
    )


def find_calendar_gaps(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find sales dates whose calendar row is missing or incomplete."""
    daily_sales = lines.groupBy(col("order_date").alias("sales_date")).agg(
        count("*").alias("line_count"), total("line_revenue").alias("revenue")
    )
    gap_type = when(col("date_key").isNull(), "missing").otherwise("incomplete")
    return (
        with_calendar(daily_sales, calendar)
        .filter(any_null(list(CALENDAR_ATTRIBUTES)))
        .select("sales_date", gap_type.alias("problem"), "line_count", "revenue")
    )


def find_clv_decreases(clv_history: DataFrame) -> DataFrame:
    """Find dates when a customer's cumulative spend decreased due to refunds or large discounts."""
    customer_window = Window.partitionBy("user_id").orderBy("snapshot_date")
    with_previous = clv_history.select(
        "user_id",
        "snapshot_date",
        lag("snapshot_date").over(customer_window).alias("previous_date"),
        lag("cumulative_spend").over(customer_window).alias("previous_spend"),
        "cumulative_spend",
    )
    decrease = col("previous_spend") - col("cumulative_spend")
    return with_previous.withColumn("decrease", decrease).filter(col("decrease") > 0)
