"""Sales aggregates by day and by restaurant. Both exclude option revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    dense_rank,
    desc_nulls_last,
)

from patronage.functions.money import rounded_ratio
from patronage.tables import LOCATIONS, SALES


def sales_trends(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct orders by day, restaurant and category; join the calendar."""
    daily_sales = (
        lines.withColumnRenamed("order_date", "sales_date")
        .groupBy(*SALES.key)
        .agg(
            F.sum("line_revenue").alias("total_revenue"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    return SALES.conform(with_calendar(daily_sales, calendar))


def range_partitioned_sales_trends(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute ``sales_trends`` range-partitioned by date, ready to be written as monthly files.

    The distinct counts, sums and file layout share one shuffle. A skewed day or restaurant is
    spread across tasks; only lines with the same day, restaurant and category must be colocated.
    """
    group_cols = ("order_date", "restaurant_id", "item_category")
    sales_lines = lines.select(*group_cols, "order_id", "line_revenue")
    return sales_trends(sales_lines.repartitionByRange(*group_cols), calendar)


def with_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join ``date_key`` and calendar attributes on ``sales_date``; null for unmatched dates.

    The cleaned calendar has one row per day regardless of sales volume, so it is safe to broadcast.
    """
    return df.join(broadcast(calendar), col("sales_date") == col("date_key"), "left")


def location_performance(lines: DataFrame) -> DataFrame:
    """Compute revenue, its rank, average order value and orders per trading day by restaurant."""
    totals = (
        lines.filter(col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            F.sum("line_revenue").alias("revenue"),
            count_distinct("order_id").alias("orders"),
            count_distinct("order_date").alias("days"),
        )
    )
    revenue = col("revenue")
    order_count = col("orders")
    trading_days = col("days")
    metrics = totals.withColumns(
        {
            "total_revenue": revenue.try_cast(LOCATIONS.columns["total_revenue"]),
            "avg_order_value": rounded_ratio(revenue, order_count),
            "orders_per_day": rounded_ratio(order_count, trading_days),
        }
    )
    # The unpartitioned window processes only one row per restaurant, not every line.
    rank = dense_rank().over(Window.orderBy(desc_nulls_last("total_revenue")))
    return LOCATIONS.conform(metrics.withColumn("revenue_rank", rank))
