"""Per-customer activity aggregate that supports distinct order counts over any date range.

Daily distinct order counts are not additive, because an order can have lines on several dates.
Each (order, date) row therefore records the order's previous date, and the order is counted only
on its first date within the range. Rows per customer are bounded by the number of dates rather
than orders, so windows partitioned by customer are safe from skew even for a shared account.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, when


def customer_activity(lines: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and loyalty usage by customer, date and ``continued_from``."""
    order_days = (
        lines.filter(col("user_id").isNotNull())
        .groupBy("user_id", "order_id", "order_date")
        .agg(
            F.sum("line_revenue").alias("revenue"),
            F.max("is_loyalty").alias("is_loyalty"),
        )
    )
    order_window = Window.partitionBy("user_id", "order_id").orderBy("order_date")
    return (
        order_days.withColumn("continued_from", lag("order_date").over(order_window))
        .groupBy("user_id", "order_date", "continued_from")
        .agg(
            count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.max("is_loyalty").alias("is_loyalty"),
        )
    )


def count_orders_between(start_date: Column, end_date: Column) -> Column:
    """Count a customer's distinct orders in a date range by aggregating ``customer_activity``."""
    continued_from = col("continued_from")
    is_first_in_range = col("order_date").between(start_date, end_date) & (
        continued_from.isNull() | (continued_from < start_date)
    )
    return coalesce(F.sum(when(is_first_in_range, col("orders"))), lit(0))
