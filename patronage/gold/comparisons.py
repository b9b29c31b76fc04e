"""Two-group comparisons: loyalty members vs. non-members, and discounted vs. full-price orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit

from patronage.functions.money import rounded_mean
from patronage.silver.cleaning import is_discount
from patronage.tables import DISCOUNTS, LOYALTY


def loyalty_members(lines: DataFrame, counts: str | None = None) -> DataFrame:
    """Aggregate spend and distinct order count per customer and loyalty flag.

    Customers join and leave the programme, so one customer can have a row for each flag value.
    For pre-aggregated input, ``counts`` names the column holding the order count per flag.
    """
    order_count = F.sum(counts) if counts else count_distinct("order_id")
    return (
        lines.filter(col("user_id").isNotNull() & col("is_loyalty").isNotNull())
        .groupBy("user_id", "is_loyalty")
        .agg(F.sum("line_revenue").alias("spend"), order_count.alias("orders"))
    )


def loyalty_comparison(
    lines: DataFrame, current_clv: DataFrame, counts: str | None = None
) -> DataFrame:
    """Compare average spend, repeat orders and average CLV of loyalty members and non-members."""
    customer_clv = current_clv.select("user_id", "clv_to_date")
    members = loyalty_members(lines, counts).join(customer_clv, "user_id", "left")
    summary = members.groupBy("is_loyalty").agg(
        rounded_mean("spend").alias("avg_spend"),
        (F.sum("orders") - count("*")).alias("repeat_orders"),
        rounded_mean("clv_to_date").alias("avg_clv"),
        count("*").alias("customer_count"),
    )
    return LOYALTY.conform(summary)


def discount_effectiveness(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Compute order count and item revenue for orders with and without a discount.

    Lines and discounts are unioned and grouped by order, which takes one shuffle and no join.
    """
    sales_lines = lines.select("order_id", "line_revenue", lit(True).alias("is_line"))
    discounts = options.filter(is_discount()).select(
        "order_id", lit(False).alias("is_line")
    )
    orders = (
        sales_lines.unionByName(discounts, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.sum("line_revenue").alias("revenue"),
            bool_or("is_line").alias("has_lines"),
            bool_or(~col("is_line")).alias("has_discount"),
        )
        .filter("has_lines")
    )
    summary = orders.groupBy("has_discount").agg(
        count("*").alias("order_count"),
        rounded_mean("revenue").alias("avg_order_revenue"),
        F.sum("revenue").alias("total_revenue"),
    )
    return DISCOUNTS.conform(summary)
