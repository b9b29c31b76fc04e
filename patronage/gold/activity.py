"""Daily order aggregates per customer, computed once and shared by all customer-level tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, pmod, rank, when, xxhash64

from patronage.gold.clv import priced_lines
from patronage.operators.keys import CHUNK_COLUMN, with_chunk_id
from patronage.tables import LINE_KEY, Table

# Number of hash buckets used to salt each customer's orders. It bounds a shared account's rows per
# day and is the maximum number of tasks that account can be spread across.
_NUM_BUCKETS = 256

ACTIVITY = Table(
    "silver",
    "customer_activity",
    {
        "user_id": "string",
        "order_date": "date",
        "is_loyalty": "boolean",
        "line_revenue": "decimal(38,2)",
        "line_total": "decimal(38,2)",
        "orders": "bigint",
        "day_orders": "bigint",
        "flag_orders": "bigint",
    },
)


def customer_activity(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Return additive amounts and order counts, in one or more rows per customer, day and loyalty flag.

    An order's lines may have different dates and flags. The order is counted once in ``orders``
    (on its last day), once per day in ``day_orders``, and once per non-null flag in ``flag_orders``.

    The output is clustered by customer, so aggregating the stored result by customer shuffles only
    one row per customer.
    """
    group_cols = ("user_id", "order_date", "is_loyalty")
    amount_cols = ("line_revenue", "line_total")
    priced = priced_lines(
        with_chunk_id(lines, LINE_KEY),
        options,
        (CHUNK_COLUMN, "is_loyalty", "line_revenue"),
    )
    partial_totals = (
        priced.groupBy("order_id", CHUNK_COLUMN, *group_cols)
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
        .withColumn("lot", pmod(xxhash64("order_id"), lit(_NUM_BUCKETS)))
        .repartitionByRange("user_id", "lot")
    )
    order_window = (
        Window.partitionBy("user_id", "lot", "order_id")
        .orderBy(desc("order_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_number = F.row_number().over(order_window)
    is_loyalty = col("is_loyalty")
    loyalty_count, non_loyalty_count = (
        count_if(cond).over(order_window) for cond in (is_loyalty, ~is_loyalty)
    )
    count_conditions = {
        "orders": row_number == 1,
        "day_orders": row_number == rank().over(order_window),
        "flag_orders": when(is_loyalty, loyalty_count).when(
            ~is_loyalty, non_loyalty_count
        )
        == 1,
    }
    return (
        partial_totals.withColumns(count_conditions)
        .groupBy(*group_cols, "lot")
        .agg(
            *(F.sum(name).alias(name) for name in amount_cols),
            *(count_if(name).alias(name) for name in count_conditions),
        )
        .drop("lot")
    )


def partial_daily_spend(activity: DataFrame) -> DataFrame:
    """Project activity onto the ``daily_spend`` schema. A customer may have several rows per day."""
    return activity.select(
        "user_id",
        col("order_date").alias("snapshot_date"),
        col("line_total").alias("daily_spend"),
        col("day_orders").alias("daily_order_count"),
    )


def aggregate_daily_spend(activity: DataFrame) -> DataFrame:
    """Aggregate activity into ``daily_spend`` rows, sharing one shuffle with the running totals."""
    grouped = (
        partial_daily_spend(activity)
        .repartition("user_id")
        .groupBy("user_id", "snapshot_date")
    )
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("daily_spend", "daily_order_count"))
    )
