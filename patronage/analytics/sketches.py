"""Approximate aggregates from mergeable sketches, whose size is independent of sales volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from patronage.functions.dates import month_start
from patronage.functions.money import WIDE_MONEY, total
from patronage.tables import Table

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A HyperLogLog sketch with 2**13 registers has a standard error of about 1.1%.
HLL_PRECISION = 13
_DOUBLE_CENT_PRECISION_LIMIT = 1e13

CUSTOMER_SKETCHES = Table(
    "gold",
    "active_customer_sketches",
    {
        "restaurant_id": "string",
        "month_start": "date",
        "line_count": "bigint",
        "customers": "binary",
    },
    key=("restaurant_id", "month_start"),
)


def value_percentiles(
    clv_df: DataFrame, percentiles: Sequence[int] = (20, 80)
) -> DataFrame:
    """Return approximate percentiles of current CLV; each is an actual customer's value."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary_df = clv_df.agg(
        percentile_approx("clv_to_date", fractions, QUANTILE_ACCURACY).alias("cutoffs"),
        count("clv_to_date").alias("customer_count"),
    )
    cutoff_map = map_from_arrays(lit(list(percentiles)), "cutoffs")
    return summary_df.select(
        explode(cutoff_map).alias("percentile", "cutoff"), "customer_count"
    )


def ticket_percentiles(
    lines_df: DataFrame, percentiles: Sequence[int] = (20, 50, 80)
) -> DataFrame:
    """Return approximate order value percentiles per restaurant, as columns such as ``p50``.

    Each percentile is an actual order total. The sketch uses doubles, so when an estimate is too
    large to retain cent precision, the exact amount is recovered by joining back to the orders.
    """
    order_totals_df = (
        lines_df.filter(col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", "order_id")
        .agg(total("line_revenue").alias("ticket"))
        .withColumn("estimate", col("ticket").cast("double"))
    )
    fractions = [percentile / 100 for percentile in percentiles]
    summary_df = order_totals_df.groupBy("restaurant_id").agg(
        count("*").alias("order_count"),
        percentile_approx("estimate", fractions, QUANTILE_ACCURACY).alias("estimates"),
    )
    estimates_df = summary_df.select(
        "*", posexplode("estimates").alias("place", "estimate")
    )
    large_totals_df = (
        order_totals_df.filter(F.abs("estimate") >= _DOUBLE_CENT_PRECISION_LIMIT)
        .groupBy("restaurant_id", "estimate")
        .agg(F.min("ticket").alias("ticket"))
    )
    order_total = coalesce("ticket", col("estimate").try_cast(WIDE_MONEY))
    percentile_cols = (
        F.max(when(col("place") == index, order_total)).alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    joined_df = estimates_df.join(
        large_totals_df, ["restaurant_id", "estimate"], "left"
    )
    return joined_df.groupBy("restaurant_id", "order_count").agg(*percentile_cols)


def customer_sketches(lines_df: DataFrame) -> DataFrame:
    """Compute the line count and an HLL sketch of customer IDs per restaurant and month."""
    return (
        lines_df.filter(col("user_id").isNotNull() & col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", month_start("order_date").alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            # Hash the ID first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("user_id"), HLL_PRECISION).alias("customers"),
        )
    )


def active_customers(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by restaurant, month, both, and overall."""
    # Listed in the order of the cube's grouping IDs.
    levels = lit(["restaurant_month", "restaurant", "month", "all"])
    return (
        sketches_df.cube("restaurant_id", "month_start")
        .agg(
            levels[grouping_id().cast("int")].alias("level"),
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
        .select(
            "level", "restaurant_id", "month_start", "line_count", "customer_estimate"
        )
    )
