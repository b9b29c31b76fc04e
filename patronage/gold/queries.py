"""Named queries that run the Gold jobs on an archive in a sandbox and return the output tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.defaults import AS_OF
from patronage.gold.jobs import build_gold
from patronage.silver.jobs import rebuild_silver
from patronage.sources.bronze import create_sandbox
from patronage.sources.lake import Lake
from patronage.tables import (
    CHURN,
    CLV,
    DISCOUNTS,
    LOCATIONS,
    LOYALTY,
    RFM,
    SALES,
    Table,
)


def customer_clv_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's lifetime value and tier for every day on which they ordered."""
    lake = create_sandbox(spark, folder)
    rebuild_silver(lake)
    return _build_and_read(lake, CLV).drop("insert_date")


def customer_rfm_segments(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return recency, frequency and monetary scores and segments for a six-month lookback."""
    return _build_and_read(create_sandbox(spark, folder), RFM, as_of)


def customer_churn_indicators(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's days inactive, average order gap, spend change and at-risk flag."""
    return _build_and_read(create_sandbox(spark, folder), CHURN, as_of)


def sales_trends_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and orders per day, restaurant and menu category, with calendar attributes."""
    return _build_and_read(create_sandbox(spark, folder), SALES)


def loyalty_program_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare spend, repeat orders and lifetime value of loyalty members and non-members."""
    lake = create_sandbox(spark, folder)
    build_gold(lake, AS_OF, [CLV, LOYALTY])
    return lake.read(LOYALTY)


def location_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank restaurants by revenue, with their average order value and orders per trading day."""
    return _build_and_read(create_sandbox(spark, folder), LOCATIONS)


def discount_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the count and revenue of discounted and full-price orders."""
    return _build_and_read(create_sandbox(spark, folder), DISCOUNTS)


def _build_and_read(lake: Lake, table: Table, as_of: date = AS_OF) -> DataFrame:
    build_gold(lake, as_of, [table])
    return lake.read(table)
