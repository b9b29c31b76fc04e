"""Customer profiles for marketing, and their restaurant-level rollup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from patronage.functions.money import total


def customer_profiles(
    lines: DataFrame, tiers: DataFrame, rfm: DataFrame, churn: DataFrame
) -> DataFrame:
    """Join CLV, segment, churn risk and preferences. Each join input has one row per customer."""
    customer_lines = lines.filter(col("user_id").isNotNull())
    profiles = customer_lines.groupBy("user_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        count_distinct("order_id").alias("order_count"),
    )
    for attributes in (
        tiers.select("user_id", "clv_to_date", "clv_tier"),
        rfm.select("user_id", "segment"),
        churn.select("user_id", "is_at_risk"),
        _mode_per_customer(
            customer_lines,
            "restaurant_id",
            count_distinct("order_id"),
            "home_restaurant_id",
        ),
        _mode_per_customer(
            customer_lines, "item_category", count("*"), "favourite_category"
        ),
    ):
        profiles = profiles.join(attributes, "user_id", "left")
    return profiles


def value_at_risk(profiles: DataFrame) -> DataFrame:
    """Aggregate customer counts and CLV per home restaurant, in total and at risk of churn."""
    is_at_risk = col("is_at_risk")
    return profiles.groupBy("home_restaurant_id").agg(
        count("*").alias("customer_count"),
        count_if(is_at_risk).alias("at_risk_count"),
        count_if(is_at_risk & (col("clv_tier") == "High")).alias(
            "high_value_at_risk_count"
        ),
        total("clv_to_date").alias("total_clv"),
        total("clv_to_date", is_at_risk).alias("at_risk_clv"),
    )


def _mode_per_customer(
    lines: DataFrame, column: str, frequency: Column, alias: str
) -> DataFrame:
    """Return each customer's most frequent non-null value, breaking ties by smallest value."""
    return (
        lines.filter(col(column).isNotNull())
        .groupBy("user_id", column)
        .agg((-frequency).alias("shortfall"))
        .groupBy("user_id")
        .agg(F.min(struct("shortfall", column))[column].alias(alias))
    )
