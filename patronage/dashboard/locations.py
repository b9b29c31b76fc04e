"""Datasets for the location page. The input has one row per restaurant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, median, row_number

TOP_LOCATIONS = 15


def location_kpis(locations_df: DataFrame) -> DataFrame:
    """Return one row with the restaurant count, top revenue and median of average order values."""
    return locations_df.agg(
        count("*").alias("location_count"),
        F.max("total_revenue").alias("top_revenue"),
        median("avg_order_value").cast("decimal(11,3)").alias("median_order_value"),
    )


def top_locations(locations_df: DataFrame, top_n: int = TOP_LOCATIONS) -> DataFrame:
    """Return the ``top_n`` restaurants by revenue, breaking ties by restaurant ID."""
    ordering = ("revenue_rank", "restaurant_id")
    position = row_number().over(Window.orderBy(*ordering)).alias("position")
    top_df = locations_df.orderBy(*ordering).limit(top_n)
    return top_df.select("restaurant_id", position, "total_revenue", "revenue_rank")


def traffic_vs_ticket(locations_df: DataFrame) -> DataFrame:
    """Return one point per restaurant to compare order volume with average order value."""
    return locations_df.select(
        "restaurant_id", "orders_per_day", "avg_order_value", "total_revenue"
    )
