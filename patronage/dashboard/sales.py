"""Datasets for the sales trends page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, row_number, when

from patronage.functions.money import mean, ratio, total


def categories(sales_df: DataFrame) -> DataFrame:
    """Return distinct menu categories for the page's filter, numbered in lexicographic order."""
    categories_df = sales_df.select("item_category").dropna().distinct()
    return categories_df.withColumn(
        "position", row_number().over(Window.orderBy("item_category"))
    )


def category_filter(selected_categories: Sequence[str]) -> Column:
    """Build the category filter predicate. An empty selection matches all rows."""
    return (
        col("item_category").isin(list(selected_categories))
        if selected_categories
        else lit(True)
    )


def daily_revenue(
    sales_df: DataFrame, selected_categories: Sequence[str] = ()
) -> DataFrame:
    """Sum daily revenue overall and for the selected categories (null if they had no sales)."""
    revenue = coalesce("total_revenue", lit(0))
    return sales_df.groupBy("sales_date").agg(
        total(revenue).alias("total_revenue"),
        F.sum(when(category_filter(selected_categories), revenue))
        .cast("decimal(38,2)")
        .alias("chosen_revenue"),
    )


def monthly_revenue(
    sales_df: DataFrame, selected_categories: Sequence[str] = ()
) -> DataFrame:
    """Sum revenue by year and month, excluding dates missing from the calendar table."""
    has_year_month = col("year").isNotNull() & col("month").isNotNull()
    return (
        sales_df.filter(has_year_month & category_filter(selected_categories))
        .groupBy("year", "month")
        .agg(total("total_revenue").alias("total_revenue"))
    )


def weekend_comparison(
    sales_df: DataFrame, selected_categories: Sequence[str] = ()
) -> DataFrame:
    """Compare mean weekend and weekday revenue, per sales row and per day."""
    day_type = when(col("is_weekend"), "Weekend").otherwise("Weekday")
    day_count = count_distinct("sales_date")
    return (
        sales_df.filter(
            col("is_weekend").isNotNull() & category_filter(selected_categories)
        )
        .groupBy(day_type.alias("day_type"))
        .agg(
            mean("total_revenue").alias("avg_row_revenue"),
            day_count.alias("day_count"),
            ratio(total("total_revenue"), day_count).alias("avg_day_revenue"),
        )
    )
