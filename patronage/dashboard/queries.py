"""Named dashboard queries. Each scans its stored Gold table, which is built first if missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.dashboard import comparisons, customers, locations, sales
from patronage.dataset import Dataset
from patronage.tables import CHURN, DISCOUNTS, LOCATIONS, LOYALTY, RFM, SALES, Table

# Default selection for the sales page's category filter.
FEATURED_CATEGORIES = ("Bowls", "Salads", "Drinks")


def segment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of all segmented, VIP and churn-risk customers."""
    return customers.segment_kpis(_read_gold_table(spark, folder, RFM))


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per marketing segment, ranked by descending size."""
    return customers.segment_counts(_read_gold_table(spark, folder, RFM))


def rfm_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's frequency, spend, recency and segment for a scatter chart."""
    return customers.rfm_points(_read_gold_table(spark, folder, RFM))


def churn_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of at-risk customers, mean inactivity and mean order gap."""
    return customers.churn_kpis(_read_gold_table(spark, folder, CHURN))


def inactivity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by days since their last order, in 40 equal-width bins."""
    return customers.inactivity_histogram(_read_gold_table(spark, folder, CHURN))


def at_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers who have not ordered for more than 45 days, ranked by inactivity."""
    return customers.at_risk_customers(_read_gold_table(spark, folder, CHURN))


def sales_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the menu categories available in the sales page's filter."""
    return sales.categories(_read_gold_table(spark, folder, SALES))


def daily_revenue(
    spark: SparkSession, folder: str, categories: Sequence[str] = FEATURED_CATEGORIES
) -> DataFrame:
    """Return chain-wide daily revenue, overall and for the selected categories."""
    return sales.daily_revenue(_read_gold_table(spark, folder, SALES), categories)


def monthly_revenue(
    spark: SparkSession, folder: str, categories: Sequence[str] = ()
) -> DataFrame:
    """Return revenue by year and month to show seasonality."""
    return sales.monthly_revenue(_read_gold_table(spark, folder, SALES), categories)


def weekend_comparison(
    spark: SparkSession, folder: str, categories: Sequence[str] = ()
) -> DataFrame:
    """Compare mean weekend and weekday revenue, per sales row and per day."""
    return sales.weekend_comparison(_read_gold_table(spark, folder, SALES), categories)


def loyalty_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loyalty comparison with display labels."""
    return comparisons.loyalty_view(_read_gold_table(spark, folder, LOYALTY))


def location_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the restaurant count, top revenue and median of average order values."""
    return locations.location_kpis(_read_gold_table(spark, folder, LOCATIONS))


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 restaurants by revenue."""
    return locations.top_locations(_read_gold_table(spark, folder, LOCATIONS))


def traffic_vs_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders per day and average order value for each restaurant."""
    return locations.traffic_vs_ticket(_read_gold_table(spark, folder, LOCATIONS))


def discount_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the discount comparison with display labels."""
    return comparisons.discount_view(_read_gold_table(spark, folder, DISCOUNTS))


def _read_gold_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return Dataset.open(spark, folder).stored_gold(table)
