"""Named report queries over a data lake or an archive."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.analytics import (
    discounts,
    profiles,
    retention,
    sales,
    segments,
    sketches,
    value,
)
from patronage.analytics.baskets import MIN_ORDERS, MIN_SUPPORT, mine_category_rules
from patronage.dataset import Dataset
from patronage.defaults import AS_OF, FIRST_MONTH_END, PERIOD_START
from patronage.functions.money import WIDE_MONEY
from patronage.gold import clv
from patronage.operators.keys import KeySet, join_large
from patronage.sources.scratch import materialize, materialize_as_table
from patronage.tables import CHURN, CLV, LINE_KEY, RFM, SALES


def line_option_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return net option revenue for each line with paid options or discounts."""
    data = Dataset.open(spark, folder)
    amounts = join_large(
        clv.option_revenue(data.options), data.lines, LINE_KEY, "left_semi"
    )
    return amounts.select(
        *(col(name).cast("string") for name in LINE_KEY),
        col("option_revenue").cast(WIDE_MONEY)
    )


def customer_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return spend (including options) and distinct order count per customer and order date."""
    data = Dataset.open(spark, folder)
    daily_spend = clv.daily_spend(clv.priced_lines(data.lines, data.options))
    return CLV.conform(daily_spend, daily_spend.columns)


def clv_daily_dense(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return CLV for every calendar day since each customer's first order."""
    return clv.dense_history(Dataset.open(spark, folder).value_history, as_of)


def clv_latest_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's current CLV and tier, using exact cut-offs."""
    return _latest_tiers(Dataset.open(spark, folder))


def clv_history(
    spark: SparkSession,
    folder: str,
    customers: Sequence[str] = (),
    top: int = 100,
    start: date = PERIOD_START,
    end: date = AS_OF,
) -> DataFrame:
    """Return CLV history in a date range for ``customers``, defaulting to the ``top`` by CLV."""
    data = Dataset.open(spark, folder)
    if customers:
        is_requested = col("user_id").isin(list(customers))
        selected = value.top_customers_by_value(
            data.current_values.filter(is_requested), len(customers)
        )
        history = data.value_history_of(lambda df: df.filter(is_requested))
    else:
        selected = materialize(value.top_customers_by_value(data.current_values, top))
        history = data.value_history_of(KeySet(selected.select("user_id")).matching)
    return value.value_history(history, selected, start, end)


def clv_month_end_tiers(
    spark: SparkSession, folder: str, start: date = FIRST_MONTH_END, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's CLV and tier at each past month end, using point-in-time cut-offs."""
    return value.month_end_tiers(
        Dataset.open(spark, folder).value_history, start, as_of
    )


def clv_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer decile's share of total CLV."""
    return value.value_deciles(Dataset.open(spark, folder).current_values)


def clv_cutoffs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the two CLV tier cut-offs in a single pass."""
    return sketches.value_percentiles(Dataset.open(spark, folder).current_values)


def cohort_value_curves(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return activity and value per customer by monthly cohort and months since first order."""
    return value.cohort_curves(Dataset.open(spark, folder).value_history, as_of)


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return CLV, tier, segment, churn risk, home restaurant and top category per customer."""
    data = Dataset.open(spark, folder, rescanned=True)
    tiers = _latest_tiers(data)
    return profiles.customer_profiles(
        data.lines, tiers, data.gold(RFM), data.gold(CHURN)
    )


def value_at_risk_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CLV at risk of churn for each restaurant."""
    return profiles.value_at_risk(customer_profile(spark, folder))


def rfm_month_end_backfill(
    spark: SparkSession, folder: str, start: date = FIRST_MONTH_END, as_of: date = AS_OF
) -> DataFrame:
    """Backfill month-end snapshots of RFM segments, partitioned by snapshot date."""
    history = segments.month_end_segments(
        Dataset.open(spark, folder).lines, (start, as_of)
    )
    return materialize_as_table(segments.SEGMENT_HISTORY, history)


def rfm_segment_migration(
    spark: SparkSession, folder: str, start: date = FIRST_MONTH_END, as_of: date = AS_OF
) -> DataFrame:
    """Count monthly customer transitions between each pair of segments."""
    lines = Dataset.open(spark, folder).lines
    history = segments.month_end_segments(lines, (start, as_of))
    return segments.segment_transitions(lines, history, start, as_of)


def segment_projection(
    spark: SparkSession, folder: str, start: date = FIRST_MONTH_END, as_of: date = AS_OF
) -> DataFrame:
    """Project current customers' segments for the next 12 months from past transition rates."""
    last_month_end = (as_of + timedelta(1)).replace(day=1) - timedelta(1)
    transitions = rfm_segment_migration(spark, folder, start, as_of)
    return segments.project_segments(transitions, last_month_end)


def order_gap_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and median days between customers' order dates, by month."""
    return retention.gap_trend(Dataset.open(spark, folder).lines)


def return_time_curve(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the probability that a customer has not yet returned, by days since a visit."""
    return retention.return_survival_curve(Dataset.open(spark, folder).lines, as_of)


def category_basket_rules(
    spark: SparkSession,
    folder: str,
    min_orders: int = MIN_ORDERS,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Return association rules for menu categories that are ordered together."""
    return mine_category_rules(
        Dataset.open(spark, folder).lines, min_orders, min_support
    )


def loyalty_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repeat customer rate for loyalty members and non-members."""
    return retention.repeat_rate(Dataset.open(spark, folder).lines)


def loyalty_join_effect(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare orders and spend in the 90 days before and after loyalty enrolment."""
    return retention.loyalty_enrolment_effect(Dataset.open(spark, folder).lines, as_of)


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per week, restaurant and menu category."""
    return sales.weekly_revenue(Dataset.open(spark, folder).gold(SALES))


def monthly_sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, orders and customers by restaurant, category, both and chain-wide."""
    return sales.monthly_subtotals(Dataset.open(spark, folder).lines)


def location_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's monthly rank, prior-month rank and year-over-year growth."""
    return sales.monthly_ranks(Dataset.open(spark, folder).lines)


def location_moving_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's daily revenue with rolling 7-day and 28-day totals."""
    return sales.rolling_revenue(Dataset.open(spark, folder).lines)


def holiday_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's holiday revenue relative to the same weekday in nearby weeks."""
    return sales.holiday_lift(Dataset.open(spark, folder).gold(SALES))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return item revenue, add-on revenue, discounts and net revenue per order."""
    data = Dataset.open(spark, folder)
    return discounts.order_totals(data.lines, data.options)


def discount_depth_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return discount cost and average net revenue of discounted orders per restaurant."""
    return discounts.depth_by_location(order_totals(spark, folder))


def discount_offer_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return redemptions, cost, customer count and order revenue per discount offer."""
    data = Dataset.open(spark, folder)
    return discounts.offer_performance(data.lines, data.options)


def first_order_discount_retention(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare retention of customers with and without a first-order discount."""
    return retention.first_order_retention(order_totals(spark, folder), as_of)


def active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers by restaurant and month, rolled up from stored sketches."""
    sketch_df = sketches.customer_sketches(Dataset.open(spark, folder).lines)
    return sketches.active_customers(
        materialize_as_table(sketches.CUSTOMER_SKETCHES, sketch_df)
    )


def ticket_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value quantiles per restaurant."""
    return sketches.ticket_percentiles(Dataset.open(spark, folder).lines)


def _latest_tiers(data: Dataset) -> DataFrame:
    clv_df = materialize(
        data.current_values.select("user_id", "last_order_date", "clv_to_date")
    )
    return value.latest_tiers(clv_df, clv.tier_cutoffs(clv_df))
