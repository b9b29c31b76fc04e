"""Customer retention and time-to-return metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    lag,
    lead,
    lit,
    percentile,
    product,
    struct,
    when,
)

from patronage.analytics.activity import customer_activity, count_orders_between
from patronage.functions.dates import month_start
from patronage.functions.money import ratio, total
from patronage.gold.churn import AT_RISK_DAYS
from patronage.gold.comparisons import loyalty_members

FOLLOW_UP_DAYS = 90


def gap_trend(lines: DataFrame, long_gap_days: int = AT_RISK_DAYS) -> DataFrame:
    """Aggregate the gaps between customers' consecutive order dates by month of the later order."""
    visits = (
        lines.filter(col("user_id").isNotNull())
        .select("user_id", "order_date")
        .distinct()
    )
    prev_date = lag("order_date").over(
        Window.partitionBy("user_id").orderBy("order_date")
    )
    gap, frequency = col("gap"), col("times")
    # Compute the exact median from a histogram of gap lengths rather than from individual gaps.
    histogram = (
        visits.withColumn("gap", datediff("order_date", prev_date))
        .filter(gap.isNotNull())
        .groupBy(month_start("order_date").alias("month_start"), "gap")
        .agg(count("*").alias("times"))
    )
    return histogram.groupBy("month_start").agg(
        F.sum(frequency).alias("gap_count"),
        ratio(F.sum(gap * frequency), F.sum(frequency)).alias("avg_gap_days"),
        percentile(gap, 0.5, frequency).alias("median_gap_days"),
        F.sum(when(gap > long_gap_days, frequency).otherwise(0)).alias(
            "long_gap_count"
        ),
    )


def return_survival_curve(lines: DataFrame, as_of: date) -> DataFrame:
    """Estimate the probability of not having returned, by days since a first or repeat visit.

    Uses the Kaplan-Meier estimator: intervals still open on ``as_of`` are right-censored, so
    customers who never returned are included. The curve is computed from one aggregated row per
    duration.
    """
    day = col("order_date")
    visits = lines.filter(col("user_id").isNotNull() & (day <= as_of)).select(
        "user_id", day
    )
    user_window = Window.partitionBy("user_id").orderBy(day)
    next_visit = lead(day).over(user_window)
    intervals = visits.distinct().select(
        when(lag(day).over(user_window).isNull(), "first")
        .otherwise("repeat")
        .alias("visit"),
        datediff(coalesce(next_visit, lit(as_of)), day).alias("days"),
        next_visit.isNull().alias("is_open"),
    )
    histogram = intervals.groupBy("visit", "days").agg(
        count_if(~col("is_open")).alias("returned"),
        count_if("is_open").alias("still_open"),
    )
    visit_window = Window.partitionBy("visit")
    returned = col("returned")
    at_risk = F.sum(returned + col("still_open")).over(
        visit_window.orderBy(desc("days"))
    )
    survival = product(1 - returned / col("waiting")).over(visit_window.orderBy("days"))
    event_table = histogram.select(
        "visit", "days", at_risk.alias("waiting"), "returned", "still_open"
    )
    return event_table.withColumn("away_probability", survival)


def repeat_rate(lines: DataFrame) -> DataFrame:
    """Compute the share of customers with more than one order, by loyalty membership."""
    customer_count = count("*")
    repeat_count = count_if(col("orders") > 1)
    return (
        loyalty_members(lines)
        .groupBy("is_loyalty")
        .agg(
            customer_count.alias("customer_count"),
            repeat_count.alias("repeat_customers"),
            ratio(repeat_count, customer_count).alias("repeat_rate"),
        )
    )


def loyalty_enrolment_effect(
    lines: DataFrame, as_of: date, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compare the same customers' orders and spend before and after loyalty enrolment.

    Includes only customers who ordered before enrolling and whose follow-up period ends by
    ``as_of``. The enrolment date is excluded from both periods.
    """
    day = col("order_date")
    enrolled_on = col("joined")
    user_window = Window.partitionBy("user_id")
    milestones = {
        "first_order": F.min(day).over(user_window),
        "joined": F.min(when(col("is_loyalty"), day)).over(user_window),
    }
    pre_period = date_sub(enrolled_on, days), date_sub(enrolled_on, 1)
    post_period = date_add(enrolled_on, 1), date_add(enrolled_on, days)
    return (
        customer_activity(lines)
        .withColumns(milestones)
        .filter(
            (col("first_order") < enrolled_on)
            & (enrolled_on <= as_of - timedelta(days))
        )
        .groupBy(month_start(enrolled_on).alias("join_month"))
        .agg(
            count_distinct("user_id").alias("customer_count"),
            count_orders_between(*pre_period).alias("orders_before"),
            count_orders_between(*post_period).alias("orders_after"),
            total("revenue", day.between(*pre_period)).alias("spend_before"),
            total("revenue", day.between(*post_period)).alias("spend_after"),
        )
    )


def first_order_retention(
    orders: DataFrame, as_of: date, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Aggregate follow-up orders by cohort month and whether the first order was discounted."""
    sort_key = struct(
        "order_time",
        col("order_id").try_cast("bigint").alias("number"),
        "order_date",
        (col("discount_amount") > 0).alias("discounted"),
    )
    customer_days = (
        orders.filter(col("user_id").isNotNull())
        .groupBy("user_id", "order_date")
        .agg(
            F.min(sort_key).alias("earliest"),
            count("*").alias("orders"),
            F.sum("net_revenue").alias("revenue"),
        )
    )
    first_order_date = col("first.order_date")
    is_follow_up = datediff("order_date", first_order_date).between(1, days)
    customers = (
        customer_days.withColumn(
            "first", F.min("earliest").over(Window.partitionBy("user_id"))
        )
        .filter(first_order_date <= as_of - timedelta(days))
        .groupBy(
            "user_id",
            month_start(first_order_date).alias("cohort_month"),
            col("first.discounted").alias("first_discounted"),
        )
        .agg(
            F.sum(when(is_follow_up, col("orders")).otherwise(0)).alias("orders"),
            total("revenue", is_follow_up).alias("revenue"),
        )
    )
    return customers.groupBy("cohort_month", "first_discounted").agg(
        count("*").alias("customer_count"),
        count_if(col("orders") > 0).alias("returned_customers"),
        F.sum("orders").alias("follow_up_orders"),
        total("revenue").alias("follow_up_revenue"),
    )
