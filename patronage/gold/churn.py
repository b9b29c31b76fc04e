"""Customer churn indicators."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, datediff, lit, size

from patronage.functions.money import rounded_ratio, total
from patronage.tables import CHURN

# Days of inactivity beyond which a customer is at risk, and the length of each spend period.
AT_RISK_DAYS = 45
SPEND_PERIOD_DAYS = 30


def churn_indicators(
    lines: DataFrame,
    as_of: date,
    period_days: int = SPEND_PERIOD_DAYS,
    at_risk_days: int = AT_RISK_DAYS,
    ignore_later: bool = False,
) -> DataFrame:
    """Compute each customer's inactivity, average gap between order dates, and change in spend.

    Spend since ``period_days`` before ``as_of`` is compared with the preceding ``period_days``.
    Lines dated after ``as_of`` are included unless ``ignore_later`` requests a point-in-time view.

    The gaps between consecutive order dates sum to the span from the first date to the last, so
    their mean needs no window function and a single aggregation is enough. The set of dates
    collected per customer is bounded by the number of calendar days.
    """
    age_days = datediff(lit(as_of), "order_date")
    eligible_lines = lines.filter(col("user_id").isNotNull())
    if ignore_later:
        eligible_lines = eligible_lines.filter(col("order_date") <= as_of)
    gap_count = size(collect_set("order_date")) - 1
    customers = eligible_lines.groupBy("user_id").agg(
        F.min(age_days).alias("days_since_last_order"),
        rounded_ratio(
            F.max(age_days) - F.min(age_days), gap_count.cast("bigint")
        ).alias("avg_inter_order_gap_days"),
        total("line_revenue", age_days <= period_days).alias("recent"),
        total("line_revenue", age_days.between(period_days + 1, 2 * period_days)).alias(
            "prior"
        ),
    )
    recent_spend = col("recent")
    prior_spend = col("prior")
    indicators = {
        "spend_change_pct": rounded_ratio(
            (recent_spend - prior_spend) * 100, prior_spend
        ),
        "is_at_risk": col("days_since_last_order") > at_risk_days,
    }
    return CHURN.conform(customers.withColumns(indicators))
