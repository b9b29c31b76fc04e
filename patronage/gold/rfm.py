"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    datediff,
    least,
    lit,
    when,
)

from patronage.tables import RFM

VIP, NEW_CUSTOMER, CHURN_RISK, REGULAR = SEGMENTS = (
    "VIP",
    "New Customer",
    "Churn Risk",
    "Regular",
)

_TOP, _MIDDLE, _BOTTOM = 5, 3, 1


@dataclass(frozen=True)
class RfmRules:
    """The lookback window and the (top, middle) score thresholds for each metric."""

    lookback_months: int = 6
    recency_days: tuple[int, int] = (7, 30)
    orders: tuple[int, int] = (10, 3)
    spend: tuple[int, int] = (500, 100)

    def window_start(self, as_of: Column) -> Column:
        """Return the inclusive start date of the lookback window."""
        return add_months(as_of, -self.lookback_months)


DEFAULT_RFM_RULES = RfmRules()


def rfm_segments(
    lines: DataFrame,
    as_of: date,
    rules: RfmRules = DEFAULT_RFM_RULES,
    ignore_later: bool = False,
    counts: str | None = None,
) -> DataFrame:
    """Score and segment the customers who ordered in the lookback window.

    Lines dated after ``as_of`` are included unless ``ignore_later`` requests a point-in-time view.
    For pre-aggregated input, ``counts`` names the column that counts each order on its last day.
    Pre-aggregated input does not support point-in-time views.
    """
    if counts and ignore_later:
        raise ValueError(
            "a past day's view needs the lines, since an order may end after that day"
        )
    eligible_lines = lines.filter(
        col("user_id").isNotNull()
        & (col("order_date") >= rules.window_start(lit(as_of)))
    )
    if ignore_later:
        eligible_lines = eligible_lines.filter(col("order_date") <= as_of)
    metrics = eligible_lines.groupBy("user_id").agg(
        datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
        (F.sum(counts) if counts else count_distinct("order_id")).alias("frequency"),
        F.sum("line_revenue").alias("monetary"),
        F.max("order_date").alias("last_order_date"),
    )
    return RFM.conform(with_segment(metrics, rules))


def with_segment(metrics: DataFrame, rules: RfmRules = DEFAULT_RFM_RULES) -> DataFrame:
    """Add RFM scores and a segment based on ``recency_days``, ``frequency`` and ``monetary``."""
    scores = {
        "r_score": _score(
            *(col("recency_days") <= max_days for max_days in rules.recency_days)
        ),
        "f_score": _score(
            *(col("frequency") >= min_orders for min_orders in rules.orders)
        ),
        "m_score": _score(*(col("monetary") >= min_spend for min_spend in rules.spend)),
    }
    is_low_frequency = col("f_score") == _BOTTOM
    segment = (
        when(least(*scores) == _TOP, VIP)
        .when(is_low_frequency & (col("r_score") == _TOP), NEW_CUSTOMER)
        .when(is_low_frequency & (col("r_score") == _BOTTOM), CHURN_RISK)
        .otherwise(REGULAR)
    )
    return metrics.withColumns(scores).withColumn("segment", segment)


def _score(meets_top: Column, meets_middle: Column) -> Column:
    return when(meets_top, _TOP).when(meets_middle, _MIDDLE).otherwise(_BOTTOM)
