"""Point-in-time customer features and labels."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    when,
)

from patronage.functions.money import total

TRAINING_DAYS_BACK = (0, 45, 90)

# Short- and long-term decay time constants: days until a visit's weight falls to 1/e.
_SHORT_MEMORY, _LONG_MEMORY = 20, 90


def build_customer_snapshots(
    activity: DataFrame, snapshot_dates: Sequence[date], horizon: int
) -> DataFrame:
    """Aggregate ``customer_activity`` per snapshot date and customer who had ordered by then.

    The labels ``stayed_away`` and ``next_spend`` cover the next ``horizon`` days. All other columns
    use only data up to the snapshot date. A visit is a day on which the customer began an order.
    """
    age = col("age")
    spend = coalesce(col("revenue").cast("double"), lit(0.0))
    is_past = age >= 0
    is_in_horizon = age.between(-horizon, -1)
    is_visit = is_past & col("continued_from").isNull()

    def sum_with_decay(amount: Column, decay_days: int) -> Column:
        return F.sum(when(is_past, amount * exp(-age / decay_days)))

    # Repartition by customer first to avoid shuffling the exploded rows.
    return (
        activity.repartition("user_id")
        .withColumn("day", explode(lit(list(snapshot_dates))))
        .withColumn("age", datediff("day", "order_date"))
        .groupBy("user_id", "day")
        .agg(
            F.min(when(is_past, age)).alias("days_inactive"),
            F.max(age).alias("days_known"),
            count_if(is_visit).alias("visits"),
            F.sum(when(is_visit, col("orders"))).alias("orders_to_date"),
            total("revenue", is_past).alias("spend_to_date"),
            total("revenue", age.between(0, horizon - 1)).alias("previous_spend"),
            sum_with_decay(is_visit.cast("double"), _SHORT_MEMORY).alias(
                "visits_lately"
            ),
            sum_with_decay(is_visit.cast("double"), _LONG_MEMORY).alias(
                "visits_this_season"
            ),
            sum_with_decay(spend, _SHORT_MEMORY).alias("spend_lately"),
            sum_with_decay(spend, _LONG_MEMORY).alias("spend_this_season"),
            (count_if(is_in_horizon) == 0).alias("stayed_away"),
            total("revenue", is_in_horizon).alias("next_spend"),
        )
        .filter(col("days_known") >= 0)
    )


def build_training_examples(
    activity: DataFrame,
    cutoff: date,
    horizon: int,
    days_back: Sequence[int] = TRAINING_DAYS_BACK,
) -> DataFrame:
    """Build customer snapshots whose label horizons end on or before the cutoff.

    ``days_back`` lists how many days before the cutoff each horizon ends. More snapshots improve
    seasonal coverage, but each adds a row per customer.
    """
    snapshot_dates = [cutoff - timedelta(horizon + offset) for offset in days_back]
    return build_customer_snapshots(
        activity.filter(col("order_date") <= cutoff), snapshot_dates, horizon
    )
