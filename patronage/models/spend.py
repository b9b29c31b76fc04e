"""Prediction of each customer's spend over the next quarter."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from patronage.models.history import (
    TRAINING_DAYS_BACK,
    build_customer_snapshots,
    build_training_examples,
)
from patronage.models.linear import LinearModel, fit_linear
from patronage.models.quality import compute_mse
from patronage.sources.lake import Lake

NAME = "spend"
HORIZON_DAYS = 90
# IDs with more orders than this are POS terminals or corporate accounts. They are excluded from
# evaluation because a single one's error would outweigh that of all personal accounts.
PERSONAL_ORDER_LIMIT = 500
# Daily spend above which the variance is assumed to grow quadratically.
_HEAVY_DAILY_SPEND = 10


def train(
    lake: Lake,
    activity: DataFrame,
    cutoff: date,
    days_back: Sequence[int] = TRAINING_DAYS_BACK,
) -> None:
    """Fit and save a linear model on all customer activity up to the cutoff."""
    features = _build_features()
    examples = build_training_examples(
        activity, cutoff, HORIZON_DAYS, days_back
    ).withColumns(features)
    # Inverse-variance weighting bounds the influence of any account, even a shared one.
    daily_spend = col("daily_spend")
    weight = 1 / (1 + daily_spend + daily_spend**2 / _HEAVY_DAILY_SPEND)
    fit_linear(examples, list(features), col("next_spend"), weight).save(lake, NAME)


def predict(lake: Lake, activity: DataFrame, cutoff: date) -> DataFrame:
    """Score customers as of the cutoff with the stored model.

    ``actual_spend`` is the spend recorded so far in the horizon; it is final once the horizon ends.
    """
    predicted_spend = F.round(
        greatest(LinearModel.load(lake, NAME).score(), lit(0.0)), 2
    )
    customers = build_customer_snapshots(activity, [cutoff], HORIZON_DAYS).withColumns(
        _build_features()
    )
    return customers.select(
        "user_id",
        "orders_to_date",
        "previous_spend",
        col("next_spend").alias("actual_spend"),
        predicted_spend.alias("predicted_spend"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compare the model's MSE with a baseline that repeats the previous quarter's spend."""
    predictors = {
        "model": col("predicted_spend"),
        "previous_spend": col("previous_spend"),
    }
    return compute_mse(
        _filter_personal_accounts(predictions), col("actual_spend"), predictors
    )


def _filter_personal_accounts(customers: DataFrame) -> DataFrame:
    return customers.filter(col("orders_to_date") <= PERSONAL_ORDER_LIMIT)


def _build_features() -> dict[str, Column]:
    tenure_days = col("days_known")
    visits = col("visits")
    daily_spend = greatest(col("spend_to_date").cast("double"), lit(0.0)) / (
        tenure_days + 45
    )
    # Probability that the customer is still active, based on Fader, Hardie and Lee's BG/NBD model
    # (2005): inactivity is a stronger churn signal for customers with more prior visits.
    inactivity_ratio = (tenure_days + 30) / (tenure_days - col("days_inactive") + 30)
    p_alive = 1 / (1 + F.pow(inactivity_ratio, visits) / (visits + 1))
    return {
        "daily_spend": daily_spend,
        "still_here": p_alive,
        "daily_spend_if_here": daily_spend * p_alive,
        "unproven_daily_spend": daily_spend * p_alive / visits,
        "spend_lately": col("spend_lately"),
        "spend_this_season": col("spend_this_season"),
        "season_spend_if_here": col("spend_this_season") * p_alive,
    }
