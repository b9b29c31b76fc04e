"""Churn model: the probability that a customer places no order within the at-risk horizon."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, log1p, sqrt

from patronage.gold.churn import AT_RISK_DAYS
from patronage.models.history import (
    TRAINING_DAYS_BACK,
    build_customer_snapshots,
    build_training_examples,
)
from patronage.models.linear import LinearModel, fit_logistic
from patronage.models.quality import compute_roc_auc, compute_mse
from patronage.sources.lake import Lake

NAME = "churn"
HORIZON_DAYS = AT_RISK_DAYS + 1


def train(
    lake: Lake,
    activity: DataFrame,
    cutoff: date,
    days_back: Sequence[int] = TRAINING_DAYS_BACK,
) -> None:
    """Fit a logistic regression on customer activity up to the cut-off and save it to the lake."""
    features = _build_features()
    examples = build_training_examples(
        activity, cutoff, HORIZON_DAYS, days_back
    ).withColumns(features)
    fit_logistic(examples, list(features), col("stayed_away")).save(lake, NAME)


def predict(lake: Lake, activity: DataFrame, cutoff: date) -> DataFrame:
    """Score customers as of the cut-off with the saved model.

    ``churned`` is true if ``activity`` contains no order within the horizon. The label is final
    only once the horizon has passed.
    """
    probability = F.round(LinearModel.load(lake, NAME).probability(), 6)
    customers = build_customer_snapshots(activity, [cutoff], HORIZON_DAYS).withColumns(
        _build_features()
    )
    return customers.select(
        "user_id",
        "days_inactive",
        col("stayed_away").alias("churned"),
        probability.alias("churn_probability"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC against an inactivity baseline, and MSE against a churn-rate baseline."""
    churned = col("churned")
    probability = col("churn_probability")
    scores = {
        "model": F.round(probability * 1e6),
        "days_inactive": col("days_inactive"),
    }
    mse = compute_mse(predictions, churned, {"model": probability})
    return compute_roc_auc(predictions, churned, scores).unionByName(mse)


def _build_features() -> dict[str, Column]:
    recency = col("days_inactive")
    tenure = col("days_known")
    visits = col("visits")
    # Visits per day while active, smoothed towards one per two months for short histories.
    visit_rate = (visits - 0.5) / (tenure - recency + 30)
    return {
        "log_inactive": log1p(recency),
        "root_inactive": sqrt(recency),
        "log_known": log1p(tenure),
        "log_visits": log(visits),
        "came_once": (visits == 1).cast("double"),
        "log_visits_lately": log1p("visits_lately"),
        "log_visits_this_season": log1p("visits_this_season"),
        "log_pace": log(visit_rate),
        "log_missed_visits": log1p(visit_rate * recency),
    }
