"""Training, scoring and backtesting the predictive models by name."""

from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from patronage.analytics.activity import customer_activity
from patronage.models import churn, forecast, spend
from patronage.models.quality import quality_table
from patronage.sources.lake import Lake
from patronage.sources.scratch import materialize


class Predictor(NamedTuple):
    """A model's steps. ``summarize`` aggregates Silver lines for ``train`` and ``predict``."""

    horizon_days: int
    summarize: Callable[[DataFrame], DataFrame]
    train: Callable[[Lake, DataFrame, date], None]
    predict: Callable[[Lake, DataFrame, date], DataFrame]
    evaluate: Callable[[DataFrame], DataFrame]


class Backtest(NamedTuple):
    predictions: DataFrame
    quality: DataFrame


PREDICTORS = {
    model.NAME: Predictor(
        model.HORIZON_DAYS, summarize, model.train, model.predict, model.evaluate
    )
    for model, summarize in (
        (churn, customer_activity),
        (spend, customer_activity),
        (forecast, forecast.daily_totals),
    )
}


def train_model(lake: Lake, name: str, lines: DataFrame, cutoff: date) -> None:
    """Train on the lines dated through the cutoff and save the model to the lake."""
    model = PREDICTORS[name]
    model.train(lake, model.summarize(lines), cutoff)


def score_model(lake: Lake, name: str, lines: DataFrame, cutoff: date) -> DataFrame:
    """Predict the horizon after the cutoff with the stored model, without retraining."""
    model = PREDICTORS[name]
    return model.predict(lake, model.summarize(lines), cutoff)


def backtest(lake: Lake, name: str, lines: DataFrame, as_of: date) -> Backtest:
    """Train with the last horizon before ``as_of`` held out, and save the model and its metrics."""
    model = PREDICTORS[name]
    summary = materialize(model.summarize(lines))
    cutoff = as_of - timedelta(model.horizon_days)
    model.train(lake, summary, cutoff)
    predictions = materialize(model.predict(lake, summary, cutoff))
    lake.replace(quality_table(name), model.evaluate(predictions))
    return Backtest(predictions, lake.read(quality_table(name)))
