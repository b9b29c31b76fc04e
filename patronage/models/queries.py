"""Named model queries over a lake or an archive.

A prediction query is a backtest: it trains at a cutoff one horizon before ``as_of``, saves the
model to a scratch lake, scores with the stored model, and saves the holdout metrics.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.analytics.discounts import order_totals
from patronage.dataset import Dataset
from patronage.defaults import AS_OF
from patronage.models import churn, forecast, spend
from patronage.models.clusters import refine_segments
from patronage.models.discount_effect import estimate_discount_effect
from patronage.models.jobs import Backtest, backtest
from patronage.models.ticket_effects import estimate_ticket_effects
from patronage.sources.lake import Lake
from patronage.sources.scratch import scratch_folder
from patronage.tables import RFM


def churn_prediction(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's predicted 46-day churn probability and actual outcome."""
    return _run_backtest(spark, folder, churn.NAME, as_of).predictions


def churn_prediction_quality(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the holdout ROC AUC and MSE of the churn model and its baselines."""
    return _run_backtest(spark, folder, churn.NAME, as_of).quality


def future_spend_prediction(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's predicted, previous and actual 90-day spend."""
    return _run_backtest(spark, folder, spend.NAME, as_of).predictions


def future_spend_quality(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the holdout MSE of the spend model and its baselines."""
    return _run_backtest(spark, folder, spend.NAME, as_of).quality


def location_revenue_forecast(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each restaurant's 28-day revenue forecast with the last-week baseline and actuals."""
    return _run_backtest(spark, folder, forecast.NAME, as_of).predictions


def location_forecast_quality(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the holdout MSE of the revenue forecast and its baselines."""
    return _run_backtest(spark, folder, forecast.NAME, as_of).quality


def rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to a cluster, using the RFM segments as initial clusters."""
    return refine_segments(Dataset.open(spark, folder).gold(RFM))


def location_ticket_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's mean ticket size, raw and adjusted for customer mix."""
    return estimate_ticket_effects(Dataset.open(spark, folder).lines)


def discount_causal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate spend uplift from discounts by segment and restaurant, adjusting for selection."""
    dataset = Dataset.open(spark, folder, rescanned=True)
    return estimate_discount_effect(
        dataset.lines, order_totals(dataset.lines, dataset.options)
    )


def _run_backtest(
    spark: SparkSession, folder: str, model_name: str, as_of: date
) -> Backtest:
    scratch_lake = Lake(spark, scratch_folder(spark, "models"))
    return backtest(scratch_lake, model_name, Dataset.open(spark, folder).lines, as_of)
