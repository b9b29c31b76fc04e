"""Test models against brute-force references, holdout data and synthetic ground truth."""

import random
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.analytics.discounts import order_totals
from patronage.dataset import Dataset
from patronage.models import queries
from patronage.models.clusters import refine_segments
from patronage.models.discount_effect import estimate_discount_effect
from patronage.models.jobs import PREDICTORS, backtest, score_model, train_model
from patronage.models.linear import LinearModel
from patronage.models.ticket_effects import estimate_ticket_effects
from patronage.session import run_concurrently
from patronage.sources.lake import Lake
from patronage.specs import load_specification, inline_dependencies
from tests.builders import line, make_silver_lines, option, make_silver_options
from tests.comparing import assert_same_table, run_sql, values

AS_OF = date(2024, 6, 30)

# Model name -> (prediction column, SQL specification for the remaining columns).
PREDICTED = {
    "churn": ("churn_probability", "churn_outcomes"),
    "spend": ("predicted_spend", "spend_outcomes"),
    "forecast": ("forecast_revenue", "revenue_outcomes"),
}


def run_backtests(spark, input_dir: str, lake_dir) -> dict:
    lake = Lake(spark, lake_dir)
    lines_df = Dataset.open(spark, input_dir, rescanned=True).lines
    jobs = [partial(backtest, lake, name, lines_df, AS_OF) for name in PREDICTORS]
    return dict(zip(PREDICTORS, run_concurrently(spark, jobs)))


@pytest.fixture(scope="module")
def large(spark, data_dir, tmp_path_factory) -> dict:
    return run_backtests(
        spark, str(data_dir / "sf0.1"), tmp_path_factory.mktemp("models")
    )


@pytest.fixture(scope="module")
def dirty(spark, awkward, tmp_path_factory) -> dict:
    return run_backtests(spark, awkward, tmp_path_factory.mktemp("models"))


def numbers(df, *columns: str) -> list[np.ndarray]:
    table = df.select(*(F.col(name).cast("double") for name in columns)).toArrow()
    return [column.to_numpy() for column in table.columns]


def get_reported_metric(result, metric: str) -> dict[str, float]:
    return dict(
        values(result.quality.where(F.col("metric") == metric), "predictor", "value")
    )


def brute_force_roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return ROC AUC: the fraction of correctly ranked positive-negative pairs (ties count 0.5)."""
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    return np.mean(
        [np.mean((score > negatives) + (score == negatives) / 2) for score in positives]
    )


def test_churn_model_meets_inactivity_auc_and_beats_base_rate_mse(large):
    result = large["churn"]
    churned, probability, days_inactive = numbers(
        result.predictions, "churned", "churn_probability", "days_inactive"
    )
    auc = {
        "model": brute_force_roc_auc(probability, churned),
        "days_inactive": brute_force_roc_auc(days_inactive, churned),
    }
    mse = {
        "model": np.mean((probability - churned) ** 2),
        "best_constant": churned.var(),
    }
    assert auc["model"] >= auc["days_inactive"]
    assert mse["model"] <= 0.8 * mse["best_constant"] and probability.max() <= 1
    assert get_reported_metric(result, "area_under_roc") == pytest.approx(auc)
    assert get_reported_metric(result, "mean_squared_error") == pytest.approx(mse)


def test_spend_model_beats_previous_quarter_baseline(large):
    non_outlier_df = large["spend"].predictions.where("orders_to_date <= 500")
    actual, predicted, previous = numbers(
        non_outlier_df, "actual_spend", "predicted_spend", "previous_spend"
    )
    mse = {
        "model": np.mean((predicted - actual) ** 2),
        "previous_spend": np.mean((previous - actual) ** 2),
        "best_constant": actual.var(),
    }
    assert mse["model"] <= 0.9 * min(mse["previous_spend"], mse["best_constant"])
    assert get_reported_metric(large["spend"], "mean_squared_error") == pytest.approx(
        mse
    )


def test_spend_model_training_includes_high_volume_accounts(spark, lake):
    lines = [line(AS_OF - timedelta(i // 5), user_id="canteen") for i in range(2000)]
    train_model(lake, "spend", make_silver_lines(spark, *lines), AS_OF)
    assert LinearModel.load(lake, "spend") == LinearModel(90 * 5 * 10, {})


def test_forecast_beats_last_week_baseline(large):
    result = large["forecast"]
    actual, predicted, last_week = numbers(
        result.predictions, "actual_revenue", "forecast_revenue", "baseline_revenue"
    )
    mse = {
        "model": np.mean((predicted - actual) ** 2),
        "last_week": np.mean((last_week - actual) ** 2),
        "best_constant": actual.var(),
    }
    assert mse["model"] <= 0.8 * mse["last_week"]
    assert mse["model"] < mse["best_constant"]
    assert get_reported_metric(result, "mean_squared_error") == pytest.approx(mse)


@pytest.mark.parametrize("name", PREDICTORS)
def test_dirty_data_yields_valid_predictions_and_exact_outcomes(name, dirty, awkward):
    prediction_col, outcomes_spec = PREDICTED[name]
    [predicted] = numbers(dirty[name].predictions, prediction_col)
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    expected = run_sql(load_specification(outcomes_spec), awkward)
    assert_same_table(dirty[name].predictions.drop(prediction_col), expected)


@pytest.mark.parametrize("name", PREDICTORS)
def test_saved_model_matches_backtest_without_future_data(
    name, spark, lake, awkward, dirty
):
    cutoff = AS_OF - timedelta(PREDICTORS[name].horizon_days)
    history_df = Dataset.open(spark, awkward).lines.where(F.col("order_date") <= cutoff)
    with pytest.raises(LookupError, match="trained"):
        score_model(lake, name, history_df, cutoff)
    train_model(lake, name, history_df, cutoff)
    scored_df = score_model(Lake(spark, lake.base), name, history_df, cutoff)
    key_cols = [
        col
        for col in ("user_id", "restaurant_id", "sales_date")
        if col in scored_df.columns
    ]
    columns = [*key_cols, PREDICTED[name][0]]
    assert values(scored_df, *columns) == values(dirty[name].predictions, *columns)


def test_forecast_captures_weekly_seasonality_and_restaurant_closure(spark, lake):
    days = [AS_OF - timedelta(n) for n in range(140)]
    lines_df = make_silver_lines(
        spark,
        *(line(day, "300" if day.weekday() == 5 else "100") for day in days),
        *(line(day, "1", restaurant_id="closed") for day in days[50:]),
    )
    forecasts_df = backtest(lake, "forecast", lines_df, AS_OF).predictions
    actual, forecast = numbers(forecasts_df, "actual_revenue", "forecast_revenue")
    assert len(actual) == 2 * 28 and forecast == pytest.approx(actual, rel=0.02)


def test_forecast_captures_linear_trend(spark, lake):
    lines_df = make_silver_lines(
        spark, *(line(AS_OF - timedelta(n), str(1000 - 3 * n)) for n in range(200))
    )
    mse = get_reported_metric(
        backtest(lake, "forecast", lines_df, AS_OF), "mean_squared_error"
    )
    assert mse["model"] < 0.3 * mse["last_week"]


def brute_force_clusters(rfm_pdf: pd.DataFrame, iterations: int) -> list[tuple]:
    spend = rfm_pdf.monetary.astype(float).fillna(0).clip(lower=0)
    points = np.column_stack(
        [rfm_pdf.recency_days, np.log1p(rfm_pdf.frequency), np.log1p(spend)]
    )
    points = (points - points.mean(0)) / points.std(0)
    labels = rfm_pdf.segment.to_numpy(str)
    for _ in range(iterations):
        cluster_names = np.unique(labels)
        distances = [
            ((points - points[labels == name].mean(0)) ** 2).sum(1)
            for name in cluster_names
        ]
        labels = cluster_names[np.argmin(distances, 0)]
    cluster_sizes = [(labels == name).sum() for name in labels]
    return sorted(zip(rfm_pdf.user_id, rfm_pdf.segment, labels, cluster_sizes))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_clusters_match_reference_k_means(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rfm_pdf = run_sql(
        load_specification("customer_rfm_segments"), input_dir
    ).to_pandas()
    assert values(queries.rfm_clusters(spark, input_dir)) == brute_force_clusters(
        rfm_pdf, 20
    )


def test_cluster_assignment_breaks_ties_alphabetically(spark):
    rfm_df = spark.createDataFrame(
        [
            ("ann", "VIP", 3, 7, None),
            ("bob", "Regular", 3, 7, -5),
            ("cy", "VIP", 3, 7, 0),
        ],
        "user_id string, segment string, recency_days int, frequency int, monetary int",
    )
    assert (
        values(refine_segments(rfm_df), "cluster", "cluster_size")
        == [("Regular", 3)] * 3
    )


@pytest.mark.parametrize("broadcast_limit, iterations", [("10m", 10), ("-1", 3)])
def test_ticket_effects_match_reference_alternating_least_squares(
    spark, configure, awkward, broadcast_limit, iterations
):
    sql = """
        SELECT order_id, user_id, restaurant_id, coalesce(sum(line_revenue), 0)::DOUBLE AS ticket
        FROM silver_order_items WHERE user_id IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY ALL
    """
    orders_pdf = run_sql(inline_dependencies(sql), awkward).to_pandas()
    centered_ticket = orders_pdf.ticket - orders_pdf.ticket.mean()
    restaurant_effect = 0
    for _ in range(iterations):
        customer_effect = (
            (centered_ticket - restaurant_effect)
            .groupby(orders_pdf.user_id)
            .transform("mean")
        )
        restaurant_effect = (
            (centered_ticket - customer_effect)
            .groupby(orders_pdf.restaurant_id)
            .transform("mean")
        )
    by_restaurant = orders_pdf.assign(
        adjusted=restaurant_effect + orders_pdf.ticket.mean()
    ).groupby("restaurant_id")
    expected = by_restaurant.agg({"ticket": ["size", "mean"], "adjusted": "first"})

    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    actual = values(
        estimate_ticket_effects(Dataset.open(spark, awkward).lines, iterations)
    )
    assert [row[0] for row in actual] == list(expected.index)
    assert np.allclose([row[1:] for row in actual], expected, rtol=1e-9)


def test_discount_effect_corrects_for_low_spender_selection_bias(spark):
    rng, lines, options = random.Random(1), [], []
    for customer_id in range(300):
        base_spend, discount_propensity = (10, 0.7) if customer_id % 2 else (30, 0.1)
        for week in range(30):
            is_discounted = rng.random() < discount_propensity
            price = base_spend + 4 * is_discounted + rng.gauss(0, 1)
            lines.append(
                line(
                    AS_OF - timedelta(7 * week),
                    f"{price:.2f}",
                    user_id=str(customer_id),
                )
            )
            if is_discounted:
                options.append(option(lines[-1]["order_id"], "-2"))
    lines_df = make_silver_lines(
        spark, *lines, line(user_id=None), line(restaurant_id=None)
    )
    estimates = estimate_discount_effect(
        lines_df, order_totals(lines_df, make_silver_options(spark, *options))
    ).collect()
    estimates_by_segment = {
        row.segment: row for row in estimates if row.level in ("segment", "chain")
    }
    regular_estimate = estimates_by_segment["Regular"]
    assert regular_estimate.raw_difference < 0 and regular_estimate.avg_discount == 2
    assert regular_estimate.extra_spend == pytest.approx(4, abs=0.3)
    assert 0 < regular_estimate.extra_spend_error < 0.2
    assert estimates_by_segment["Guest"].extra_spend is None
    assert estimates_by_segment[None].order_count == len(lines) + 2
