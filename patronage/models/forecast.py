"""Four-week daily revenue forecast per restaurant, based on level, weekly seasonality and trend.

All restaurants are fitted at once, from a few weighted sums per restaurant and weekday.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    first,
    greatest,
    lit,
    try_divide,
    weekday,
    when,
)

from patronage.analytics.sales import dense_daily_revenue
from patronage.functions.dates import explode_date_range
from patronage.functions.money import total
from patronage.models.quality import compute_mse
from patronage.sources.lake import Lake
from patronage.sources.scratch import materialize
from patronage.tables import Table

NAME = "forecast"
HORIZON_DAYS = 28

# Half-lives of the exponential decay weights for the restaurant level and for the chain-wide
# trend, which is fitted on far less noisy data.
_LEVEL_HALF_LIFE_DAYS = 28
_TREND_HALF_LIFE_DAYS = 14
# Prior weight of the chain-wide weekly seasonality, in weeks of a restaurant's own data.
_CHAIN_PATTERN_WEEKS = 100
# Fraction of the recent trend that is expected to continue.
_TREND_DAMPING = 0.5
# A restaurant is considered closed after missing this many consecutive expected trading days.
_CLOSED_AFTER_DAYS = 7

MODEL = Table(
    "models",
    NAME,
    {
        "restaurant_id": "string",
        "weekday": "int",
        "trained_through": "date",
        "usual_revenue": "double",
        "daily_change": "double",
    },
    key=("restaurant_id", "weekday"),
)


def daily_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line revenue by restaurant and day, as input for training and forecasting."""
    return lines.groupBy("restaurant_id", "order_date").agg(
        F.sum("line_revenue").alias("line_revenue")
    )


def train(lake: Lake, lines: DataFrame, cutoff: date) -> None:
    """Fit and save a linear trend per restaurant and weekday, using lines up to the cutoff."""
    weekday_stats = _with_weekday_factor(_aggregate_by_weekday(lines, cutoff))
    restaurant_window = Window.partitionBy("restaurant_id")
    factor = col("factor")

    def sum_by_restaurant(column: Column | str) -> Column:
        return F.sum(column).over(restaurant_window)

    days_inactive = F.min("silence").over(restaurant_window)
    missed_days = (
        days_inactive
        * sum_by_restaurant("trading_days")
        / (sum_by_restaurant("days") - days_inactive)
    )
    level = sum_by_restaurant("level_revenue") / sum_by_restaurant(
        factor * col("level_weight")
    )
    seasonal_level = when(missed_days < _CLOSED_AFTER_DAYS, level * factor)
    fitted = materialize(
        weekday_stats.withColumn("usual", greatest(seasonal_level, lit(0.0)))
    )
    intercept, slope = _fit_chain_trend(fitted)
    coefficients = fitted.withColumns(
        {
            "trained_through": lit(cutoff),
            "usual_revenue": F.round(col("usual") * intercept, 4),
            "daily_change": F.round(col("usual") * slope * _TREND_DAMPING, 4),
        }
    )
    lake.replace(MODEL, coefficients)


def predict(lake: Lake, lines: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the days after the cutoff with the stored model.

    Each row also includes a seasonal naive baseline (revenue on the same weekday in the week
    ending at the cutoff) and any actual revenue recorded in ``lines`` for that day.
    """
    if not lake.exists(MODEL):
        raise LookupError(f"no {NAME} model has been trained in {lake.base}")
    end_date = cutoff + timedelta(HORIZON_DAYS)
    days_ahead = datediff("sales_date", "trained_through")
    forecast = greatest(
        col("usual_revenue") + col("daily_change") * days_ahead, lit(0.0)
    )
    forecasts = (
        lake.read(MODEL)
        .withColumn(
            "sales_date", explode_date_range(lit(cutoff - timedelta(6)), lit(end_date))
        )
        .filter(weekday("sales_date") == col("weekday"))
    )
    actuals = (
        lines.filter(col("order_date").between(cutoff - timedelta(6), end_date))
        .groupBy("restaurant_id", col("order_date").alias("sales_date"))
        .agg(total("line_revenue").alias("revenue"))
    )
    revenue = coalesce("revenue", lit(0))
    weekday_window = Window.partitionBy("restaurant_id", "weekday").orderBy(
        "sales_date"
    )
    return (
        forecasts.join(actuals, ["restaurant_id", "sales_date"], "left")
        .select(
            "restaurant_id",
            "sales_date",
            revenue.alias("actual_revenue"),
            first(revenue).over(weekday_window).alias("baseline_revenue"),
            F.round(forecast, 2).alias("forecast_revenue"),
        )
        .filter(col("sales_date") > cutoff)
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compare the model's MSE with a baseline that repeats the last week."""
    predictors = {
        "model": col("forecast_revenue"),
        "last_week": col("baseline_revenue"),
    }
    return compute_mse(predictions, col("actual_revenue"), predictors)


def _aggregate_by_weekday(lines: DataFrame, cutoff: date) -> DataFrame:
    # Pad the series six days past the cutoff so that newly opened restaurants get all seven
    # weekdays. The padded days have zero weight.
    series = dense_daily_revenue(
        lines.filter(col("order_date") <= cutoff), cutoff + timedelta(6)
    )
    age = datediff(lit(cutoff), "sales_date")
    revenue = col("revenue").cast("double")
    level_weight, trend_weight = (
        when(age >= 0, F.pow(0.5, age / half_life)).otherwise(0.0)
        for half_life in (_LEVEL_HALF_LIFE_DAYS, _TREND_HALF_LIFE_DAYS)
    )
    return series.groupBy("restaurant_id", weekday("sales_date").alias("weekday")).agg(
        count_if(age >= 0).alias("days"),
        count_if("traded").alias("trading_days"),
        F.min(when(col("traded"), age)).alias("silence"),
        F.sum(greatest(revenue, lit(0.0))).alias("takings"),
        F.sum(level_weight).alias("level_weight"),
        F.sum(level_weight * revenue).alias("level_revenue"),
        F.sum(trend_weight).alias("weight"),
        F.sum(trend_weight * age).alias("weighted_age"),
        F.sum(trend_weight * age * age).alias("weighted_square_age"),
        F.sum(trend_weight * revenue).alias("weighted_revenue"),
        F.sum(trend_weight * revenue * age).alias("weighted_revenue_age"),
    )


def _fit_chain_trend(fitted: DataFrame) -> tuple[float, float]:
    """Return the intercept at the cutoff and daily slope of open restaurants' revenue-to-level ratio."""
    seasonal_level = col("usual")
    exposure, age_sum, squared_age_sum = (
        F.sum(seasonal_level * col(name))
        for name in ("weight", "weighted_age", "weighted_square_age")
    )
    revenue = F.sum("weighted_revenue")
    mean_age = try_divide(age_sum, exposure)
    covariance = mean_age * revenue - F.sum("weighted_revenue_age")
    slope = coalesce(
        try_divide(covariance, squared_age_sum - mean_age * age_sum), lit(0.0)
    )
    intercept = coalesce(try_divide(revenue, exposure) + slope * mean_age, lit(1.0))
    return tuple(fitted.filter(seasonal_level > 0).agg(intercept, slope).first())


def _with_weekday_factor(weekday_stats: DataFrame) -> DataFrame:
    """Add ``factor``, the weekday's seasonal index relative to the restaurant's daily average."""
    restaurant_window = Window.partitionBy("restaurant_id")
    weekday_window = Window.partitionBy("weekday")
    days = col("days")
    revenue = col("takings")
    daily_mean = col("average_day")
    chain_factor = try_divide(
        F.sum(revenue).over(weekday_window),
        F.sum(days * daily_mean).over(weekday_window),
    )
    observed_term = coalesce(try_divide(revenue, daily_mean), days)
    prior_term = coalesce(chain_factor, lit(1.0)) * _CHAIN_PATTERN_WEEKS
    return weekday_stats.withColumn(
        "average_day",
        F.sum(revenue).over(restaurant_window) / F.sum(days).over(restaurant_window),
    ).withColumn("factor", (observed_term + prior_term) / (days + _CHAIN_PATTERN_WEEKS))
