"""Estimate the causal effect of discounts on order spend.

A naive comparison of discounted and other orders is confounded by who receives discounts: new
customers, price-sensitive customers, and some restaurants more than others. Following Robinson
(1988), both discount and spend are predicted from pre-order covariates, and the effect is the slope
of the spend residual on the discount residual within each segment and restaurant.

The data cannot show whether a discount increased the basket size or a larger basket was more
likely to include a discount, so two estimates are reported. ``extra_spend`` attributes all
additional lines to the discount and ``extra_spend_same_basket`` attributes none. They bound the
true effect, assuming no unobserved confounders.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    greatest,
    grouping_id,
    lit,
    log,
    log1p,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from patronage.analytics.segments import LAPSED, NOT_YET, month_end_segments
from patronage.functions.dates import month_start
from patronage.models.linear import fit_linear, fit_logistic
from patronage.operators.keys import broadcast_if_small, join_large, join_null_safe
from patronage.session import run_concurrently
from patronage.sources.scratch import materialize

GUEST = "Guest"

_PRE_ORDER_COVARIATES = (
    "is_first_day",
    "log_orders",
    "discount_habit",
    "usual_spend",
    "is_weekend",
)
_BASKET_COVARIATES = ("lines", "log_lines")


def estimate_discount_effect(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate incremental spend per discounted order by segment, restaurant, both, and chain-wide.

    ``orders`` is the output of ``order_totals``; orders with a null restaurant form their own
    group. Spend is measured before the discount, so a discount pays off if the incremental spend
    exceeds ``avg_discount``. Estimates are null unless a group has both discounted and
    undiscounted orders.
    """
    features = materialize(_build_order_features(lines, orders))
    discounted = col("discounted")
    spend = col("spend")
    group_keys = ["segment", "restaurant_id"]

    fit_tasks = [
        partial(fit, features, covariates, label)
        for covariates in (
            _PRE_ORDER_COVARIATES,
            _PRE_ORDER_COVARIATES + _BASKET_COVARIATES,
        )
        for fit, label in ((fit_logistic, discounted), (fit_linear, spend))
    ]
    propensity, outcome, basket_propensity, basket_outcome = run_concurrently(
        features.sparkSession, fit_tasks
    )
    residual_columns = {
        "x": discounted.cast("double") - propensity.probability(),
        "y": spend - outcome.score(),
        "basket_x": discounted.cast("double") - basket_propensity.probability(),
        "basket_y": spend - basket_outcome.score(),
    }
    residuals = features.withColumns(residual_columns)
    group_stats = materialize(
        residuals.groupBy(*group_keys).agg(
            *(avg(name).alias(f"mean_{name}") for name in residual_columns),
            (F.min(discounted) < F.max(discounted)).alias("has_both"),
        )
    )
    centred = join_null_safe(
        residuals, broadcast_if_small(group_stats), group_keys, "inner"
    ).withColumns(
        {
            name: when(col("has_both"), col(name) - col(f"mean_{name}"))
            for name in residual_columns
        }
    )

    # Listed in the order of the cube's grouping ids.
    levels = lit(["segment_restaurant", "segment", "restaurant", "chain"])
    raw_difference = avg(when(discounted, spend)) - avg(when(~discounted, spend))
    estimates = centred.cube(*group_keys).agg(
        levels[grouping_id().cast("int")].alias("level"),
        count("*").alias("order_count"),
        count_if(discounted).alias("discounted_orders"),
        avg(when(discounted, col("discount"))).alias("avg_discount"),
        raw_difference.alias("raw_difference"),
        *_slope_with_robust_error(col("x"), col("y"), "extra_spend"),
        *_slope_with_robust_error(
            col("basket_x"), col("basket_y"), "extra_spend_same_basket"
        ),
    )
    return estimates.select(
        "level", *(name for name in estimates.columns if name != "level")
    )


def _slope_with_robust_error(x: Column, y: Column, name: str) -> tuple[Column, Column]:
    """Return the OLS slope through the origin and its heteroskedasticity-robust standard error."""
    slope = try_divide(F.sum(x * y), F.sum(x**2))
    weighted_rss = (
        F.sum((x * y) ** 2) - 2 * slope * F.sum(x**3 * y) + slope**2 * F.sum(x**4)
    )
    std_error = try_divide(sqrt(greatest(weighted_rss, lit(0.0))), F.sum(x**2))
    return slope.alias(name), std_error.alias(f"{name}_error")


def _build_order_features(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per order, with customer features computed from earlier days only."""
    order_features = orders.select(
        "user_id",
        "order_date",
        "restaurant_id",
        (col("discount_amount") > 0).alias("discounted"),
        col("discount_amount").cast("double").alias("discount"),
        (col("item_revenue") + col("addon_revenue")).cast("double").alias("spend"),
        col("line_count").cast("double").alias("lines"),
        log("line_count").alias("log_lines"),
        (weekday("order_date") >= 5).cast("double").alias("is_weekend"),
    )
    order_features = materialize(order_features)
    # Join on customer and day to avoid skew from shared accounts and guest orders.
    joined = order_features.join(
        _build_customer_day_features(lines, order_features),
        ["user_id", "order_date"],
        "left",
    )
    return (
        joined.drop("user_id")
        .fillna({"segment": GUEST})
        .fillna(0.0, list(_PRE_ORDER_COVARIATES))
    )


def _build_customer_day_features(lines: DataFrame, orders: DataFrame) -> DataFrame:
    daily_totals = (
        orders.filter(col("user_id").isNotNull())
        .groupBy("user_id", "order_date")
        .agg(
            count("*").alias("orders"),
            count_if("discounted").alias("discounts"),
            F.sum("spend").alias("spend"),
        )
    )
    prior_days = (
        Window.partitionBy("user_id")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_prior(column: str) -> Column:
        return coalesce(F.sum(column).over(prior_days), lit(0))

    history_features = daily_totals.select(
        "user_id",
        "order_date",
        date_sub(month_start("order_date"), 1).alias("as_of_date"),
        F.min("order_date").over(prior_days).alias("first_day"),
        (sum_prior("orders") == 0).cast("double").alias("is_first_day"),
        log1p(sum_prior("orders")).alias("log_orders"),
        # Smooth with five undiscounted pseudo-orders so one early discount cannot dominate.
        (sum_prior("discounts") / (sum_prior("orders") + 5)).alias("discount_habit"),
        try_divide(sum_prior("spend"), sum_prior("orders")).alias("usual_spend"),
    )
    # Both sides are already partitioned by customer, so joining on that key alone avoids a shuffle.
    segment_map = map_from_entries(collect_list(struct("as_of_date", "segment")))
    segment_history = (
        month_end_segments(lines).groupBy("user_id").agg(segment_map.alias("segments"))
    )
    segment = try_element_at("segments", col("as_of_date"))
    fallback_segment = when(col("first_day") <= col("as_of_date"), LAPSED).otherwise(
        NOT_YET
    )
    return (
        join_large(history_features, segment_history, ["user_id"], "left")
        .withColumn("segment", coalesce(segment, fallback_segment))
        .drop("as_of_date", "first_day", "segments")
    )
