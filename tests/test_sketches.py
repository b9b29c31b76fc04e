"""Test sketch-based estimates against exact values."""

import math
from bisect import bisect_left, bisect_right
from fractions import Fraction

import pytest

from patronage.analytics import queries
from patronage.analytics.sketches import (
    active_customers,
    customer_sketches,
    ticket_percentiles,
)
from tests.builders import line, make_silver_lines
from tests.comparing import fetch_rows, values


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, data_dir, awkward) -> str:
    return awkward if request.param == "awkward" else str(data_dir / request.param)


def is_approx_percentile(estimate, percentile: int, sorted_values: list) -> bool:
    """Return whether the estimate is in `sorted_values` and within a 1% rank error tolerance."""
    first_rank = bisect_left(sorted_values, estimate) + 1
    last_rank = bisect_right(sorted_values, estimate)
    lower_bound = math.floor(Fraction(percentile - 1, 100) * len(sorted_values))
    upper_bound = math.ceil(Fraction(percentile + 1, 100) * len(sorted_values))
    return max(first_rank, lower_bound) <= min(last_rank, upper_bound)


def test_clv_cutoffs_are_observed_values_within_rank_tolerance(spark, folder):
    query = (
        "SELECT clv_to_date FROM latest_customer_values WHERE clv_to_date IS NOT NULL"
    )
    sorted_values = sorted(value for (value,) in fetch_rows(query, folder))
    low, high = sorted(queries.clv_cutoffs_approx(spark, folder).collect())
    assert (low.percentile, high.percentile) == (20, 80) and low.cutoff <= high.cutoff
    for percentile, cutoff, customer_count in (low, high):
        assert customer_count == len(sorted_values) and is_approx_percentile(
            cutoff, percentile, sorted_values
        )


def test_clv_cutoffs_are_empty_without_customers(spark, empty):
    assert queries.clv_cutoffs_approx(spark, empty).count() == 0


def test_ticket_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    query = """
        SELECT restaurant_id, list(ticket ORDER BY ticket)
        FROM (
            SELECT restaurant_id, order_id, coalesce(sum(line_revenue), 0) AS ticket
            FROM silver_order_items WHERE restaurant_id IS NOT NULL GROUP BY ALL
        )
        GROUP BY ALL
    """
    tickets_by_restaurant = dict(fetch_rows(query, folder))
    estimates = queries.ticket_quantiles_approx(spark, folder).collect()
    assert sorted(row.restaurant_id for row in estimates) == sorted(
        tickets_by_restaurant
    )
    for row in estimates:
        sorted_tickets = tickets_by_restaurant[row.restaurant_id]
        assert row.order_count == len(sorted_tickets) and row.p20 <= row.p50 <= row.p80
        assert all(
            is_approx_percentile(row[f"p{pct}"], pct, sorted_tickets)
            for pct in (20, 50, 80)
        )


def test_customer_estimates_are_within_tolerance_at_every_grouping_level(spark, folder):
    query = """
        SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month_start,
            count(*), count(DISTINCT user_id)
        FROM silver_order_items
        WHERE user_id IS NOT NULL AND restaurant_id IS NOT NULL
        GROUP BY CUBE (restaurant_id, month_start)
    """
    exact_counts = {row[:2]: row[2:] for row in fetch_rows(query, folder)}
    estimates = queries.active_customers_approx(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for level, restaurant, month, line_count, estimate in estimates:
        expected_lines, expected_customers = exact_counts[restaurant, month]
        assert ("restaurant" in level, "month" in level) == (
            restaurant is not None,
            bool(month),
        )
        assert line_count == expected_lines and abs(
            estimate - expected_customers
        ) <= max(0.05 * expected_customers, 2)


def test_rollup_counts_customer_once_even_with_empty_id(spark):
    lines_df = make_silver_lines(
        spark,
        line("2024-05-01", user_id=""),
        line("2024-06-01", user_id="", restaurant_id="7"),
        line("2024-06-01", user_id=None),
    )
    grand_total_df = active_customers(customer_sketches(lines_df)).filter(
        "level = 'all'"
    )
    assert values(grand_total_df, "line_count", "customer_estimate") == [(2, 1)]


def test_ticket_percentiles_preserve_cents_beyond_double_precision(spark):
    lines_df = make_silver_lines(
        spark, line(price="99999999.99", item_quantity=123456789)
    )
    assert values(ticket_percentiles(lines_df)) == [
        ("007", 1, *["12345678898765432.11"] * 3)
    ]
