"""Test edge cases in dashboard metrics against hand-calculated results."""

from decimal import Decimal

from patronage.dashboard import customers, locations, sales
from patronage.tables import CHURN, LOCATIONS, SALES
from tests.builders import make_table_df
from tests.comparing import values


def make_churn_df(spark, *days_inactive: int):
    rows = [
        (f"user{i}", str(days), str(days > 45)) for i, days in enumerate(days_inactive)
    ]
    return make_table_df(
        spark, CHURN, "user_id days_since_last_order is_at_risk", *rows
    )


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(spark):
    assert values(
        customers.inactivity_histogram(make_churn_df(spark, -2, 14, 45, 46, 48), 3)
    ) == [
        (1, "-2.000", "14.667", 2, 0),
        (2, "14.667", "31.333", 0, 0),
        (3, "31.333", "48.000", 3, 2),
    ]


def test_histogram_uses_first_bin_when_all_values_are_equal(spark):
    histogram = customers.inactivity_histogram(make_churn_df(spark, 9, 9), bins=2)
    assert values(histogram, "bin", "customer_count") == [(1, 2), (2, 0)]


def test_tied_at_risk_customers_share_rank_and_next_rank_is_skipped(spark):
    ranked_df = customers.at_risk_customers(make_churn_df(spark, 45, 46, 400, 400))
    expected = [(1, 400), (1, 400), (3, 46)]
    assert values(ranked_df, "inactivity_rank", "days_since_last_order") == expected


def test_category_filter_matches_exactly_and_selects_all_when_empty(spark):
    sales_df = make_table_df(
        spark,
        SALES,
        "sales_date year month is_weekend item_category total_revenue",
        ("2024-06-01", "2024", "6", "true", "Bowls", "10"),
        ("2024-06-01", "2024", "6", "true", "bowls", "20"),
        ("2024-06-02", "2024", "6", "true", None, "60"),
        ("2024-06-03", None, None, None, "Bowls", None),
    )
    assert values(sales.daily_revenue(sales_df, ["Bowls"])) == [
        ("2024-06-01", "30.00", "10.00"),
        ("2024-06-02", "60.00", None),
        ("2024-06-03", "0.00", "0.00"),
    ]
    assert values(sales.daily_revenue(sales_df), "chosen_revenue") == [
        "0.00",
        "30.00",
        "60.00",
    ]
    assert values(sales.monthly_revenue(sales_df, ["Bowls"])) == [(2024, 6, "10.00")]
    assert values(sales.weekend_comparison(sales_df)) == [("Weekend", 30.0, 2, 45.0)]
    assert values(sales.weekend_comparison(sales_df, ["bowls"])) == [
        ("Weekend", 20.0, 1, 20.0)
    ]


def test_top_locations_respects_limit_on_ties_and_median_is_exact(spark):
    locations_df = make_table_df(
        spark,
        LOCATIONS,
        "restaurant_id total_revenue avg_order_value revenue_rank",
        ("9", "50", "99999999.99", "1"),
        ("7", "20", "0.02", "2"),
        ("007", "20", None, "2"),
    )
    top_df = locations.top_locations(locations_df, 2)
    assert values(top_df, "position", "restaurant_id") == [(1, "9"), (2, "007")]
    assert locations.location_kpis(locations_df).first() == (
        3,
        50,
        Decimal("50000000.005"),
    )
