"""Test edge cases in analytics reports against hand-calculated results."""

from datetime import date

import pytest

from patronage.analytics import (
    baskets,
    discounts,
    queries,
    retention,
    sales,
    segments,
    value,
)
from patronage.gold import clv
from patronage.tables import CLV, SALES
from tests.builders import (
    line,
    make_silver_lines,
    option,
    make_silver_options,
    make_table_df,
    write_archive,
)
from tests.comparing import values


def make_clv_history(spark, *lines):
    return clv.daily_history(
        clv.priced_lines(make_silver_lines(spark, *lines), make_silver_options(spark))
    )


def test_dense_history_forward_fills_clv_and_stops_at_end_date(spark):
    history = make_clv_history(
        spark, line("2024-02-28"), line("2024-03-01", None), line("2024-03-09")
    )
    dense_df = clv.dense_history(history, date(2024, 3, 2))
    assert values(dense_df, "days_since_first_order", "daily_spend", "clv_to_date") == [
        (0, "10.00", "10.00"),
        (1, "0.00", "10.00"),
        (2, None, "10.00"),
        (3, "0.00", "10.00"),
    ]


def test_customers_with_equal_clv_are_split_across_deciles(spark):
    clv_df = make_table_df(spark, CLV, "clv_to_date", ("81",), (None,), *[("1",)] * 19)
    deciles = values(
        value.value_deciles(clv_df), "decile", "customer_count", "total_clv"
    )
    assert deciles == [
        (1, 2, "82.00"),
        *((decile, 2, "2.00") for decile in range(2, 11)),
    ]


def test_cohort_value_carries_forward_through_month_without_orders(spark):
    first_orders = [line("2023-12-31"), line("2023-12-01", user_id="bob")]
    history = make_clv_history(spark, *first_orders, line("2024-02-01", "5"))
    curves = value.cohort_curves(history, date(2024, 2, 1))
    expected = [(0, 2, "10.00"), (1, 0, "10.00"), (2, 1, "12.50")]
    assert (
        values(curves, "month_offset", "active_customers", "value_per_customer")
        == expected
    )


def test_order_with_two_dates_counts_once_per_lookback_window(spark):
    lines = make_silver_lines(
        spark,
        line("2024-01-15", order_id=1),
        line("2024-02-15", order_id=1, lineitem_id=2),
    )
    history = values(
        segments.month_end_segments(lines), "as_of_date", "frequency", "monetary"
    )
    assert [row[1:] for row in history] == [
        (1, "10.00"),
        *[(1, "20.00")] * 5,
        (1, "10.00"),
    ]


def test_projection_follows_observed_transitions_and_preserves_customer_count(spark):
    as_of_date = date(2024, 6, 30)
    transitions_df = spark.createDataFrame(
        [
            (as_of_date, "VIP", "VIP", 3),
            (as_of_date, "VIP", "Lapsed", 1),
            (as_of_date, "Not Yet", "VIP", 13),
        ],
        "as_of_date date, from_state string, to_state string, customer_count bigint",
    )
    projection_df = segments.project_segments(
        transitions_df, as_of_date, months=2
    ).filter("months_ahead = 2")
    expected = dict.fromkeys(segments.STATES, 0) | {"VIP": 9, "Lapsed": 8}
    assert dict(values(projection_df, "state", "expected_customers")) == pytest.approx(
        expected
    )


def test_loyalty_enrolment_date_is_excluded_from_both_periods(spark):
    prices_by_day = {1: "1", 2: "2", 4: "4", 6: "8", 7: "16"}
    line_items = [
        line(f"2024-06-0{day}", price, is_loyalty=day == 4)
        for day, price in prices_by_day.items()
    ]
    effect = retention.loyalty_enrolment_effect(
        make_silver_lines(spark, *line_items), date(2024, 6, 6), days=2
    )
    assert values(effect) == [("2024-06-01", 1, 1, 1, "2.00", "8.00")]


def test_order_is_attributed_by_lowest_lineitem_id_and_counts_once_per_offer(spark):
    lines = make_silver_lines(
        spark,
        line(order_id=1, lineitem_id=10, user_id="bob"),
        line(order_id=1, lineitem_id=9),
    )
    options = make_silver_options(
        spark,
        *(
            option(1, "-15", lineitem_id=line_id, option_name="Promo")
            for line_id in (9, 10, 11)
        ),
        option(1, "2", lineitem_id=9),
    )
    totals = discounts.order_totals(lines, options)
    assert values(totals, "user_id", "item_revenue", "net_revenue") == [
        ("ann", "20.00", "-8.00")
    ]
    offers = discounts.offer_performance(lines, options)
    assert values(offers) == [("Add-ons", "Promo", 2, "30.00", 1, 1, "-8.00")]


def test_previous_rank_is_null_after_month_without_sales(spark):
    lines = make_silver_lines(
        spark, line("2023-03-01", "8"), line("2024-01-01"), line("2024-03-01")
    )
    latest_ranks = sales.monthly_ranks(lines).filter("month_start = '2024-03-01'")
    assert values(latest_ranks, "previous_rank", "growth_pct") == [(None, "25.00")]


def test_holiday_baseline_uses_same_weekday_non_holidays_within_four_weeks(spark):
    sales_df = make_table_df(
        spark,
        SALES,
        "restaurant_id sales_date is_holiday total_revenue",
        ("7", "2024-07-04", "true", "60"),
        ("7", "2024-06-06", "false", "10"),
        ("7", "2024-07-11", "false", "30"),
        ("7", "2024-05-30", "false", "999"),
        ("7", "2024-07-05", "false", "999"),
        ("7", "2024-07-18", None, "999"),
    )
    assert values(sales.holiday_lift(sales_df)) == [
        ("7", "2024-07-04", "60.00", 2, 20.0, 3.0)
    ]


def test_orphaned_options_are_excluded_from_line_revenue(spark, tmp_path):
    archive = write_archive(tmp_path, [line(order_id=1)], [option(1), option(2)])
    assert values(queries.line_option_revenue(spark, archive)) == [("1", "1", "1.00")]


def test_month_end_tiers_exclude_later_orders(spark):
    line_items = [
        line("2024-01-31", "5"),
        line("2024-01-02", "9", user_id="bob"),
        line("2024-03-01"),
    ]
    tiers = value.month_end_tiers(
        make_clv_history(spark, *line_items), date(2024, 2, 1), date(2024, 4, 29)
    )
    assert values(tiers, "as_of_date", "user_id", "clv_tier", "high_cutoff") == [
        ("2024-02-29", "ann", "Low", "9.00"),
        ("2024-02-29", "bob", "High", "9.00"),
        ("2024-03-31", "ann", "High", "15.00"),
        ("2024-03-31", "bob", "Low", "15.00"),
    ]


def test_survival_curve_right_censors_open_intervals(spark):
    visits = [("ann", 1), ("ann", 1), ("ann", 6), ("bob", 1), ("cy", 8), ("cy", 11)]
    lines = make_silver_lines(
        spark, *(line(date(2024, 6, day), user_id=user) for user, day in visits)
    )
    assert values(retention.return_survival_curve(lines, date(2024, 6, 10))) == [
        ("first", 2, 3, 0, 1, 1.0),
        ("first", 5, 2, 1, 0, 0.5),
        ("first", 9, 1, 0, 1, 0.5),
        ("repeat", 4, 1, 0, 1, 1.0),
    ]


def test_itemset_exactly_at_min_support_is_frequent(spark):
    extra_categories = {order: "Tea" if order < 7 else "Soups" for order in range(13)}
    line_items = [line(order_id=order) for order in range(100)]
    line_items += (
        line(order_id=order, lineitem_id=2, item_category=category)
        for order, category in extra_categories.items()
    )
    rules = baskets.mine_category_rules(
        make_silver_lines(spark, *line_items), min_orders=1, min_support=0.07
    )
    assert values(rules, "if_categories", "then_category", "confidence") == [
        (["Bowls"], "Tea", 0.07),
        (["Tea"], "Bowls", 1.0),
    ]
