"""Edge case tests for the seven Gold tables, with manually calculated expected results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from patronage.dataset import Dataset
from patronage.gold import clv
from patronage.gold.churn import churn_indicators
from patronage.gold.comparisons import discount_effectiveness, loyalty_comparison
from patronage.gold.jobs import UNATTRIBUTED_LINES, build_gold
from patronage.gold.rfm import RfmRules, rfm_segments, with_segment
from patronage.gold.sales import location_performance, sales_trends
from patronage.silver.cleaning import clean_calendar
from patronage.tables import BRONZE_CALENDAR, BRONZE_LINES, CLV, LOYALTY, SALES
from tests.builders import (
    calendar_day,
    make_bronze_df,
    line,
    make_silver_lines,
    option,
    make_silver_options,
)
from tests.comparing import assert_same_table, values

AS_OF = date(2024, 6, 30)


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days)


def test_clv_accumulates_with_one_row_per_order_date(spark):
    first_line = line("2024-01-01", "50")
    lines_df = make_silver_lines(
        spark,
        first_line,
        first_line,
        line("2024-01-02", "30"),
        line("2024-01-05", "20"),
    )
    history_df = clv.clv_daily(lines_df, make_silver_options(spark))
    columns = (
        "days_since_first_order",
        "clv_to_date",
        "order_count_to_date",
        "avg_order_value",
    )
    assert values(history_df, *columns) == [
        (0, "50.00", 1, "50.00"),
        (1, "80.00", 2, "40.00"),
        (4, "100.00", 3, "33.33"),
    ]


def test_options_count_once_per_line_and_can_reduce_clv(spark):
    lines_df = make_silver_lines(
        spark,
        line("2024-01-01", None, order_id=1),
        line("2024-01-02", "10", order_id=2),
        line("2024-01-03", "10", order_id=3),
    )
    options_df = make_silver_options(
        spark,
        option(1),
        option(2, "1.50", option_quantity=2),
        option(2, "0.25", option_name="Lime"),
        option(3, "-12"),
        option(3, "100", lineitem_id=2),
    )
    history_df = clv.clv_daily(lines_df, options_df)
    assert values(history_df, "snapshot_date", "daily_spend", "cumulative_spend") == [
        ("2024-01-01", None, None),
        ("2024-01-02", "13.25", "13.25"),
        ("2024-01-03", "-2.00", "11.25"),
    ]


@pytest.mark.parametrize("relative_error", [0, 0.01])
def test_tier_cutoffs_from_current_clv_apply_to_all_snapshots(spark, relative_error):
    spend_by_user = {"a": "960", "b": "500", "c": "100", "d": "50"}
    current_lines = [
        line(AS_OF, price, user_id=user_id) for user_id, price in spend_by_user.items()
    ]
    lines_df = make_silver_lines(
        spark, line(days_ago(1), "40", user_id="a"), *current_lines
    )
    history_df = clv.clv_daily(
        lines_df, make_silver_options(spark), relative_error=relative_error
    )
    assert values(history_df, "user_id", "clv_to_date", "clv_tier") == [
        ("a", "40.00", "Low"),
        ("a", "1000.00", "High"),
        ("b", "500.00", "Medium"),
        ("c", "100.00", "Medium"),
        ("d", "50.00", "Low"),
    ]


def test_clv_tier_is_high_for_tied_cutoffs_and_medium_on_overflow(spark):
    overflow_line = line(price="99999999", item_quantity=500, user_id="scanner")
    history_df = clv.clv_daily(
        make_silver_lines(spark, line(), overflow_line), make_silver_options(spark)
    )
    assert values(history_df, "clv_to_date", "clv_tier") == [
        ("10.00", "High"),
        (None, "Medium"),
    ]


def test_current_clv_matches_latest_snapshots(spark, awkward):
    dataset = Dataset.open(spark, awkward)
    assert_same_table(
        dataset.current_values, clv.latest_snapshots(dataset.value_history)
    )


def test_rfm_scores_and_segments_at_threshold_boundaries(spark):
    cases = {
        (7, 10, "500.00"): (5, 5, 5, "VIP"),
        (8, 10, "500.00"): (3, 5, 5, "Regular"),
        (7, 9, "500.00"): (5, 3, 5, "Regular"),
        (-1, 10, "499.99"): (5, 5, 3, "Regular"),
        (7, 2, "500.00"): (5, 1, 5, "New Customer"),
        (30, 2, "100.00"): (3, 1, 3, "Regular"),
        (31, 3, "99.99"): (1, 3, 1, "Regular"),
        (31, 2, None): (1, 1, 1, "Churn Risk"),
    }
    metrics_df = spark.createDataFrame(
        [(days, orders, spend and Decimal(spend)) for days, orders, spend in cases],
        "recency_days int, frequency int, monetary decimal(12,2)",
    )
    assert {row[:3]: row[3:] for row in values(with_segment(metrics_df))} == cases


def test_rfm_lookback_uses_calendar_months_and_includes_future_lines_by_default(spark):
    lines_df = make_silver_lines(
        spark, line("2023-12-29"), line("2023-12-30"), line("2024-07-02")
    )

    def get_recency_and_frequency(**kwargs) -> list:
        return values(
            rfm_segments(lines_df, AS_OF, **kwargs), "recency_days", "frequency"
        )

    assert get_recency_and_frequency() == [(-2, 2)]
    assert get_recency_and_frequency(ignore_later=True) == [(183, 1)]
    assert get_recency_and_frequency(rules=RfmRules(lookback_months=7)) == [(-2, 3)]


def test_churn_risk_starts_after_45_days_and_gap_is_null_for_single_order_date(spark):
    lines_df = make_silver_lines(
        spark,
        *(line(days_ago(days)) for days in (45, 45, 50, 52, 55)),
        *(line(days_ago(46), user_id="bob") for _ in range(2)),
    )
    churn_df = churn_indicators(lines_df, AS_OF)
    expected = [("ann", "3.33", False), ("bob", None, True)]
    assert (
        values(churn_df, "user_id", "avg_inter_order_gap_days", "is_at_risk")
        == expected
    )


def test_spend_change_compares_two_periods_and_requires_positive_prior_spend(spark):
    spend_by_days_ago = {-1: "1", 30: "2", 31: "4", 60: "8", 61: "16"}
    lines_df = make_silver_lines(
        spark,
        *(line(days_ago(days), price) for days, price in spend_by_days_ago.items()),
        line(days_ago(1), user_id="new"),
        line(days_ago(40), user_id="refunded", item_quantity=-1),
    )
    assert values(churn_indicators(lines_df, AS_OF), "spend_change_pct") == [
        "-75.00",
        None,
        None,
    ]
    point_in_time_df = churn_indicators(lines_df, AS_OF, ignore_later=True)
    assert values(point_in_time_df, "spend_change_pct")[0] == "-83.33"


def test_sales_count_distinct_orders_and_keep_dates_missing_from_calendar(spark):
    lines_df = make_silver_lines(
        spark,
        line("2024-06-01", order_id=1),
        line("2024-06-01", order_id=1, lineitem_id=2),
        line("2024-06-02", None, restaurant_id=None),
    )
    calendar_df = clean_calendar(
        make_bronze_df(spark, BRONZE_CALENDAR, [calendar_day("2024-06-01")] * 3)
    )
    assert values(sales_trends(lines_df, calendar_df)) == [
        ("2024-06-01", "007", "Bowls", "20.00", 1, 2024, 6, 22, True, False),
        ("2024-06-02", None, "Bowls", None, 1, None, None, None, None, None),
    ]


def test_customer_in_both_loyalty_groups_contributes_full_clv_to_each(spark):
    lines_df = make_silver_lines(
        spark,
        line(price="1"),
        *(line(price="10", is_loyalty=True) for _ in range(3)),
        line(price="100", is_loyalty=None),
        line(price="2", user_id="bob"),
        line(price="1000", user_id=None),
    )
    current_clv_df = clv.current_values(
        clv.priced_lines(lines_df, make_silver_options(spark))
    )
    assert values(loyalty_comparison(lines_df, current_clv_df)) == [
        (False, "1.50", 0, "66.50", 2),
        (True, "30.00", 2, "131.00", 1),
    ]


def test_restaurants_are_dense_ranked_by_revenue(spark):
    lines_df = make_silver_lines(
        spark,
        *(
            line(day, restaurant_id="7")
            for day in (days_ago(1), days_ago(1), days_ago(2))
        ),
        line(price="30", restaurant_id="007"),
        line(price="5", restaurant_id="008", item_quantity=-1),
        line(price=None, restaurant_id="009"),
        line(restaurant_id=None),
    )
    assert values(location_performance(lines_df)) == [
        ("007", "30.00", "30.00", "1.00", 1),
        ("008", "-5.00", "-5.00", "1.00", 2),
        ("009", None, None, "1.00", 3),
        ("7", "30.00", "10.00", "1.50", 1),
    ]


def test_negative_option_flags_order_as_discounted_without_changing_revenue(spark):
    lines_df = make_silver_lines(
        spark, *(line(order_id=order_id) for order_id in (1, 2, 3, 4))
    )
    options_df = make_silver_options(
        spark,
        option(1, "-1", lineitem_id=9),
        option(2, "0"),
        option(3, "-1", option_quantity=0),
        option(5, "-1"),
    )
    expected = [(False, 3, "10.00", "30.00"), (True, 1, "10.00", "10.00")]
    assert values(discount_effectiveness(lines_df, options_df)) == expected


def test_build_gold_partitions_and_timestamps_tables_and_records_unattributed_lines(
    spark, lake
):
    rows = [line(), line(user_id=None, order_id=1), line(is_loyalty=None, order_id=2)]
    lake.append(BRONZE_LINES, make_bronze_df(spark, BRONZE_LINES, rows), "pull")
    started_at = datetime.now(UTC).replace(tzinfo=None)
    build_gold(lake, AS_OF, [SALES, LOYALTY, CLV])
    [inserted_at] = values(lake.read(CLV), "insert_date")
    assert (
        started_at
        <= datetime.fromisoformat(inserted_at)
        <= datetime.now(UTC).replace(tzinfo=None)
    )
    assert all(
        "/snapshot_date=2024-06-01/" in file for file in lake.read(CLV).inputFiles()
    )
    assert values(lake.read(SALES), "year", "total_revenue") == [(None, "30.00")]
    assert values(lake.read(LOYALTY), "avg_spend", "avg_clv") == [("10.00", "20.00")]
    assert values(lake.read(UNATTRIBUTED_LINES), "order_id", "missing") == [
        ("1", "user_id"),
        ("2", "is_loyalty"),
    ]
