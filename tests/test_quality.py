"""Test the data quality checks on tables with known defects. All defects are synthetic."""

from patronage.quality import constraints, labels, pulls, revenue
from patronage.silver.cleaning import LINES
from patronage.tables import BRONZE_LINES, CLV, LOCATIONS, RFM, SALES
from tests.builders import (
    PULL_TIMESTAMP,
    make_bronze_df,
    line,
    make_silver_lines,
    option,
    make_silver_options,
    make_table_df,
)
from tests.comparing import values

LATER_PULL_TIMESTAMP = "20240801T030000"


def test_constraint_report_counts_all_violations_and_passes_empty_table(spark):
    rfm_df = make_table_df(
        spark, RFM, "user_id", ("ann",), ("ann",), (None,), (None,), ("é" * 33,)
    )
    report_df = constraints.constraint_report({RFM: rfm_df, SALES: SALES.empty(spark)})
    assert values(report_df) == [
        (RFM.name, 5, 2, 2, 1, False),
        (SALES.name, 0, 0, 0, 0, True),
    ]


def test_reconciliation_adjusts_for_guests_and_options_and_reports_missing_revenue(
    spark,
):
    lines_df = make_silver_lines(
        spark, line(order_id=1), line(order_id=2, user_id=None)
    )
    gold_dfs = {
        CLV: make_table_df(spark, CLV, "daily_spend", ("11",)),
        LOCATIONS: make_table_df(spark, LOCATIONS, "total_revenue", ("15",)),
    }
    assert values(
        revenue.reconcile_revenue(
            lines_df, make_silver_options(spark, option(1), option(2)), gold_dfs
        )
    ) == [
        (CLV.name, "20.00", "10.00", "1.00", "11.00", "0.00"),
        (LOCATIONS.name, "20.00", "0.00", "0.00", "15.00", "-5.00"),
    ]


def test_every_raw_row_has_exactly_one_outcome(spark):
    rows = [
        *[line(order_id=1)] * 3,
        line(order_id=None, creation_time_utc=""),
        line("soon"),
    ]
    raw_df = make_bronze_df(spark, BRONZE_LINES, rows)
    counts_df = pulls.reconcile_row_counts(
        BRONZE_LINES, raw_df, LINES.clean(raw_df), LINES.rejected(raw_df)
    )
    expected = {"kept": 1, "superseded": 2, "missing_key": 1, "bad_time": 1}
    assert dict(values(counts_df, "outcome", "row_count")) == expected


def test_late_arrivals_include_new_lines_at_watermark_and_exclude_duplicates(spark):
    first_line = line("2024-06-10")
    second_pull = [
        first_line,
        line("2024-06-10"),
        line("2024-06-03"),
        line("2024-06-11"),
    ]
    raw_df = make_bronze_df(
        spark,
        BRONZE_LINES,
        [
            first_line,
            *(row | {"pulled_at": LATER_PULL_TIMESTAMP} for row in second_pull),
        ],
    )
    assert values(pulls.summarize_late_arrivals(raw_df)) == [
        (PULL_TIMESTAMP, None, 1, 0, None),
        (LATER_PULL_TIMESTAMP, "2024-06-10 12:00:00", 3, 2, 7),
    ]


def test_case_and_padding_variants_map_to_canonical_label(spark):
    lines_df = make_silver_lines(
        spark,
        line(user_id=" ANN "),
        line(restaurant_id="7"),
        line(restaurant_id="070", item_category="Bowl"),
    )
    assert values(labels.label_variants(lines_df)) == [
        ("restaurant_id", "7", "007", 1, "10.00", "20.00"),
        ("user_id", " ANN ", "ann", 1, "10.00", "30.00"),
    ]
