"""Test the cleaning rules and Silver jobs. All corrupted values are synthetic."""

import pytest
from pyspark.sql.functions import expr, lit

from patronage.silver.cleaning import (
    LINES,
    OPTIONS,
    clean_calendar,
    filter_to_batch_lines,
)
from patronage.silver.jobs import merge_batch, rebuild_silver
from patronage.sources.lake import Lake
from patronage.tables import (
    BRONZE_CALENDAR,
    BRONZE_LINES,
    BRONZE_OPTIONS,
    SILVER_LINES,
    SILVER_OPTIONS,
)
from tests.builders import (
    calendar_day,
    make_bronze_df,
    line,
    make_silver_lines,
    option,
    make_silver_options,
)
from tests.comparing import assert_same_table, values

EARLIER = "20240101T030000"
LATER = "20240801T030000"


def test_deduplication_keeps_latest_pull_and_breaks_ties_on_typed_values(spark):
    lines_df = make_silver_lines(
        spark,
        line(order_id=1, price="99", pulled_at=EARLIER),
        line(order_id=1, price="N/A"),
        line(order_id=2, price="9.00"),
        line(order_id=2, price="10.00"),
        line(order_id=2, price=None),
    )
    assert values(lines_df, "order_id", "item_price") == [(1, None), (2, "10.00")]


def test_later_version_with_invalid_timestamp_does_not_remove_line(spark):
    invalid_line = line(
        order_id=1, price="5", creation_time_utc="yesterday", pulled_at=LATER
    )
    assert values(
        make_silver_lines(spark, line(order_id=1), invalid_line), "item_price"
    ) == ["10.00"]


def test_guests_and_refunds_are_kept_and_overflowing_quantities_become_null(spark):
    lines_df = make_silver_lines(
        spark,
        line(user_id=None, restaurant_id="", item_quantity=-2),
        line(user_id=" Ann", item_quantity=4006381333931),
    )
    assert values(
        lines_df, "user_id", "restaurant_id", "item_quantity", "line_revenue"
    ) == [
        (" Ann", "007", None, None),
        (None, None, -2, "-20.00"),
    ]


def test_options_keep_discounts_and_ignore_later_zero_quantity_version(spark):
    options_df = make_silver_options(
        spark,
        option(1, "-2.50", option_name=None),
        option(1, "-9.00", option_name=None, pulled_at=EARLIER),
        option(1, "0", option_name=None, option_quantity=0, pulled_at=LATER),
        option(1, option_name="egg"),
        option(1, option_name="Egg"),
    )
    expected = [("Egg", "1.00"), ("egg", "1.00"), (None, "-2.50")]
    assert values(options_df, "option_name", "option_price") == expected


def test_batch_filter_matches_numeric_ids_to_string_ids(spark):
    options_df = make_silver_options(spark, option(9), option(10), option(11))
    lines_df = SILVER_LINES.conform(
        make_silver_lines(spark, line(order_id=9), line(order_id=10))
    )
    assert values(filter_to_batch_lines(options_df, lines_df), "order_id") == [9, 10]


def test_calendar_keeps_only_latest_pull_and_deduplicates_dates(spark):
    old_rows = [
        calendar_day(day, pulled_at=EARLIER) for day in ("2024-01-01", "2024-01-02")
    ]
    new_rows = [calendar_day("2024-01-01", is_holiday=True)] * 2
    calendar_df = clean_calendar(
        make_bronze_df(spark, BRONZE_CALENDAR, old_rows + new_rows)
    )
    assert values(calendar_df, "date_key", "is_holiday") == [("2024-01-01", True)]


def test_rebuild_stores_string_ids_and_quarantines_invalid_rows_with_reason(
    spark, lake
):
    lines = [
        line(order_id=1),
        line(order_id=None),
        line(order_id=2, creation_time_utc="noon"),
    ]
    options = [option(1), option(None), option(1, option_quantity=None)]
    lake.append(BRONZE_LINES, make_bronze_df(spark, BRONZE_LINES, lines), "pull")
    lake.append(BRONZE_OPTIONS, make_bronze_df(spark, BRONZE_OPTIONS, options), "pull")
    for _ in range(2):
        rebuild_silver(lake)
    assert values(lake.read(SILVER_LINES), "order_id", "restaurant_id") == [
        ("1", "007")
    ]
    assert all(
        "/restaurant_id=007/" in file for file in lake.read(SILVER_LINES).inputFiles()
    )
    assert values(lake.read(SILVER_OPTIONS), "order_id") == ["1"]
    assert values(
        lake.read(BRONZE_LINES.quarantine()), "reason", "creation_time_utc"
    ) == [
        ("bad_time", "noon"),
        ("missing_key", "2024-06-01 12:00:00"),
    ]
    reasons = values(lake.read(BRONZE_OPTIONS.quarantine()), "reason")
    assert reasons == ["bad_quantity", "missing_key"]


def test_merge_removes_line_from_old_partition_when_restaurant_changes(spark, lake):
    first_batch = [line(order_id=1, restaurant_id="001"), line(order_id=2)]
    second_batch = [
        line(order_id=1, restaurant_id="002"),
        line(order_id=2),
        line(order_id=3),
    ]
    merge_batch(lake, LINES, make_bronze_df(spark, BRONZE_LINES, first_batch), "first")
    changes_df = merge_batch(
        lake, LINES, make_bronze_df(spark, BRONZE_LINES, second_batch), "second"
    )
    expected = [("1", "updated"), ("2", "unchanged"), ("3", "inserted")]
    assert values(changes_df, "order_id", "change") == expected
    assert values(lake.read(SILVER_LINES), "restaurant_id") == ["002", "007", "007"]


def test_merge_rewrites_only_changed_partitions(spark, lake):
    def merge_and_list_files(batch_id: str, *lines) -> set[str]:
        merge_batch(lake, LINES, make_bronze_df(spark, BRONZE_LINES, lines), batch_id)
        return set(lake.read(SILVER_LINES).inputFiles())

    q1_line = line("2024-01-05")
    q2_line = line("2024-06-05")
    initial_files = merge_and_list_files("first", q1_line, q2_line)
    assert (
        merge_and_list_files(
            "again", q1_line | {"pulled_at": LATER}, q2_line | {"pulled_at": LATER}
        )
        == initial_files
    )
    (unchanged_file,) = (
        merge_and_list_files("corrected", q1_line, q2_line | {"item_price": "1"})
        & initial_files
    )
    assert "/restaurant_id=007/quarter=2024Q1/" in unchanged_file


def test_restaurant_ids_too_long_for_partition_directory_are_not_truncated(spark, lake):
    first_batch = [
        line(order_id=1, restaurant_id="1" * 300),
        line(order_id=2, restaurant_id="2" * 300),
    ]
    for batch_id, lines in (
        ("first", first_batch),
        ("second", [first_batch[0] | {"restaurant_id": "3" * 300}]),
    ):
        merge_batch(lake, LINES, make_bronze_df(spark, BRONZE_LINES, lines), batch_id)
    assert values(lake.read(SILVER_LINES), "restaurant_id") == ["2" * 300, "3" * 300]


def test_native_timestamps_keep_utc_date_regardless_of_time_zone(spark):
    for timestamp_sql in (
        "TIMESTAMP '2024-06-05 03:00:00Z'",
        "TIMESTAMP_NTZ '2024-06-05 23:00:00'",
    ):
        raw_df = make_bronze_df(spark, BRONZE_LINES, [line()]).withColumn(
            "creation_time_utc", expr(timestamp_sql)
        )
        assert values(LINES.clean(raw_df), "order_date") == ["2024-06-05"]


@pytest.mark.parametrize("in_order", [True, False])
def test_merge_evolves_schema_when_column_is_added_omitted_or_changes_type(
    spark, lake, in_order
):
    for order_id, extra_cols in enumerate(
        [{}, {"table": lit(7)}, {}, {"table": lit("bar")}]
    ):
        raw_df = make_bronze_df(
            spark, BRONZE_LINES, [line(order_id=order_id, restaurant_id=str(order_id))]
        )
        merge_batch(
            lake, LINES, raw_df.withColumns(extra_cols), f"batch{order_id}", in_order
        )
    stored_rows = values(lake.read(SILVER_LINES), "order_id", "table")
    assert stored_rows == [("0", None), ("1", "7"), ("2", None), ("3", "bar")]


def test_out_of_order_batch_does_not_overwrite_newer_version(spark, lake):
    for batch_id, row in [
        ("new", option(1, "2")),
        ("old", option(1, "9", pulled_at=EARLIER)),
    ]:
        merge_batch(
            lake,
            OPTIONS,
            make_bronze_df(spark, BRONZE_OPTIONS, [row]),
            batch_id,
            in_order=False,
        )
    assert values(lake.read(SILVER_OPTIONS), "option_price") == ["2.00"]


@pytest.mark.parametrize("was_applied", [False, True])
def test_interrupted_merge_reports_same_changes_on_retry(
    spark, lake, monkeypatch, was_applied
):
    original_replace_keys = Lake.replace_keys

    def failing_replace_keys(*args):
        if was_applied:
            original_replace_keys(*args)
        raise OSError("power cut")

    raw_df = make_bronze_df(
        spark, BRONZE_LINES, [line(order_id=1), line(order_id=None)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Lake, "replace_keys", failing_replace_keys)
        merge_batch(lake, LINES, raw_df, "batch")
    assert values(merge_batch(lake, LINES, raw_df, "batch"), "change") == ["inserted"]
    assert_same_table(
        lake.read(SILVER_LINES), SILVER_LINES.conform(LINES.clean(raw_df))
    )
    assert lake.read(BRONZE_LINES.quarantine()).count() == 1
