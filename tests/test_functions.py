"""Tests for parsing, money and date expressions. Malformed values are synthetic test data."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from patronage.functions.dates import explode_date_range, is_in_dates, utc_date
from patronage.functions.money import mean, rounded_mean, rounded_ratio, total
from patronage.functions.parsing import parse_price, parse_time
from tests.comparing import values

VALID_TIMESTAMPS = {
    "2023-03-08T11:03:32.223Z": "2023-03-08 11:03:32.223000",
    "2023-03-08 11:03:32": "2023-03-08 11:03:32",
    "  2023-03-08T11:03:32.000001 ": "2023-03-08 11:03:32.000001",
    "2024-02-29 23:59:59Z ": "2024-02-29 23:59:59",
    "2024-07-01 12:00:00": "2024-07-01 12:00:00",
    # This time falls in the daylight saving time (DST) gap in Los Angeles.
    "2024-03-10 02:30:00": "2024-03-10 02:30:00",
    "0001-01-01 00:00:00": "0001-01-01 00:00:00",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-03-08",
    "2023-02-29 10:00:00",
    "2023-03-08 24:00:00",
    "2023-03-08 11:03:60",
    "0000-01-01 00:00:00",
    "2023-3-8 11:03:32",
    "03/08/2023 11:03:32",
    "2023-03-08 11:03:32.",
    "2023-03-08 11:03:32.1234567",
    "2023-03-08T11:03:32+02:00",
    "2023-03-08 11:03:32\n",
]
VALID_PRICES = {
    "12.345": "12.35",
    "-12.345": "-12.35",
    " +3 ": "3.00",
    "-0.004": "0.00",
    "0.0049999999999999999999999999999999999999999": "0.00",
    "0" * 45 + "7": "7.00",
    "99999999.994": "99999999.99",
}
INVALID_PRICES = [
    None,
    "",
    "N/A",
    "$4.50",
    "12,50",
    "1e2",
    ".5",
    "5.",
    "٣",
    "99999999.995",
]


def parse_texts(spark, texts, parse_fn) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(values(df.withColumn("value", parse_fn(col("text")))))


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "America/Los_Angeles"])
def test_timestamps_are_parsed_strictly_as_utc(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    assert parse_texts(spark, expected, parse_time) == expected


def test_prices_are_parsed_strictly_and_rounded_half_away_from_zero(spark):
    expected = VALID_PRICES | dict.fromkeys(INVALID_PRICES)
    assert parse_texts(spark, expected, parse_price) == expected


def test_utc_date_rolls_over_at_midnight_utc(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2024, 7, 1, tzinfo=UTC),
    ]
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "time timestamp"
    )
    dates_df = df.select(utc_date(col("time")).alias("day"))
    assert values(dates_df, "day") == ["1969-12-31", "2024-07-01"]


def test_explode_date_range_handles_dst_and_skips_reversed_ranges(spark):
    date_ranges = [
        (date(2024, 3, 9), date(2024, 3, 11)),
        (date(2024, 5, 2), date(2024, 5, 1)),
    ]
    df = spark.createDataFrame(date_ranges, "first date, last date")
    dates_df = df.select(explode_date_range(col("first"), col("last")).alias("day"))
    assert values(dates_df, "day") == ["2024-03-09", "2024-03-10", "2024-03-11"]
    assert (
        dates_df.filter(is_in_dates("day", [date.min, date(2024, 3, 10)])).count() == 1
    )
    assert dates_df.filter(is_in_dates("day", [])).count() == 0


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**22), 10**22), st.integers(-2, 10**11)), min_size=25
    )
)
def test_rounded_ratio_matches_exact_decimal_arithmetic(spark, pairs):
    half_cent_cases = [(1, 2), (-1, 2), (4_999_999_999, 10**10), (5 * 10**9, 10**10)]
    cases = [(Decimal(cents) / 100, count) for cents, count in pairs + half_cent_cases]
    df = spark.createDataFrame(cases, "amount decimal(38,2), count bigint").coalesce(1)
    ratios_df = df.withColumn("ratio", rounded_ratio(col("amount"), col("count")))
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        for amount, count, ratio in ratios_df.collect():
            assert ratio == (
                (amount / count).quantize(Decimal("0.01")) if count > 0 else None
            )


def test_all_null_group_has_zero_total_and_null_mean(spark):
    amounts = [
        ("none", None),
        ("some", None),
        ("some", Decimal("0.01")),
        ("some", Decimal("0.02")),
    ]
    grouped = spark.createDataFrame(
        amounts, "name string, amount decimal(12,2)"
    ).groupBy("name")
    summary_df = grouped.agg(total("amount"), mean("amount"), rounded_mean("amount"))
    assert values(summary_df) == [
        ("none", "0.00", None, None),
        ("some", "0.03", 0.015, "0.02"),
    ]
