"""Test the generic operators against plain Python reference results."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from patronage.operators.keys import KeySet, fits_broadcast, join_null_safe
from patronage.operators.ranking import exact_quantiles, compute_rank_ranges
from patronage.operators.versions import (
    get_affected_values,
    compare_versions,
    deduplicate_by_key,
)
from patronage.silver.cleaning import filter_to_batch_lines
from patronage.tables import BRONZE_LINES, LINE_KEY
from tests.builders import make_bronze_df, line, option, make_silver_options
from tests.comparing import values
from tests.plans import plan_of

CENTS = st.one_of(st.none(), st.integers(-5, 5), st.integers(-(10**12) + 1, 10**12 - 1))


def amounts(spark, cents):
    rows = [(None if value is None else Decimal(value) / 100,) for value in cents]
    return spark.createDataFrame(rows, "amount decimal(12,2)")


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(CENTS, min_size=40), st.booleans())
def test_rank_ranges_match_sorted_list_positions(spark, cents, descending):
    sign = -1 if descending else 1
    sorted_cents = sorted(sign * value for value in cents if value is not None)
    expected = {
        (
            sign * value,
            bisect_left(sorted_cents, value) + 1,
            bisect_right(sorted_cents, value),
            len(sorted_cents),
        )
        for value in sorted_cents
    }
    rank_ranges = compute_rank_ranges(
        amounts(spark, cents), "amount", descending
    ).collect()
    assert sorted((amount * 100, *rest) for amount, *rest in rank_ranges) == sorted(
        expected
    )


@pytest.mark.parametrize("count", [1, 15, 1001])
def test_exact_quantiles_avoid_floating_point_error(spark, count):
    quantiles = exact_quantiles(
        amounts(spark, [None, *range(1, count + 1)]), "amount", [0.2, 0.8]
    )
    assert [q * 100 for q in quantiles] == [
        math.ceil(Fraction(n * count, 5)) for n in (1, 4)
    ]


def test_exact_quantiles_return_none_for_all_null_input(spark):
    assert exact_quantiles(amounts(spark, [None]), "amount", [0.2, 0.8]) == [None, None]


def test_deduplicate_keeps_highest_eligible_version_with_nulls_lowest(spark):
    versions = [
        ("a", 1, 9),
        ("a", 2, None),
        ("a", 2, 3),
        (None, None, None),
        ("b", 5, -1),
    ]
    df = spark.createDataFrame(versions * 2, "key string, pull int, price int")
    deduped_df = deduplicate_by_key(
        df, ["key"], ["pull", "price"], ~col("price").eqNullSafe(-1)
    )
    assert values(deduped_df) == [("a", 2, 3), (None, None, None)]


def test_compare_versions_uses_null_safe_equality(spark):
    schema = "key string, day int, stamp int"
    before_df = spark.createDataFrame(
        [(None, None, 1), ("moved", 1, 1), ("gone", 3, 1)], schema
    )
    after_df = spark.createDataFrame(
        [(None, None, 2), ("moved", 2, 2), ("new", 4, 2)], schema
    )
    changes_df = compare_versions(
        before_df, after_df, ["key"], ignore=["stamp"], with_deletes=True
    )
    assert dict(values(changes_df, "key", "change")) == {
        None: "unchanged",
        "moved": "updated",
        "gone": "deleted",
        "new": "inserted",
    }
    assert values(get_affected_values(changes_df, "day"), "day") == [1, 2, 3, 4]


def test_null_join_keys_do_not_match_empty_strings(spark):
    left_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, left int")
    right_df = spark.createDataFrame([(None, 3)], "key string, right int")
    assert values(join_null_safe(left_df, right_df, ["key"], "left")) == [
        ("", 2, None),
        (None, 1, 3),
    ]


@pytest.mark.parametrize(
    "limit, strategy", [("10m", "BroadcastHashJoin"), ("99", "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_threshold(spark, configure, limit, strategy):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    days = [date.min, date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3), None]
    df = spark.createDataFrame(list(enumerate(days)), "number int, day date")
    keys = KeySet(df.filter("number % 2 = 0").select("day"))
    assert strategy in plan_of(keys.matching(df))
    assert values(keys.matching(df), "number") == [0, 2, 4]
    assert values(keys.others(df), "number") == [1, 3]


@pytest.mark.parametrize("limit", ["10m", "99", "-1"])
def test_batch_filter_selects_same_lines_with_or_without_broadcast(
    spark, configure, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    options_df = make_silver_options(
        spark, *map(option, range(5)), option(1, lineitem_id=2)
    )
    batch_df = make_bronze_df(
        spark, BRONZE_LINES, [line(order_id=order_id) for order_id in (1, 3, 3, None)]
    )
    assert values(filter_to_batch_lines(options_df, batch_df), *LINE_KEY) == [
        (1, 1),
        (3, 1),
    ]


def test_empty_key_set_matches_no_rows(spark):
    df = spark.createDataFrame([("a",), (None,)], "key string")
    keys = KeySet(df.limit(0))
    assert (keys.matching(df).count(), keys.others(df).count()) == (0, 2)


@pytest.mark.parametrize("limit, fits", [("1MB", True), ("64k", False), ("-1", False)])
def test_fits_broadcast_parses_threshold_units(spark, configure, limit, fits):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    assert fits_broadcast(spark, rows=1000, text_bytes=24_000) is fits
