"""Tests for shuffle and write volume, especially when key sets are too large to broadcast.

All customers, orders and options are synthetic test data.
"""

import random
import re
from functools import partial
from hashlib import md5
from os.path import getsize
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from patronage.analytics import discounts
from patronage.dataset import Dataset
from patronage.defaults import AS_OF
from patronage.gold import clv
from patronage.gold.activity import customer_activity, aggregate_daily_spend
from patronage.gold.jobs import build_gold
from patronage.operators import repeats
from patronage.operators.keys import join_large
from patronage.operators.versions import (
    deduplicate_by_key,
    deduplicate_in_chunks,
)
from patronage.quality.constraints import ConstraintError, require_unique_keys
from patronage.silver.cleaning import LINES, OPTIONS, clean_stored_lines, cast_lines
from patronage.silver.jobs import merge_batches, rebuild_silver
from patronage.sources.bronze import create_sandbox
from patronage.sources.scratch import materialize
from patronage.tables import (
    BRONZE_LINES,
    BRONZE_TABLES,
    CHURN,
    CLV,
    DISCOUNTS,
    LINE_KEY,
    LOYALTY,
    RFM,
    SALES,
    Table,
)
from tests.builders import arrow, make_bronze_df, line, option, write_archive
from tests.comparing import assert_same_table, values
from tests.plans import plan_of, shuffle_sizes

LATER_PULL_TIMESTAMP = "20240801T030000"


@pytest.fixture
def without_broadcasts(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def merge(lake, batch_id, lines=(), options=()):
    rows_by_feed = {LINES: lines, OPTIONS: options}
    bronze_dfs = {
        feed: make_bronze_df(lake.spark, feed.bronze, rows)
        for feed, rows in rows_by_feed.items()
        if rows
    }
    return merge_batches(lake, bronze_dfs, batch_id, in_order=False)


@pytest.fixture(scope="module")
def baskets(spark):
    """Return Bronze line items for 5,000 orders with three lines each."""
    rows = [
        line(
            order_id=order_id,
            lineitem_id=lineitem_id,
            user_id=md5(str(order_id).encode()).hexdigest(),
        )
        for order_id in range(5000)
        for lineitem_id in (1, 2, 3)
    ]
    return materialize(make_bronze_df(spark, BRONZE_LINES, rows).coalesce(1))


def total_shuffle_bytes(df) -> int:
    return sum(map(sum, shuffle_sizes(df)))


def test_cleaning_shuffles_less_than_row_level_deduplication(baskets):
    baseline_df = deduplicate_by_key(cast_lines(baskets), LINE_KEY, LINES.precedence)
    assert total_shuffle_bytes(LINES.clean(baskets)) < 0.75 * total_shuffle_bytes(
        baseline_df
    )


def test_chunked_deduplication_matches_row_level_for_boundary_keys(spark):
    numbers = [None, -(2**63), -9, -8, -1, 0, 7, 8, 2**63 - 1]
    versions = [
        (key, n, pull)
        for key in (None, "a")
        for n in numbers
        for pull in (None, 1, 2, 3)
    ]
    df = spark.createDataFrame(versions, "key string, number bigint, pull int")
    args = df, ["key", "number"], ["pull"], ~df.pull.eqNullSafe(3)
    assert_same_table(deduplicate_in_chunks(*args), deduplicate_by_key(*args))


def test_stored_and_scratch_tables_are_smaller_than_default_parquet(
    lake, baskets, tmp_path
):
    def size_on_disk(df) -> int:
        return sum(getsize(urlparse(file).path) for file in df.inputFiles())

    table = Table("gold", "customers", {"user_id": "string"})
    users_df = baskets.select("user_id")
    lake.replace(table, users_df)
    users_df.write.parquet(baseline_path := str(tmp_path / "plain"))
    max_bytes = 0.75 * size_on_disk(lake.spark.read.parquet(baseline_path))
    assert (
        size_on_disk(lake.read(table)) < max_bytes
        and size_on_disk(materialize(users_df)) < max_bytes
    )


@pytest.fixture(scope="module")
def sold(spark, baskets):
    """Return the cleaned `baskets` line items and one cleaned option for every fifth order."""
    options_df = make_bronze_df(spark, OPTIONS.bronze, map(option, range(0, 5000, 5)))
    return materialize(LINES.clean(baskets)), materialize(OPTIONS.clean(options_df))


def assert_chunking_reduces_shuffle(monkeypatch, module, build_df) -> None:
    chunked_df = build_df()
    monkeypatch.setattr(
        module, "join_in_runs", partial(join_large, how="left"), raising=False
    )
    assert total_shuffle_bytes(chunked_df) < 0.8 * total_shuffle_bytes(build_df())
    assert_same_table(chunked_df, build_df())


def test_chunked_join_reduces_pricing_shuffle(configure, monkeypatch, sold):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_chunking_reduces_shuffle(
        monkeypatch, clv, lambda: clv.daily_spend(clv.priced_lines(*sold))
    )


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture every DataFrame written as Parquet, in write order."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def test_large_batch_merge_joins_existing_rows_once(lake, without_broadcasts, written):
    merge(lake, "a", options=[option(order_id) for order_id in (1, 2, 3)])
    written.clear()
    merge(
        lake,
        "b",
        options=[
            option(order_id, "5", pulled_at=LATER_PULL_TIMESTAMP)
            for order_id in (1, 3, 4)
        ],
    )
    assert "".join(map(plan_of, written)).count("SortMergeJoin") == 1
    prices = dict(values(lake.read(OPTIONS.silver), "order_id", "option_price"))
    assert prices == {"1": "5.00", "2": "1.00", "3": "5.00", "4": "5.00"}


def test_gold_build_cleans_bronze_options_once(spark, written, tmp_path):
    lake = create_sandbox(
        spark, write_archive(tmp_path, [line(order_id=1)], [option(1, "-2")])
    )
    build_gold(lake, AS_OF, [CLV, DISCOUNTS])
    input_files = [file for df in written for file in df.inputFiles()]
    assert sum(file.endswith("order_item_options.parquet") for file in input_files) == 1
    assert values(lake.read(CLV), "clv_to_date") == ["8.00"]


def test_order_totals_combine_lines_before_shuffle(configure, monkeypatch, sold):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_chunking_reduces_shuffle(
        monkeypatch, discounts, lambda: discounts.order_totals(*sold)
    )


@pytest.fixture
def one_order(tmp_path) -> str:
    """Create an archive with one order and empty source exports, and return its path."""
    archive_dir = write_archive(tmp_path, [line(order_id=1)], [option(1)])
    for table in BRONZE_TABLES:
        empty_export = arrow(table, []).drop_columns("pulled_at")
        pq.write_table(empty_export, f"{archive_dir}/source_{table.name}.parquet")
    return archive_dir


def count_silver_scans(written_dfs) -> int:
    return sum("/silver/order_items/" in "".join(df.inputFiles()) for df in written_dfs)


def test_aggregated_activity_handles_orders_spanning_days_flags_and_chunks(
    spark, tmp_path
):
    rng = random.Random(3)
    lines = [
        line(
            rng.choice(
                ["2023-12-29", "2023-12-30", "2024-05-20", "2024-06-29", "2024-07-02"]
            ),
            rng.choice([None, "4.10", "-2.00"]),
            order_id=order_id,
            lineitem_id=lineitem_id,
            user_id=rng.choice([None, "ann", f"user-{order_id % 40}"]),
            is_loyalty=rng.choice([None, False, True]),
        )
        for order_id in range(60)
        for lineitem_id in (1, 2, 3, 11, 120)
    ]
    options = [option(order_id, lineitem_id=11) for order_id in range(0, 60, 2)]
    archive_dir = write_archive(tmp_path, lines, options)
    baseline = Dataset.open(spark, archive_dir)
    aggregated = Dataset.open(spark, archive_dir)
    aggregated.activity = materialize(
        customer_activity(baseline.lines, baseline.options)
    )
    for table in (RFM, CHURN, LOYALTY):
        assert_same_table(aggregated.derive(table), baseline.derive(table))
    assert_same_table(aggregated.current_values, baseline.current_values)
    priced_df = clv.priced_lines(baseline.lines, baseline.options)
    assert_same_table(
        aggregate_daily_spend(aggregated.activity), clv.daily_spend(priced_df)
    )


def test_activity_aggregation_avoids_skew_from_shared_account(configure, sold):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df, options_df = sold
    activity_df = customer_activity(
        lines_df.withColumn("user_id", col("restaurant_id")), options_df
    )
    assert all(max(sizes) < 0.3 * sum(sizes) for sizes in shuffle_sizes(activity_df))
    assert activity_df.count() <= 256


def test_hash_collisions_are_not_reported_as_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: length(columns[0]))
    df = spark.createDataFrame([("ann",), ("bob",), (None,)], "user_id string")
    require_unique_keys({RFM: df})
    with pytest.raises(ConstraintError) as exc_info:
        require_unique_keys({RFM: df, CHURN: df.union(df)})
    assert exc_info.value.repeated_keys == {CHURN.name: 3}


def test_insert_only_batch_skips_join_with_existing_rows(
    lake, without_broadcasts, written
):
    merge(lake, "a", [line("2024-01-05", order_id=order_id) for order_id in (1, 2)])
    written.clear()
    changes = merge(
        lake, "b", [line("2024-06-05", order_id=order_id) for order_id in (3, 4)]
    )
    assert not re.search("SortMergeJoin|Window", "".join(map(plan_of, written)))
    assert values(changes[LINES], "change") == ["inserted", "inserted"]
    assert sorted(values(lake.read(LINES.silver), "order_id")) == ["1", "2", "3", "4"]


@pytest.mark.parametrize("slot_bits, share", [(20, 0.3), (1, 1.1)])
def test_cleaning_skips_shuffle_for_single_version_lines(
    monkeypatch, baskets, slot_bits, share
):
    monkeypatch.setattr(repeats, "_SLOT_BITS", slot_bits)
    extra_rows = [
        *(
            line(order_id=order_id, restaurant_id="9", pulled_at=LATER_PULL_TIMESTAMP)
            for order_id in range(200)
        ),
        *(
            line(order_id=order_id, creation_time_utc="never")
            for order_id in (300, 9000)
        ),
        *[line(order_id=9001)] * 2,
        line(order_id=None),
    ]
    raw_df = materialize(
        baskets.union(
            make_bronze_df(baskets.sparkSession, BRONZE_LINES, extra_rows)
        ).coalesce(1)
    )
    assert_same_table(clean_stored_lines(raw_df), LINES.clean(raw_df))
    assert total_shuffle_bytes(
        clean_stored_lines(raw_df)
    ) < share * total_shuffle_bytes(LINES.clean(raw_df))


def test_customer_summaries_do_not_reshuffle_orders(spark, written, tmp_path):
    lake = create_sandbox(
        spark, write_archive(tmp_path, [line(order_id=1)], [option(1, "-2")])
    )
    build_gold(lake, AS_OF, [RFM, CHURN, LOYALTY])
    summary_dfs = [
        df for df in written if {"segment", "is_at_risk", "avg_clv"} & {*df.columns}
    ]
    assert len(summary_dfs) == 3 and "order_id" not in "".join(
        map(plan_of, summary_dfs)
    )
    assert values(lake.read(LOYALTY), "avg_clv") == ["8.00"]


def test_options_are_cleaned_and_partitioned_in_one_shuffle(spark, written, tmp_path):
    options = [option(1), option(1, "5", pulled_at=LATER_PULL_TIMESTAMP), option(2)]
    lake = create_sandbox(spark, write_archive(tmp_path, [line(order_id=1)], options))
    rebuild_silver(lake, [OPTIONS])
    (silver_df,) = (df for df in written if "order_range" in df.columns)
    assert plan_of(silver_df).count("Exchange") == 1
    assert sorted(values(lake.read(OPTIONS.silver), "option_price")) == ["1.00", "5.00"]
