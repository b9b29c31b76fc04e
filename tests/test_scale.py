"""Test scalability: balanced shuffles under data skew, predicate pushdown and scan pruning."""

import random
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, trunc

from patronage.analytics import sales
from patronage.dataset import Dataset
from patronage.functions.money import total
from patronage.gold.jobs import build_gold
from patronage.quality.revenue import find_orphan_options
from patronage.registry import get_named_queries
from patronage.session import run_concurrently
from patronage.silver.jobs import rebuild_silver
from patronage.sources.bronze import register_archive
from patronage.sources.lake import Lake
from patronage.sources.scratch import materialize
from patronage.tables import CHURN, CLV, CURRENT_CLV, RFM, SALES, SUMMARY_TABLES
from tests.builders import calendar_day, line, option, write_archive
from tests.comparing import assert_same_table
from tests.plans import plan_of, shuffle_sizes

AS_OF = date(2024, 6, 30)
QUERIES = get_named_queries()

REPORTS = (
    "bronze_key_profile",
    "duplicate_line_keys",
    "option_pull_changes",
    "label_variants",
    "clv_decreases",
    "clv_deciles",
    "cohort_value_curves",
    "rfm_segment_migration",
    "order_gap_trend",
    "loyalty_join_effect",
    "monthly_sales_subtotals",
    "location_moving_revenue",
    "first_order_discount_retention",
    "ticket_quantiles_approx",
)
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def skewed(tmp_path_factory) -> str:
    """Write an archive with one hot line, order, customer, restaurant and day (1/3 of rows each)."""
    rng = random.Random(1)

    def sample_skewed(hot_value, other_value):
        return hot_value if rng.random() < 1 / 3 else other_value

    line_keys = [rng.choice([(1, 1), (2, n), (n + 3, 1)]) for n in range(90_000)]
    lines = [
        line(
            sample_skewed(AS_OF, AS_OF - timedelta(rng.randrange(200))),
            f"{rng.randrange(9000) / 100}",
            order_id=order_id,
            lineitem_id=lineitem_id,
            user_id=sample_skewed("counter", str(rng.randrange(4000))),
            restaurant_id=sample_skewed("001", str(rng.randrange(40))),
            is_loyalty=rng.random() < 0.5,
        )
        for order_id, lineitem_id in line_keys
    ]
    options = [
        option(order_id, "-1", lineitem_id=lineitem_id)
        for order_id, lineitem_id in line_keys[::2]
    ]
    return write_archive(
        tmp_path_factory.mktemp("skewed"), lines, options, [calendar_day(AS_OF)]
    )


def heaviest_share(rows) -> float:
    """Return the largest shuffle partition's size as a fraction of the query's largest shuffle."""
    sizes = shuffle_sizes(rows)
    return max(map(max, sizes)) / max(map(sum, sizes))


def test_hot_keys_do_not_skew_shuffle_partitions(spark, configure, skewed):
    configure("spark.sql.shuffle.partitions", "16")
    dataset = Dataset.open(spark, skewed)
    results = {table.name: dataset.derive(table) for table in SUMMARY_TABLES}
    results |= {name: QUERIES[name](spark, skewed) for name in REPORTS}
    customer_window = Window.partitionBy("user_id").orderBy("order_date")
    results["naive_window"] = dataset.lines.withColumn(
        "n", F.sum("line_revenue").over(customer_window)
    )

    shares = run_concurrently(
        spark, [partial(heaviest_share, df) for df in results.values()]
    )
    assert [name for name, share in zip(results, shares) if share > 0.15] == [
        "naive_window"
    ]
    plans = "".join(map(plan_of, results.values()))
    assert not [operator for operator in SLOW_OPERATORS if operator in plans]


@pytest.fixture(scope="module")
def hot_joins(spark) -> tuple[DataFrame, DataFrame]:
    """Build join inputs with 1/3 of lines on one customer-day and 1/3 of options on one line."""
    ids_df = spark.range(120_000, numPartitions=16)
    lines_df = ids_df.selectExpr(
        "string(id) AS order_id",
        "string(1 + id % 3) AS lineitem_id",
        "if(id % 3 = 0, 'counter', string(id % 5000)) AS user_id",
        "'007' AS restaurant_id",
        "DATE '2024-06-30' - int(if(id % 3 = 0, 0, id % 7)) AS order_date",
        "timestamp_seconds(id) AS creation_time_utc",
        "cast(id % 90 AS decimal(21,2)) AS line_revenue",
    )
    options_df = ids_df.selectExpr(
        "string(if(id % 3 = 0, 0, id + 99)) AS order_id",
        "string(1 + id % 3) AS lineitem_id",
        "'Discount' AS option_group_name",
        "md5(string(id)) AS option_name",
        "cast(-1 AS decimal(10,2)) AS option_price",
        "1 AS option_quantity",
    )
    return lines_df, options_df


@pytest.fixture(scope="module")
def built(spark, sample, tmp_path_factory) -> Lake:
    lake = Lake(spark, tmp_path_factory.mktemp("built"))
    register_archive(lake, sample)
    rebuild_silver(lake)
    build_gold(lake, AS_OF)
    return lake


def scan_details(rows, label: str) -> str:
    return " ".join(
        plan_line
        for plan_line in plan_of(rows, "formatted").splitlines()
        if plan_line.startswith(label)
    )


def test_rfm_scan_is_pruned_to_four_columns_and_six_months(built):
    rfm_df = Dataset(built, AS_OF).derive(RFM)
    assert "GreaterThanOrEqual(order_date,2023-12-30)" in scan_details(
        rfm_df, "PushedFilters"
    )
    assert scan_details(rfm_df, "ReadSchema").endswith(
        "<user_id:string,order_id:string,order_date:date,line_revenue:decimal(21,2)>"
    )


def test_clv_history_prunes_partitions_and_pushes_down_customer_filter(spark, built):
    history_df = QUERIES["clv_history"](
        spark, built.base, ["ann"], start=date(2024, 6, 1)
    )
    assert ">= 2024-06-01" in scan_details(history_df, "PartitionFilters")
    assert "EqualTo(user_id,ann)" in scan_details(history_df, "PushedFilters")


@pytest.mark.parametrize(
    "name, table",
    [
        ("rfm_points", RFM),
        ("churn_kpis", CHURN),
        ("daily_revenue", SALES),
        ("cohort_value_curves", CLV),
        ("clv_deciles", CURRENT_CLV),
    ],
)
def test_query_on_built_lake_reads_only_its_gold_table(spark, built, name, table):
    assert set(QUERIES[name](spark, built.base).inputFiles()) == set(
        built.read(table).inputFiles()
    )


def test_subtotals_match_naive_grouping_sets_with_less_shuffle(spark, data_dir):
    # Use the largest sample so lines far outnumber groups, whose partial sums are also shuffled.
    lines_df = materialize(Dataset.open(spark, str(data_dir / "sf0.1")).lines)
    month, restaurant, category = group_cols = [
        "month_start",
        "restaurant_id",
        "item_category",
    ]
    baseline_df = (
        lines_df.withColumn(month, trunc("order_date", "month"))
        .groupingSets(
            [group_cols, [month, restaurant], [month, category], [month]], *group_cols
        )
        .agg(
            total("line_revenue").alias("revenue"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("user_id").alias("customer_count"),
        )
    )
    subtotals_df = sales.monthly_subtotals(lines_df).drop("level")
    assert sum(map(sum, shuffle_sizes(subtotals_df))) < 0.75 * sum(
        map(sum, shuffle_sizes(baseline_df))
    )
    assert_same_table(subtotals_df, baseline_df)
