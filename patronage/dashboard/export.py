"""Export the datasets for all six pages as plain Parquet for a dashboard tool to read."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.dashboard import comparisons, customers, locations, sales
from patronage.operators.keys import union_all
from patronage.plans.load import control_totals
from patronage.session import run_concurrently
from patronage.sources.lake import Lake
from patronage.tables import (
    CHURN,
    DISCOUNTS,
    LOCATIONS,
    LOYALTY,
    RFM,
    SALES,
    SUMMARY_TABLES,
    Table,
)


def export_dashboard(
    spark: SparkSession,
    gold_folder: str,
    output_folder: str,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Write each dataset to its own folder, replacing any prior export, and return control totals.

    Only stored Gold tables are read. ``categories`` filters only the revenue figures on the
    sales page; an empty sequence selects all categories.
    """
    gold_dfs = {
        table: spark.read.schema(table.schema).parquet(f"{gold_folder}/{table.name}")
        for table in SUMMARY_TABLES
    }
    output_lake = Lake(spark, output_folder)

    def export_dataset(name: str, df: DataFrame, control_col: str) -> DataFrame:
        table = Table("", name, dict(df.dtypes))
        output_lake.replace(table, df)
        return control_totals(name, output_lake.read(table), control_col)

    tasks = [
        partial(export_dataset, *dataset)
        for dataset in _build_datasets(gold_dfs, categories)
    ]
    return union_all(run_concurrently(spark, tasks)).withColumnRenamed(
        "table_name", "dataset"
    )


def _build_datasets(
    gold_dfs: Mapping[Table, DataFrame], categories: Sequence[str]
) -> list[tuple[str, DataFrame, str]]:
    """Return a (name, DataFrame, control total column) tuple for each dataset."""
    filtered_sales_df = gold_dfs[SALES].filter(sales.category_filter(categories))
    return [
        ("segment_kpis", customers.segment_kpis(gold_dfs[RFM]), "vip_count"),
        ("segment_counts", customers.segment_counts(gold_dfs[RFM]), "customer_count"),
        ("rfm_points", customers.rfm_points(gold_dfs[RFM]), "monetary"),
        ("churn_kpis", customers.churn_kpis(gold_dfs[CHURN]), "at_risk_count"),
        (
            "inactivity_histogram",
            customers.inactivity_histogram(gold_dfs[CHURN]),
            "customer_count",
        ),
        (
            "at_risk_customers",
            customers.at_risk_customers(gold_dfs[CHURN]),
            "days_since_last_order",
        ),
        ("sales_categories", sales.categories(gold_dfs[SALES]), "position"),
        (
            "daily_revenue",
            sales.daily_revenue(filtered_sales_df, categories),
            "total_revenue",
        ),
        ("monthly_revenue", sales.monthly_revenue(filtered_sales_df), "total_revenue"),
        (
            "weekend_comparison",
            sales.weekend_comparison(filtered_sales_df),
            "day_count",
        ),
        ("loyalty_view", comparisons.loyalty_view(gold_dfs[LOYALTY]), "avg_clv"),
        ("location_kpis", locations.location_kpis(gold_dfs[LOCATIONS]), "top_revenue"),
        (
            "top_locations",
            locations.top_locations(gold_dfs[LOCATIONS]),
            "total_revenue",
        ),
        (
            "traffic_vs_ticket",
            locations.traffic_vs_ticket(gold_dfs[LOCATIONS]),
            "orders_per_day",
        ),
        (
            "discount_view",
            comparisons.discount_view(gold_dfs[DISCOUNTS]),
            "total_revenue",
        ),
    ]
