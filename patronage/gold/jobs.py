"""Jobs that write the Gold tables and quarantine unattributed lines."""

from collections.abc import Collection
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, explode, isnull, lit, when

from patronage.dataset import Dataset
from patronage.gold.activity import customer_activity, aggregate_daily_spend
from patronage.gold.clv import compute_clv_from_daily_spend
from patronage.gold.sales import range_partitioned_sales_trends
from patronage.quality.constraints import any_null
from patronage.session import run_concurrently
from patronage.sources.lake import Lake
from patronage.sources.scratch import materialize
from patronage.tables import (
    CHURN,
    CLV,
    CLV_WITH_OVERFLOW,
    CURRENT_CLV,
    DISCOUNTS,
    GOLD_TABLES,
    LOCATIONS,
    LOYALTY,
    RFM,
    SALES,
    Table,
)

# Maps each required column to the tables that exclude lines where it is null.
TABLES_BY_REQUIRED_COLUMN = {
    "user_id": (CLV, RFM, CHURN, LOYALTY),
    "is_loyalty": (LOYALTY,),
    "restaurant_id": (LOCATIONS,),
}

UNATTRIBUTED_LINES = Table(
    "quarantine",
    "unattributed_lines",
    {
        "order_id": "string",
        "lineitem_id": "string",
        "missing": "string",
        "order_date": "date",
        "line_revenue": "decimal(21,2)",
    },
    key=("order_id", "lineitem_id", "missing"),
)


def build_gold(
    lake: Lake, as_of: date, tables: Collection[Table] = GOLD_TABLES
) -> None:
    """Overwrite Gold tables concurrently and quarantine the lines they exclude."""
    needs_quarantine = any(
        table in tables
        for dependents in TABLES_BY_REQUIRED_COLUMN.values()
        for table in dependents
    )
    dataset = Dataset(lake, as_of, rescanned=needs_quarantine or len(tables) > 1)
    # Load the sources before the writes start, so derived inputs are computed only once.
    loaders = [lambda: dataset.lines]
    if any(table in tables for table in (CLV, LOYALTY, DISCOUNTS)):
        loaders.append(lambda: dataset.options)
    lines, *_ = run_concurrently(lake.spark, loaders)

    def write_sequentially(chain: Collection[Table]) -> None:
        for table in chain:
            if table in tables:
                write_gold_table(dataset, table)

    if CLV in tables or LOYALTY in tables:
        materialize_activity(dataset)
    # The loyalty comparison reads the CLV table; the others depend only on Silver.
    dependency_chains = [
        (CLV, LOYALTY),
        *((table,) for table in tables if table not in (CLV, LOYALTY)),
    ]
    write_tasks = [partial(write_sequentially, chain) for chain in dependency_chains]
    if needs_quarantine:
        write_tasks.append(partial(set_aside_lines, lake, lines))
    run_concurrently(lake.spark, write_tasks)


def write_gold_table(dataset: Dataset, table: Table) -> None:
    """Overwrite one Gold table. For CLV, also store the tier cutoffs and latest snapshots."""
    lake = dataset.lake
    if table == SALES:
        lake.replace(
            SALES,
            range_partitioned_sales_trends(dataset.lines, dataset.calendar),
            arranged=True,
        )
        return
    if table != CLV:
        lake.replace(table, dataset.derive(table))
        return
    history, current, cutoffs = compute_clv_from_daily_spend(
        aggregate_daily_spend(materialize_activity(dataset))
    )
    lake.replace(
        CLV_WITH_OVERFLOW, with_load_time(history), properties=cutoffs.as_properties()
    )
    lake.replace(CURRENT_CLV, current)


def materialize_activity(dataset: Dataset) -> DataFrame:
    """Return the dataset's ``activity``, materializing it to scratch storage on first use."""
    if dataset.activity is None:
        dataset.activity = materialize(
            customer_activity(dataset.lines, dataset.options)
        )
    return dataset.activity


def set_aside_lines(lake: Lake, lines: DataFrame) -> None:
    """Overwrite the quarantine table with the lines excluded from at least one Gold table."""
    lake.replace(UNATTRIBUTED_LINES, find_unattributed_lines(lines))


def with_load_time(df: DataFrame) -> DataFrame:
    """Add ``insert_date`` as a literal timestamp, so it stays the same across task retries."""
    return df.withColumn("insert_date", lit(datetime.now(UTC)))


def find_unattributed_lines(lines: DataFrame) -> DataFrame:
    """Return one row per line and null Gold grouping column, with its name in ``missing``."""
    null_cols = array_compact(
        array(*(when(isnull(name), name) for name in TABLES_BY_REQUIRED_COLUMN))
    )
    return lines.filter(any_null(list(TABLES_BY_REQUIRED_COLUMN))).withColumn(
        "missing", explode(null_cols)
    )
