"""Named data-quality queries over a lake or an archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.dataset import Dataset
from patronage.gold.jobs import UNATTRIBUTED_LINES, find_unattributed_lines
from patronage.operators.keys import union_all
from patronage.quality import constraints, labels, pulls, revenue
from patronage.session import run_concurrently
from patronage.silver.cleaning import FEEDS, Feed
from patronage.sources.scratch import materialize_as_table
from patronage.tables import (
    BRONZE_LINES,
    BRONZE_OPTIONS,
    BRONZE_TABLES,
    CLV,
    GOLD_TABLES,
)


def silver_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count each pull's rows by outcome: kept, superseded or rejected (by reason)."""
    dataset = Dataset.open(spark, folder)

    def reconcile_feed(feed: Feed) -> DataFrame:
        raw = dataset.bronze(feed.bronze)
        quarantined = materialize_as_table(feed.bronze.quarantine(), feed.rejected(raw))
        return pulls.reconcile_row_counts(
            feed.bronze, raw, feed.clean(raw), quarantined
        )

    return union_all(
        run_concurrently(spark, [partial(reconcile_feed, feed) for feed in FEEDS])
    )


def bronze_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, distinct rows, distinct keys and duplicate keys in each Bronze table."""
    dataset = Dataset.open(spark, folder)
    return union_all(
        pulls.profile_keys(table, dataset.bronze(table)) for table in BRONZE_TABLES
    )


def duplicate_line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines that were ingested more than once, with their pull and version counts."""
    return pulls.find_duplicate_lines(Dataset.open(spark, folder).bronze(BRONZE_LINES))


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each pull's late line count and maximum delay, for sizing the lookback window."""
    return pulls.summarize_late_arrivals(
        Dataset.open(spark, folder).bronze(BRONZE_LINES)
    )


def option_pull_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return option prices and quantities that changed between pulls."""
    return pulls.find_option_changes(Dataset.open(spark, folder).bronze(BRONZE_OPTIONS))


def gold_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of the warehouse's key, null and width constraints in each Gold table."""
    dataset = Dataset.open(spark, folder, rescanned=True)
    return constraints.constraint_report(
        {table: dataset.gold(table) for table in GOLD_TABLES}
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile Gold revenue totals with Silver, adjusting for expected differences."""
    dataset = Dataset.open(spark, folder, rescanned=True)
    gold_dfs = {
        table: dataset.value_history if table == CLV else dataset.gold(table)
        for table in revenue.REVENUE_COLUMNS
    }
    return revenue.reconcile_revenue(dataset.lines, dataset.options, gold_dfs)


def unattributed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines that a Gold table omits for a missing customer, loyalty flag or restaurant."""
    return UNATTRIBUTED_LINES.conform(
        find_unattributed_lines(Dataset.open(spark, folder).lines)
    )


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer, restaurant and category spelling variants that Gold treats as distinct."""
    return labels.label_variants(Dataset.open(spark, folder).lines)


def orphan_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return options with no matching order line, whose amounts are attributed to no customer."""
    dataset = Dataset.open(spark, folder)
    return revenue.find_orphan_options(dataset.lines, dataset.options)


def calendar_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales dates that the monthly and weekend charts omit due to missing calendar data."""
    dataset = Dataset.open(spark, folder)
    return revenue.find_calendar_gaps(dataset.lines, dataset.calendar)


def clv_decreases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates on which a customer's lifetime value decreased."""
    return revenue.find_clv_decreases(Dataset.open(spark, folder).value_history)
