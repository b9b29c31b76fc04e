"""Named queries that run the Silver jobs on an archive in a sandbox and return the output."""

from pyspark.sql import DataFrame, SparkSession

from patronage.defaults import FIRST_PULL
from patronage.operators.keys import KeySet, join_null_safe, union_all
from patronage.operators.versions import changed
from patronage.silver.cleaning import LINES, OPTIONS, Feed
from patronage.silver.jobs import merge_source, rebuild_silver
from patronage.sources.bronze import create_sandbox


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order line across all pulls, cast to Silver types."""
    return _rebuild_and_read(spark, folder, LINES)


def silver_order_item_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest typed version of each line option across all pulls, including discounts."""
    return _rebuild_and_read(spark, folder, OPTIONS)


def _rebuild_and_read(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    lake = create_sandbox(spark, folder)
    rebuild_silver(lake, [feed])
    return lake.read(feed.silver).drop("pulled_at")
