"""Sandbox runs of the scheduled jobs.

Each takes a folder with an archive of extracts and an export of the source database
(``source_<table>.parquet``), runs a job in a sandbox and reports what it wrote. Jobs that must be
idempotent are rerun.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.dashboard.export import export_dashboard
from patronage.dashboard.queries import FEATURED_CATEGORIES
from patronage.dataset import Dataset
from patronage.defaults import (
    AS_OF,
    FIRST_FAULTY_PULL,
    FIRST_PULL,
    FIRST_PULL_AS_OF,
    SECOND_PULL,
)
from patronage.gold.jobs import build_gold, write_gold_table
from patronage.operators.keys import union_all
from patronage.operators.versions import compare_versions, differs
from patronage.silver.cleaning import LINES, clean_lines, filter_to_batch_lines
from patronage.silver.jobs import merge_source, rebuild_silver
from patronage.sources.bronze import read_bronze, read_watermark, create_sandbox
from patronage.sources.lake import Lake
from patronage.sources.scratch import materialize, scratch_folder
from patronage.tables import (
    BRONZE_LINES,
    BRONZE_TABLES,
    CLV,
    LINE_KEY,
    LOYALTY,
    SALES,
    SILVER_LINES,
    SILVER_OPTIONS,
    SUMMARY_TABLES,
)


class SimulatedFailure(Exception):
    """A failure injected to test recovery after a restart."""


def dashboard_export(
    spark: SparkSession,
    folder: str,
    categories: Sequence[str] = FEATURED_CATEGORIES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Export the dashboard and return row counts and control totals for each dataset written."""
    lake = create_sandbox(spark, folder)
    build_gold(lake, as_of)
    output_dir = scratch_folder(spark, "dashboard")
    return export_dashboard(spark, f"{lake.base}/{CLV.layer}", output_dir, categories)


def _fail_at_stage(failing_stages: set[str], stage: str) -> None:
    if stage in failing_stages:
        raise SimulatedFailure(f"stopped before '{stage}'")
