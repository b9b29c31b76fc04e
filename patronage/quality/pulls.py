"""Audits of raw pulls for duplicates, late arrivals, changed values and dropped rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    lag,
    lit,
    max_by,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from patronage.functions.dates import utc_date
from patronage.operators.keys import union_all
from patronage.operators.versions import deduplicate_by_key
from patronage.quality.constraints import any_null
from patronage.silver.cleaning import cast_lines, cast_options
from patronage.sources.scratch import materialize
from patronage.tables import BRONZE_LINES, LINE_KEY, OPTION_KEY, Table


def reconcile_row_counts(
    table: Table, raw: DataFrame, cleaned: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count each pull's raw rows by outcome: kept, rejected (by reason) or otherwise superseded."""
    totals = raw.groupBy("pulled_at").agg(count("*").alias("pull_rows"))
    outcomes = union_all(
        [
            cleaned.select("pulled_at", lit("kept").alias("outcome")),
            rejected.select("pulled_at", col("reason").alias("outcome")),
        ]
    )
    counts = outcomes.groupBy("pulled_at", "outcome").agg(count("*").alias("rows"))
    pull_window = Window.partitionBy("pulled_at")
    superseded_count = col("pull_rows") - coalesce(
        F.sum("rows").over(pull_window), lit(0)
    )
    return (
        union_all([counts, totals.withColumn("outcome", lit("superseded"))])
        .select(
            lit(table.name).alias("table_name"),
            "pulled_at",
            "outcome",
            coalesce("rows", superseded_count).alias("row_count"),
        )
        .filter(col("row_count") > 0)
    )


def profile_keys(table: Table, raw: DataFrame) -> DataFrame:
    """Return a one-row profile of a table's row, distinct row and key counts across all pulls."""
    versions = raw.groupBy(*_data_columns(table)).agg(count("*").alias("copies"))
    key_counts = versions.groupBy(*table.key).agg(
        F.sum("copies").alias("rows"), count("*").alias("versions")
    )
    profile = key_counts.agg(
        lit(table.name).alias("table_name"),
        F.sum("rows").alias("row_count"),
        F.sum("versions").alias("distinct_rows"),
        count("*").alias("distinct_keys"),
        count_if(col("rows") > 1).alias("repeated_keys"),
        F.sum(when(any_null(table.key), col("rows"))).alias("null_key_rows"),
    )
    return profile.fillna(0)


def find_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Find duplicate lines in Bronze and flag those with conflicting versions in their last pull.

    Rows are aggregated by version and then by pull, with partial aggregation before each shuffle,
    so a heavily duplicated line causes no skew. The only set collected holds a version's pull
    timestamps, of which there is at most one per night.
    """
    versions = (
        raw.filter(~any_null(LINE_KEY))
        .groupBy(*_data_columns(BRONZE_LINES))
        .agg(count("*").alias("copies"), collect_set("pulled_at").alias("pulls"))
    )
    is_first_element = col("place") == 0
    pull_stats = (
        versions.select(
            *LINE_KEY, "copies", posexplode("pulls").alias("place", "pulled_at")
        )
        .groupBy(*LINE_KEY, "pulled_at")
        .agg(
            F.sum(when(is_first_element, col("copies"))).alias("rows"),
            count_if(is_first_element).alias("versions"),
            (count("*") > 1).alias("conflict"),
        )
    )
    line_stats = pull_stats.groupBy(*LINE_KEY).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("pull_count"),
        F.sum("versions").alias("version_count"),
        F.max("pulled_at").alias("last_pulled_at"),
        max_by("conflict", "pulled_at").alias("last_pull_conflict"),
    )
    return line_stats.filter(col("row_count") > 1)


def summarize_late_arrivals(raw: DataFrame) -> DataFrame:
    """Count each pull's new lines at or before the watermark, which a strict cutoff would miss."""
    event_time = col("creation_time_utc")
    typed_lines = materialize(
        cast_lines(raw).select(*LINE_KEY, "pulled_at", event_time)
    )
    valid_lines = typed_lines.filter(event_time.isNotNull())
    prior_pulls_window = Window.orderBy("pulled_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # This stays small: one row per nightly pull, regardless of pull size.
    watermarks = materialize(
        valid_lines.groupBy("pulled_at")
        .agg(F.max(event_time).alias("latest"))
        .select(
            "pulled_at", F.max("latest").over(prior_pulls_window).alias("mark_before")
        )
    )
    first_pull_latest_time = struct(
        "pulled_at", (-unix_micros(event_time)).alias("negated")
    )
    first_seen = (
        valid_lines.groupBy(*LINE_KEY)
        .agg(F.min(first_pull_latest_time).alias("first"))
        .select(
            "first.pulled_at", timestamp_micros(-col("first.negated")).alias("time")
        )
    )
    is_late = col("time") <= col("mark_before")
    days_behind = datediff(utc_date(col("mark_before")), utc_date(col("time")))
    return (
        union_all([watermarks, first_seen.join(watermarks, "pulled_at")])
        .groupBy("pulled_at", "mark_before")
        .agg(
            count("time").alias("new_lines"),
            count_if(is_late).alias("late_lines"),
            F.max(when(is_late, days_behind)).alias("max_days_behind"),
        )
    )


def find_option_changes(raw: DataFrame) -> DataFrame:
    """Find changes in an option's price or quantity between successive pulls that contain it."""
    tracked_columns = ("option_price", "option_quantity")
    snapshots = deduplicate_by_key(
        cast_options(raw), (*OPTION_KEY, "pulled_at"), tracked_columns
    )
    option_window = Window.partitionBy(*OPTION_KEY).orderBy("pulled_at")
    with_previous = snapshots.select(
        *(col(name).cast("string") for name in OPTION_KEY),
        "pulled_at",
        lag("pulled_at").over(option_window).alias("previous_pulled_at"),
        lag("option_price").over(option_window).alias("old_price"),
        col("option_price").alias("new_price"),
        lag("option_quantity").over(option_window).alias("old_quantity"),
        col("option_quantity").alias("new_quantity"),
    )
    same_price = col("old_price").eqNullSafe(col("new_price"))
    same_quantity = col("old_quantity").eqNullSafe(col("new_quantity"))
    return with_previous.filter(
        col("previous_pulled_at").isNotNull() & ~(same_price & same_quantity)
    )


def _data_columns(table: Table) -> list[str]:
    return [name for name in table.columns if name != "pulled_at"]
