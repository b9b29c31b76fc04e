"""Jobs that write Silver: a full rebuild from Bronze, or an incremental merge of one batch."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patronage.operators.keys import union_widening
from patronage.operators.versions import (
    changed,
    compare_versions,
    new_version_takes_precedence,
)
from patronage.session import run_concurrently
from patronage.silver.changes import Changes, apply_changes
from patronage.silver.cleaning import FEEDS, Feed, prefilter_to_batch_lines
from patronage.sources.bronze import checked_stamp, read_bronze
from patronage.sources.database import Source, read_source
from patronage.sources.lake import Lake


def rebuild_silver(lake: Lake, feeds: Iterable[Feed] = FEEDS) -> None:
    """Rebuild the Silver tables and their quarantine tables from all Bronze pulls."""
    writes = []
    for feed in feeds:
        raw = read_bronze(lake, feed.bronze)
        writes.append(
            partial(lake.replace, feed.silver, feed.arranged(raw), arranged=True)
        )
        writes.append(
            partial(lake.replace, feed.bronze.quarantine(), feed.rejected(raw))
        )
    run_concurrently(lake.spark, writes)


def merge_source(
    lake: Lake, source: Source, pulled_at: str, feeds: Iterable[Feed] = FEEDS
) -> Changes:
    """Merge a full snapshot of the source into Silver and return the changes per feed."""
    pull_timestamp = lit(checked_stamp(pulled_at))
    snapshots = {
        feed: read_source(lake.spark, source, feed.bronze).withColumn(
            "pulled_at", pull_timestamp
        )
        for feed in feeds
    }
    return merge_batches(lake, snapshots, pulled_at)


def merge_batches(
    lake: Lake, raw: Mapping[Feed, DataFrame], batch: str, in_order: bool = True
) -> Changes:
    """Run ``merge_batch`` for several feeds concurrently."""
    merges = [
        partial(merge_batch, lake, feed, raw[feed], batch, in_order) for feed in raw
    ]
    return dict(zip(raw, run_concurrently(lake.spark, merges)))


def merge_batch(
    lake: Lake, feed: Feed, raw: DataFrame, batch: str, in_order: bool = True
) -> DataFrame:
    """Upsert a batch of raw rows into the Silver table and return the resulting changes.

    If ``in_order`` is true, the batch is assumed to be the most recent and its rows overwrite any
    stored rows that differ. Otherwise, a row overwrites any version with lower precedence, even if
    only the pull timestamp differs, so batches may arrive out of order. Do not mix the two modes
    between rebuilds.

    Changes are logged under the batch name before they are applied, which makes retries idempotent.
    Rerunning a batch after a failure at any point applies and returns the same changes, so
    downstream jobs can still determine what to recompute.
    """
    table = feed.silver
    change_log = feed.silver.change_log()
    is_retry = lake.read_batch(change_log, batch) is not None

    def log_changes() -> None:
        stored = lake.read(table)
        if lake.exists(table):
            stored = prefilter_to_batch_lines(stored, raw)
            # An explicit limit(0) lets Spark skip the join's shuffle and sort for all-new orders.
            stored = stored.limit(0) if stored.isEmpty() else stored
        incoming = feed.clean(raw)
        # Align the schemas, since either side may have undeclared columns that the other lacks.
        combined = union_widening([stored, table.fitted_to(incoming).conform(incoming)])
        evolved_table = table.fitted_to(combined)
        stored, incoming = (
            evolved_table.conform(_add_missing_columns(df, combined))
            for df in (stored, incoming)
        )
        changes = compare_versions(stored, incoming, table.key, ignore=["pulled_at"])
        precedence = (
            *feed.precedence,
            *sorted(set(evolved_table.columns) - set(table.columns)),
        )
        lake.replace(
            change_log,
            (
                changes
                if in_order
                else changes.filter(new_version_takes_precedence(precedence))
            ),
            batch,
        )

    write_quarantine = partial(
        lake.append, feed.bronze.quarantine(), feed.rejected(raw), batch
    )
    run_concurrently(
        lake.spark, [write_quarantine] if is_retry else [log_changes, write_quarantine]
    )
    logged_changes = lake.read_batch(change_log, batch)
    apply_changes(lake, table, changed(logged_changes) if in_order else logged_changes)
    return logged_changes


def _add_missing_columns(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(set(reference_df.columns) - set(df.columns), lit(None))
    )
