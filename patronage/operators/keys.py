"""Join, filter and union helpers, with support for nullable composite keys."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    length,
    lit,
    map_from_entries,
    octet_length,
    struct,
    try_element_at,
)

from patronage.functions.dates import is_in_dates

# Per-row overhead in a broadcast hash table, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 64

CHUNK_COLUMN = "part_run"


class _KeyStats(NamedTuple):
    covers: Column
    is_small: bool


class KeySet:
    """Keys for filtering tables, with lazily computed statistics to reduce scans and shuffles.

    A predicate on the first key column (its distinct dates, or its min/max range for other types)
    is pushed down to the scan, enabling data skipping on tables clustered by that column. The keys
    are broadcast if their measured size allows, and shuffle-joined otherwise. They are re-evaluated
    on every use and should be cheap to read.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key on all key columns."""
        return self._join(rows.filter(self._extent.covers), "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match no key."""
        return self._join(rows, "left_anti")

    def around(self, rows: DataFrame) -> DataFrame:
        """Return a superset of ``matching`` without a shuffle; exact if the keys are broadcast."""
        return (
            self.matching(rows) if self.is_small else rows.filter(self._extent.covers)
        )

    def beyond(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``around`` excludes."""
        is_covered = self._extent.covers.eqNullSafe(True)
        return self.others(rows) if self.is_small else rows.filter(~is_covered)

    @property
    def is_small(self) -> bool:
        """Whether the keys are small enough to broadcast, so filtering needs no shuffle."""
        return self._extent.is_small

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        keys = broadcast(self._keys) if self.is_small else self._keys
        return join_null_safe(rows, keys, self._keys.columns, how)

    @cached_property
    def _extent(self) -> _KeyStats:
        keys = self._keys
        name, dtype = keys.dtypes[0]
        leading_col = col(name)
        is_date = dtype == "date"
        # Use distinct dates: one POS terminal with a reset clock could widen a range to a full scan.
        filter_values_agg = (
            collect_set(leading_col)
            if is_date
            else array(F.min(leading_col), F.max(leading_col))
        )
        filter_values, has_null, row_count, text_bytes = keys.agg(
            # Collect as strings to avoid time zone and calendar conversions in Python.
            filter_values_agg.cast("array<string>"),
            bool_or(leading_col.isNull()),
            count("*"),
            _text_bytes(keys),
        ).first()
        if is_date:
            predicate = is_in_dates(name, map(date.fromisoformat, filter_values))
        else:
            predicate = leading_col.between(
                *(lit(bound).cast(dtype) for bound in filter_values)
            )
        can_broadcast = fits_broadcast(keys.sparkSession, row_count, text_bytes)
        return _KeyStats(
            predicate | leading_col.isNull() if has_null else predicate, can_broadcast
        )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join like ``join_large``, with null-safe equality and any broadcast hint on ``right`` honoured.

    A null-safe join never reuses the partitioning of an upstream aggregation. Each side gets its
    own shuffle, which adaptive query execution needs to split a skewed key across tasks.
    """
    right_aliases = {name: f"right_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.hint("merge").join(
        right.withColumnsRenamed(right_aliases), join_condition, how
    )
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_large(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join two tables that both grow with sales volume.

    Without the hint, Spark estimates table size from compressed files and would broadcast millions
    of rows as if they were a few megabytes.
    """
    return left.hint("merge").join(right, list(key), how)


def join_in_runs(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run a chunked left ``join_large`` on a key made of a parent key followed by a child ID.

    Child IDs that differ only in the last character are shuffled as one chunk. This improves
    compression and lets a later aggregation by parent key combine them map-side. A parent with
    very many children still spreads across tasks. ``right`` must be unique on the key.

    If ``left`` comes from ``with_chunk_id``, the result can be grouped by chunk without a shuffle.
    """
    *parent_key, child_key = key
    child_id = col(child_key).cast("string")
    value_columns = [column for column in right.columns if column not in key]
    chunks = (
        with_chunk_id(right.filter(child_id.isNotNull()), key)
        .groupBy(*parent_key, CHUNK_COLUMN)
        .agg(
            map_from_entries(
                collect_list(struct(child_id, struct(*value_columns)))
            ).alias("by_part")
        )
    )
    matched_values = try_element_at("by_part", child_id)
    return join_large(
        with_chunk_id(left, key), chunks, [*parent_key, CHUNK_COLUMN], "left"
    ).select(
        *(left[f"`{column}`"] for column in left.columns),
        *(matched_values[column].alias(column) for column in value_columns),
    )


def with_chunk_id(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``CHUNK_COLUMN``, the chunk ID that ``join_in_runs`` groups by, if it is missing."""
    child_id = col(key[-1]).cast("string")
    return (
        rows
        if CHUNK_COLUMN in rows.columns
        else rows.withColumn(CHUNK_COLUMN, F.left(child_id, length(child_id) - 1))
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows. ``rows`` should be cheap to read."""
    row_count, text_bytes = rows.agg(count("*"), _text_bytes(rows)).first()
    return (
        broadcast(rows)
        if fits_broadcast(rows.sparkSession, row_count, text_bytes)
        else rows
    )


def fits_broadcast(spark: SparkSession, rows: int, text_bytes: int) -> bool:
    """Return whether a table of the given size is within the session's broadcast threshold."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold_bytes = int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    return rows * _ROW_OVERHEAD_BYTES + text_bytes <= threshold_bytes


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_widening(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union like ``union_all``, casting columns with conflicting types to string."""
    type_counts = Counter(
        name for name, _ in {column for df in dfs for column in df.dtypes}
    )
    return union_all(
        df.withColumns(
            {n: col(n).cast("string") for n in df.columns if type_counts[n] > 1}
        )
        for df in dfs
    )


def _text_bytes(rows: DataFrame) -> Column:
    return coalesce(F.sum(octet_length(concat_ws("", *rows.columns))), lit(0))
