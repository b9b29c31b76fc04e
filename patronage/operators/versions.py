"""Deduplication and change detection for row versions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from patronage.operators.keys import join_null_safe

_CHUNK_BITS = 3
_CHUNK_SIZE = 2**_CHUNK_BITS


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    is_eligible: Column | None = None,
) -> DataFrame:
    """Keep the greatest row per key by the ``order_by`` columns, with nulls sorting lowest.

    Uses an aggregate rather than a window, so each task deduplicates map-side before the shuffle.
    Rows that fail ``is_eligible`` are masked rather than filtered: Spark would push a filter below
    the parsing that it depends on and parse every row twice.
    """
    version = struct(*order_by)
    candidate = version if is_eligible is None else when(is_eligible, version)
    return (
        df.groupBy(*key)
        .agg(F.max(candidate).alias("winner"))
        .filter(col("winner").isNotNull())
        .select(*key, "winner.*")
    )


def deduplicate_in_chunks(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], is_eligible: Column
) -> DataFrame:
    """Deduplicate like ``deduplicate_by_key``, on a parent key followed by an integer child ID.

    Each small chunk of consecutive child IDs is shuffled as one row. The rows stay adjacent, so
    their shared values compress well in this shuffle and in the next shuffle or write.
    Falls back to ``deduplicate_by_key`` for non-integer child IDs.
    """
    *parent_key, child_key = key
    dtype = df.schema[child_key].dataType
    if not isinstance(dtype, IntegralType):
        return deduplicate_by_key(df, key, order_by, is_eligible)
    versions = df.select(
        *parent_key,
        shiftright(child_key, _CHUNK_BITS).alias("run"),
        coalesce(pmod(child_key, lit(_CHUNK_SIZE)), lit(0)).alias("place"),
        when(is_eligible, struct(*order_by)).alias("version"),
    )
    offset = col("place")
    max_versions = (
        F.max(when(offset == i, col("version"))) for i in range(_CHUNK_SIZE)
    )
    return (
        versions.groupBy(*parent_key, "run")
        .agg(array(*max_versions).alias("winners"))
        .select(*parent_key, "run", posexplode("winners").alias("place", "winner"))
        .filter(col("winner").isNotNull())
        .select(
            *parent_key,
            (shiftleft("run", _CHUNK_BITS) + offset).cast(dtype).alias(child_key),
            "winner.*",
        )
    )


def compare_versions(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    ignore: Collection[str] = (),
    with_deletes: bool = False,
) -> DataFrame:
    """Join two tables that are unique on ``key`` and classify the change for each key.

    Returns the key, the non-key columns of ``after`` as the structs ``before`` and ``after``, and
    ``change``: inserted, updated, unchanged or, if ``with_deletes`` is set, deleted. Differences in
    ``ignore`` columns do not count as updates.
    """
    value_columns = [name for name in after.columns if name not in key]
    joined = join_null_safe(
        after.select(*key, struct(*value_columns).alias("after")),
        before.select(*key, struct(*value_columns).alias("before")),
        key,
        "full" if with_deletes else "left",
    )
    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("after").isNull(), "deleted")
        .when(
            differs([name for name in value_columns if name not in ignore]), "updated"
        )
        .otherwise("unchanged")
    )
    return joined.select(*key, change_type.alias("change"), "before", "after")


def differs(columns: Sequence[str]) -> Column:
    """Return whether ``before`` and ``after`` differ in any of the columns (null-safe)."""
    return _version_struct("before", columns) != _version_struct("after", columns)


def new_version_takes_precedence(order_by: Sequence[str]) -> Column:
    """Return whether ``deduplicate_by_key`` would keep ``after`` over ``before``."""
    return col("before").isNull() | (
        _version_struct("after", order_by) > _version_struct("before", order_by)
    )


def changed(changes: DataFrame) -> DataFrame:
    """Filter to the rows that were inserted, updated or deleted."""
    return changes.filter(col("change") != "unchanged")


def get_affected_values(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the old and new values of ``columns`` for changed rows.

    A row that moves between groups, e.g. to another day, affects both its old and its new group.
    """
    old_rows = changes.filter(col("change").isin("updated", "deleted")).select(
        "before.*"
    )
    new_rows = changes.filter(col("change").isin("updated", "inserted")).select(
        "after.*"
    )
    return old_rows.select(*columns).union(new_rows.select(*columns))


def _version_struct(side: str, columns: Sequence[str]) -> Column:
    return struct(*(col(side)[name].alias(name) for name in columns))
