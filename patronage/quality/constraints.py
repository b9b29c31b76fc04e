"""Checks of the warehouse's unique key, not-null and text width constraints on any table."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    octet_length,
    when,
    xxhash64,
)

from patronage.operators.keys import union_all
from patronage.tables import TEXT_WIDTHS, Table


class ConstraintError(ValueError):
    """Keys that downstream stages rely on are duplicated; ``repeated_keys`` has counts by table."""

    def __init__(self, repeated_keys: Mapping[str, int]):
        super().__init__(
            "; ".join(f"{name} repeats {n} keys" for name, n in repeated_keys.items())
        )
        self.repeated_keys = repeated_keys


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return reduce(or_, (col(name).isNull() for name in columns), lit(False))


def any_exceeds_width(table: Table) -> Column:
    """Return a condition that is true if any string exceeds its warehouse width in UTF-8 bytes."""
    exceeds_width = (
        coalesce(octet_length(name) > width, lit(False))
        for name, width in TEXT_WIDTHS.items()
        if name in table.columns
    )
    return reduce(or_, exceeds_width, lit(False))


def violation_reason(table: Table) -> Column:
    """Return the reason the warehouse would reject a row, or null if the row is valid."""
    return when(any_null(table.required), "missing_value").when(
        any_exceeds_width(table), "too_long"
    )


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``. Nulls are treated as equal."""
    return (
        df.groupBy(*key).agg(count("*").alias("row_count")).filter(col("row_count") > 1)
    )


def require_unique_keys(table_dfs: Mapping[Table, DataFrame]) -> None:
    """Raise ``ConstraintError`` if any table has duplicate keys.

    Distinct hashes imply distinct keys, so the first pass shuffles only hashes. Full keys are
    compared only for tables that have a duplicate hash.
    """
    key_dfs = {table.name: df.select(*table.key) for table, df in table_dfs.items()}
    candidates = _count_duplicate_keys(
        {name: _hash_keys(df) for name, df in key_dfs.items()}
    )
    if candidates and (
        violations := _count_duplicate_keys(
            {name: key_dfs[name] for name in candidates}
        )
    ):
        raise ConstraintError(violations)


def constraint_report(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per table with violation counts per constraint and a ``passed`` flag."""
    report = union_all(_count_violations(table, df) for table, df in table_dfs.items())
    return report.withColumn(
        "passed", greatest("duplicate_keys", "null_key_rows", "overlong_rows") == 0
    )


def _hash_keys(keys: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    return keys.select(
        xxhash64(*keys.columns, *map(isnull, keys.columns)).alias("key_hash")
    )


def _count_duplicate_keys(key_dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    duplicates = union_all(
        duplicate_keys(df, df.columns).select(lit(name).alias("table_name"))
        for name, df in key_dfs.items()
    )
    return dict(sorted(duplicates.groupBy("table_name").count().collect()))


def _count_violations(table: Table, df: DataFrame) -> DataFrame:
    key_counts = df.groupBy(*table.key).agg(
        count("*").alias("rows"), count_if(any_exceeds_width(table)).alias("overlong")
    )
    violation_counts = key_counts.agg(
        lit(table.name).alias("table_name"),
        F.sum("rows").alias("row_count"),
        count_if(col("rows") > 1).alias("duplicate_keys"),
        F.sum(when(any_null(table.key), col("rows"))).alias("null_key_rows"),
        F.sum("overlong").alias("overlong_rows"),
    )
    return violation_counts.fillna(0)
