"""Physical table layout: partitioning, writing and scanning Parquet files."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    substring_index,
    when,
    xxhash64,
)

from patronage.operators.keys import union_all, union_widening
from patronage.sources.files import Folder
from patronage.tables import BATCH_COLUMN, Table

# Unlike Spark's default codec, zstd also compresses IDs, which make up most of a table's size.
CODEC = "zstd"

_ROWS_PER_FILE = 5_000_000

# Strings unusable as directory names share this partition. A data column stores the full value.
_OVERFLOW_PARTITION = "~overflow"
_MAX_PARTITION_VALUE_BYTES = 64
_NULL_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")

_MERGE_ROLE_COLUMN = "_merge_role"
_STORED, _OUTGOING, _INCOMING = range(3)


def write(
    table: Table, rows: DataFrame, path: str, inside: str = "", arranged: bool = False
) -> None:
    """Write to a new directory or its subdirectory ``inside``. Skip the shuffle if ``arranged``."""
    rows = _with_partition_columns(table, table.conform(rows))
    rows = (
        rows.sortWithinPartitions(*_sort_columns(table))
        if arranged
        else _repartition_for_write(table, rows)
    )
    _write_parquet(table, rows, f"{path}/{inside}")


def write_merged(
    table: Table, stored: DataFrame, outgoing: DataFrame, incoming: DataFrame, path: str
) -> None:
    """Write ``stored`` with the ``outgoing`` keys deleted and the ``incoming`` rows upserted.

    Changes are co-partitioned with the stored rows, so a single shuffle handles both key matching
    and file layout. Range partitioning by key spreads a large partition across many tasks.
    """
    merge_keys = list(dict.fromkeys((*table.partition_by, *table.key)))
    df = union_widening(
        [
            stored.withColumn(_MERGE_ROLE_COLUMN, lit(_STORED)),
            incoming.withColumn(_MERGE_ROLE_COLUMN, lit(_INCOMING)),
        ]
    )
    df = _with_partition_columns(
        table, table.with_columns({_MERGE_ROLE_COLUMN: "int"}).conform(df)
    )
    tombstones_df = _with_partition_columns(table, outgoing).select(
        *merge_keys, lit(_OUTGOING).alias(_MERGE_ROLE_COLUMN)
    )
    is_unchanged = (
        F.max(_MERGE_ROLE_COLUMN).over(Window.partitionBy(*merge_keys)) == _STORED
    )
    merged_df = (
        union_all([df, tombstones_df])
        .repartitionByRange(*merge_keys)
        .withColumn(
            _MERGE_ROLE_COLUMN,
            when(is_unchanged, _INCOMING).otherwise(col(_MERGE_ROLE_COLUMN)),
        )
        .filter(col(_MERGE_ROLE_COLUMN) == _INCOMING)
        .drop(_MERGE_ROLE_COLUMN)
    )
    sort_columns = dict.fromkeys((*table.partition_by, *table.cluster_by, *table.key))
    _write_parquet(table, merged_df.sortWithinPartitions(*sort_columns), path)


def scan(
    spark: SparkSession, table: Table, path: str, inside: Sequence[str] = ("",)
) -> DataFrame:
    """Read a table directory as stored, including its internal partition and overflow columns."""
    internal_columns = [
        *map(_in_full, _text_partition_columns(table)),
        *table.derived,
        *[BATCH_COLUMN] * table.in_batches,
    ]
    reader = spark.read.schema(
        table.with_columns(dict.fromkeys(internal_columns, "string")).schema
    )
    return reader.option("basePath", path).parquet(
        *(f"{path}/{subdir}" for subdir in inside)
    )


def select_table_columns(table: Table, df: DataFrame, path: str) -> DataFrame:
    """Select the table's columns from a ``scan`` result, restoring overflowed partition values."""
    for name in _text_partition_columns(table):
        parent_glob = "*/" * table.partition_by.index(name)
        # Coalesce only if an overflow partition exists, since it prevents pruning on this column.
        if Folder(df.sparkSession, path).last_name(
            f"{parent_glob}{name}={_OVERFLOW_PARTITION}"
        ):
            df = df.withColumn(name, coalesce(_in_full(name), name))
    return df.select(*table.columns)


def touched_partitions(
    table: Table, outgoing: DataFrame, incoming: DataFrame
) -> dict[int, bool]:
    """Map the hash of each affected partition to whether it has incoming rows.

    A hash collision only causes an extra partition to be rewritten.
    """
    deletes_df, inserts_df = (
        _with_partition_columns(table, df).select(
            _partition_hash(table).alias("partition"), lit(is_incoming).alias("gains")
        )
        for df, is_incoming in ((outgoing, False), (incoming, True))
    )
    return dict(
        deletes_df.union(inserts_df)
        .groupBy("partition")
        .agg(bool_or("gains"))
        .collect()
    )


def partition_filter(table: Table, hashes: Collection[int]) -> Column:
    """Build a partition pruning filter from hashes returned by ``touched_partitions``."""
    return _partition_hash(table).isin(list(hashes))


def partition_folder(table: Table) -> Column:
    """Return a scanned row's URI-encoded batch directory, or partition directory if unbatched."""
    if table.in_batches:
        return concat(lit(f"{BATCH_COLUMN}="), BATCH_COLUMN)
    depth = len(table.partition_by)
    return substring_index(
        substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
    )


def _write_parquet(table: Table, rows: DataFrame, path: str) -> None:
    writer = rows.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.partitionBy(*table.partition_by).parquet(path, compression=CODEC)


def _partition_hash(table: Table) -> Column:
    return xxhash64(lit(table.name), *table.partition_by)


def _with_partition_columns(table: Table, rows: DataFrame) -> DataFrame:
    columns = {
        name: expr(expression).cast("string")
        for name, expression in table.derived.items()
    }
    for name in _text_partition_columns(table):
        value = col(name)
        is_overflow = (octet_length(value) > _MAX_PARTITION_VALUE_BYTES) | value.isin(
            *_NULL_PARTITION_VALUES
        )
        columns[name] = when(is_overflow, _OVERFLOW_PARTITION).otherwise(value)
        columns[_in_full(name)] = when(is_overflow, value)
    return rows.withColumns(columns)


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Co-locate each partition's rows, splitting skewed partitions across several tasks."""
    if table.layer == "quarantine":
        # Each task rejects only a few rows, so rebalance to avoid one small file per task.
        return rows.hint("rebalance")
    if not table.cluster_by:
        return rows
    sort_columns = _sort_columns(table)
    if table.day_column:
        # Rebalancing by size alone can leave one task writing hundreds of daily partitions.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(num_partitions, *sort_columns)
    else:
        rows = rows.hint("rebalance", *table.partition_by)
    return rows.sortWithinPartitions(*sort_columns)


def _sort_columns(table: Table) -> list[str]:
    return list(dict.fromkeys((*table.partition_by, *table.cluster_by)))


def _text_partition_columns(table: Table) -> list[str]:
    """Return the free-text partition columns. Batched tables use only validated timestamps."""
    names = () if table.in_batches else table.partition_by
    return [name for name in names if table.columns.get(name) == "string"]


def _in_full(name: str) -> str:
    return f"{name}_in_full"
