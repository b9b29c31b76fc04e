"""Run batch functions on executors and join their results back to the documents."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    count,
    inline,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.llm.arrays import run_offsets
from patronage.session import preferring, set_if_unset
from patronage.sources.files import Folder
from patronage.sources.scratch import materialize, scratch_folder

# Return type of a batch function: one array or list per output column.
Columns = Mapping[str, pa.Array | np.ndarray | list]

# The key includes a text hash to distinguish rows that share an id.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Batch functions need roughly a dozen times their input size for temporary arrays.
SLICE_BYTES = 1 << 20
_ARROW_BATCH_BYTES = 4 << 20
_COALESCE_TARGET_ROWS = 1 << 20
_ONLY, _FIRST, _LATER = range(3)

_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size."""
    set_if_unset(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_ARROW_BATCH_BYTES)
    )
    sc = spark.sparkContext
    # A package imported from an archive was already distributed with --py-files.
    if sc in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    folder = scratch_folder(spark, "code")
    name = f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
    Folder(spark, folder).create_file(name, buffer.getvalue())
    sc.addPyFile(f"{folder}/{name}")
    _prepared_contexts.add(sc)


def text_column(name: str = "text") -> Column:
    """Return a text column as non-null, valid UTF-8, as batch functions expect."""
    return make_valid_utf8(coalesce(F.col(name).cast("string"), lit("")))


def document_key_columns() -> list[Column]:
    """Derive the ``DOCUMENT_KEY`` columns from ``doc_id`` and ``text``."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def batch_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create a struct-valued UDF from a function that maps Arrow arrays to one result per row."""
    prepare_workers(spark)
    arrow_schema = to_pyarrow_schema(schema)

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[start:end] for column in columns))
            for start, end in _slice_bounds(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    return arrow_udf(evaluate, StructType.fromDDL(schema))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    Expanding the struct with a generator stops Spark from re-evaluating it for a downstream filter.
    """
    fields = inline(array(struct))
    new_columns = {name.lower() for name in df.select(fields).columns}
    passthrough_columns = (
        name for name in df.columns if name.lower() not in new_columns
    )
    return df.select(*map(quoted, passthrough_columns), fields)


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each batch slice to any number of output rows. ``df`` must have a ``text`` column."""
    return df.mapInArrow(
        _make_slice_mapper(df.sparkSession, func, schema, slice_bytes), schema
    )


def map_and_keep_duplicate_keys(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like ``map_batches``, but keep only output rows whose ``key`` occurs more than once overall.

    Duplicates are found with a single shuffle and sort by key. A key that repeats within a task is
    already known to be a duplicate, so one row keeps the original key and the rest are salted with
    their ``doc_id`` for the shuffle. This prevents skew from hot keys.
    """
    map_slices = _make_slice_mapper(df.sparkSession, func, schema, SLICE_BYTES)
    # Sort for determinism, so that a retried task salts the same rows.
    flagged = df.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: map(
            _flag_duplicate_keys, _coalesce_batches(map_slices(batches))
        ),
        f"{schema}, seen tinyint",
    )
    seen, key = F.col("seen"), F.col("key")
    unsalted_key = key.bitwiseXOR(
        coalesce(when(seen == _LATER, F.col("doc_id")), lit(0))
    )
    return (
        flagged.withColumn("equals", count("*").over(Window.partitionBy(key)))
        .where((F.col("equals") > 1) | (seen != _ONLY))
        .withColumn("key", unsalted_key)
        .drop("equals", "seen")
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately clean up its upstream shuffle files."""
    cleanup_conf = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with preferring(df.sparkSession, cleanup_conf, "true"):
        return materialize(df)


def join_on_document_key(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join documents to ``results``, which has one row per ``DOCUMENT_KEY`` and one value column.

    Returns the joined DataFrame and the unique name generated for the value column.
    The results grow with the corpus, so they are broadcast only if the caller requests it.
    """
    aliases = {name: f"{name}_{uuid4().hex[:8]}" for name in results.columns}
    join_keys = [aliases[name] for name in DOCUMENT_KEY]
    (value_column,) = set(aliases.values()) - set(join_keys)
    condition = [
        col.eqNullSafe(F.col(key))
        for col, key in zip(document_key_columns(), join_keys)
    ]
    joined = documents.hint("merge").join(
        results.withColumnsRenamed(aliases), condition, how
    )
    return joined.drop(*join_keys), value_column


def to_pyarrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Cast a batch function's output to ``schema``, reinterpreting uint64 hashes as int64."""

    def convert(values: Sequence, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    arrays = [convert(columns[field.name], field.type) for field in schema]
    return pa.record_batch(arrays, schema=schema)


def _make_slice_mapper(
    spark: SparkSession, func: Callable, schema: str | StructType, slice_bytes: int
) -> Callable:
    prepare_workers(spark)
    arrow_schema = to_pyarrow_schema(schema)

    def map_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _slice_bounds(batch["text"], slice_bytes):
                yield to_record_batch(func(batch[start:end]), arrow_schema)

    return map_slices


def _slice_bounds(column: pa.Array, target_size: int) -> Iterable[tuple[int, int]]:
    """Return ranges of whole rows whose string or list lengths total about ``target_size``."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    lengths = length_func(column).fill_null(0).to_numpy().astype(np.int64)
    return pairwise(run_offsets((np.cumsum(lengths) - lengths) // target_size).tolist())


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _COALESCE_TARGET_ROWS:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def _flag_duplicate_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = batch["key"].to_numpy()
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    seen = np.full(len(keys), _LATER, np.int8)
    seen[order[offsets[:-1]]] = np.where(np.diff(offsets) > 1, _FIRST, _ONLY)
    salted_keys = keys ^ np.where(
        seen == _LATER, batch["doc_id"].fill_null(0).to_numpy(), 0
    )
    batch = batch.set_column(
        batch.schema.get_field_index("key"), "key", pa.array(salted_keys)
    )
    return batch.append_column("seen", pa.array(seen))
