"""Parquet tables at fixed paths, updated one whole partition at a time through staged writes.

Each table is a plain partitioned Parquet directory at ``<base>/<layer>/<table>``. See
``publishing`` for the commit protocol. A commit invalidates DataFrames previously read from the
table.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from patronage.operators.keys import KeySet, union_widening
from patronage.session import set_if_unset
from patronage.sources import layout
from patronage.sources.files import Folder, Journal
from patronage.sources.publishing import WORK_DIR, PublishedFolder
from patronage.tables import BATCH_COLUMN, Table

_BATCH_NAME = re.compile(r"[A-Za-z0-9_-]+")
_SCAN_CACHE_SIZE = 32
_WHOLE_TABLE = ("",)


class Lake:
    """Reads and writes the tables under a base path. Each table supports one writer at a time.

    Use ``read_only`` when another job may be writing to the lake.
    """

    def __init__(self, spark: SparkSession, base_path: str, read_only: bool = False):
        self.spark = spark
        self.base = str(base_path).rstrip("/")
        self._read_only = read_only
        # Table versions are immutable, so cache scans to avoid listing their files again.
        self._scan = lru_cache(_SCAN_CACHE_SIZE)(self._open)
        # By default, Spark starts one listing task per partition directory regardless of core count.
        set_if_unset(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            str(max(spark.sparkContext.defaultParallelism, 8)),
        )

    def folder(self, table: Table) -> str:
        return "/".join(filter(None, (self.base, table.layer, table.name)))

    def journal(self, name: str) -> Journal:
        """Return a journal of the lake's control records, such as high-water marks or run logs."""
        return Journal(self.spark, f"{self.base}/control/{name}")

    def exists(self, table: Table) -> bool:
        """Return whether the table has ever been published, even if empty."""
        return self.version(table) > 0

    def version(self, table: Table) -> int:
        """Return the number of commits to the table."""
        return self._log(table).length

    def properties(self, table: Table) -> dict:
        """Return the table properties, which persist across commits until overwritten."""
        return self._log(table).latest().get("properties", {})

    def create(self, table: Table, properties: Mapping | None = None) -> None:
        """Create an empty table if it does not exist."""
        if not (log := self._log(table)).length:
            self._publish(table, log, self._no_rows, properties)

    def read(self, table: Table) -> DataFrame:
        """Read the current table version, or return an empty DataFrame if there is none."""
        df = self._read(table, self._log(table), ["*"])
        return table.empty(self.spark) if df is None else df

    def read_batch(self, table: Table, batch: str) -> DataFrame | None:
        """Read the named batch, or return None if it does not exist."""
        return self._read(table, self._log(table), [_validate_batch(table, batch)])

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read the batches appended after the given table version."""
        log = self._log(table)
        batches = {commit["batch"] for commit in log.entries(after=version)} - {None}
        df = self._read(table, log, sorted(batches))
        return table.empty(self.spark) if df is None else df

    def stream(self, table: Table) -> DataFrame:
        """Stream the batches appended to a table, using its declared schema."""
        Folder(self.spark, self.folder(table)).create()
        # Streams match columns by position, so partition columns must come last, outermost first.
        dtypes = {**table.columns, BATCH_COLUMN: "string"}
        partition_columns = (BATCH_COLUMN, *table.partition_by)
        ordered_columns = (
            *(name for name in dtypes if name not in partition_columns),
            *partition_columns,
        )
        reader = self.spark.readStream.schema(
            ", ".join(f"{n} {dtypes[n]}" for n in ordered_columns)
        )
        return reader.parquet(self.folder(table)).select(*table.columns)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        batch: str | None = None,
        properties: Mapping | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table with ``df``, unless it already contains the named batch.

        Set ``arranged`` to skip the shuffle when each partition's rows are already in a few tasks.
        """
        if batch is None or self.read_batch(table, batch) is None:
            table = table.fitted_to(df)
            subdir = _batch_folder(batch or "full", 0) if table.in_batches else ""
            write_fn = partial(
                layout.write, table, df, inside=subdir, arranged=arranged
            )
            self._publish(table, self._log(table), write_fn, properties)

    def append(self, table: Table, df: DataFrame, batch: str) -> None:
        """Append a batch idempotently: do nothing if the batch name already exists."""
        if self.read_batch(table, batch) is None:
            table, log = table.fitted_to(df), self._log(table)
            schemas = _read_schemas(log)
            schemas += [] if table.columns in schemas else [table.columns]
            subdir = _batch_folder(batch, schemas.index(table.columns))
            write_fn = partial(layout.write, table, df, inside=subdir)
            self._publish(table, log, write_fn, depth=1, schemas=schemas, batch=batch)

    def drop_batches(self, table: Table, condition: Column) -> None:
        """Drop every batch with a row matching the condition, allowing its name to be reused."""
        log = self._log(table)
        if dirs_to_drop := self._folders(table, log, condition):
            schemas = _read_schemas(log)
            self._publish(
                table,
                log,
                self._no_rows,
                depth=1,
                emptied=dirs_to_drop,
                schemas=schemas,
            )

    def replace_partitions(
        self, table: Table, condition: Column, df: DataFrame, arranged: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others matching the condition."""
        log = self._log(table)
        dirs_to_drop = self._folders(table, log, condition)
        write_fn = partial(layout.write, table, df, arranged=arranged)
        self._publish(
            table, log, write_fn, depth=len(table.partition_by), emptied=dirs_to_drop
        )

    def replace_where(self, table: Table, condition: Column, df: DataFrame) -> None:
        """Replace the rows matching the condition with ``df``, which is evaluated twice."""
        deletes_df = self.read(table).filter(condition)
        self._rewrite(
            table,
            deletes_df,
            lambda existing_df: existing_df.filter(~condition.eqNullSafe(True)),
            df,
        )

    def replace_keys(
        self,
        table: Table,
        keys: KeySet,
        df: DataFrame,
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Replace the rows matching ``keys`` with ``df``, which is evaluated twice.

        If the rows to delete are known, pass them as ``deletes_df`` to avoid scanning for their
        partitions. Those partitions are then shuffled only once, even if the key set is too large
        to broadcast.
        """
        if deletes_df is None:
            self._rewrite(table, keys.matching(self.read(table)), keys.others, df)
        else:
            use_merge = table.key and self.exists(table) and not keys.is_small
            self._rewrite(table, deletes_df, None if use_merge else keys.others, df)

    def superseded(self) -> list[str]:
        """List superseded and orphaned output directories. Call only while no job is writing."""
        return Folder(self.spark, self.base).matches(
            f"*/{WORK_DIR}/*/{{staged,superseded}}-*"
        )

    def _rewrite(
        self,
        table: Table,
        deletes_df: DataFrame,
        filter_retained: Callable[[DataFrame], DataFrame] | None,
        df: DataFrame,
    ) -> None:
        """Rewrite the partitions with deleted or inserted rows, leaving the others untouched.

        ``filter_retained`` selects the existing rows to keep. If None, merge on the table's key.
        """
        log = self._log(table)
        if not log.length:
            self.replace(table, df)
            return
        (stored_table,), df = _table_schema_versions(table, log), table.fitted_to(
            df
        ).conform(df)
        if not (
            affected_partitions := layout.touched_partitions(table, deletes_df, df)
        ):
            return
        existing_df = self._scan(stored_table, log.length, _WHOLE_TABLE)
        # Existing files cannot be read with a different type, so a type change forces a full rewrite.
        stored_types = stored_table.columns
        is_compatible = all(
            stored_types.get(name) in (None, dtype, "string")
            for name, dtype in df.dtypes
        )
        depth = len(table.partition_by) if is_compatible else 0
        dirs_to_drop = []
        if depth:
            existing_df = existing_df.filter(
                layout.partition_filter(table, affected_partitions)
            )
            if delete_only := [
                partition
                for partition, has_inserts in affected_partitions.items()
                if not has_inserts
            ]:
                dirs_to_drop = self._folders(
                    table, log, layout.partition_filter(table, delete_only)
                )
        existing_df = layout.select_table_columns(
            stored_table, existing_df, self.folder(table)
        )
        table = table.fitted_to(union_widening([existing_df, df]))
        if filter_retained:
            write_fn = partial(
                layout.write, table, union_widening([filter_retained(existing_df), df])
            )
        elif existing_df.isEmpty():
            write_fn = partial(
                layout.write, table, union_widening([existing_df.limit(0), df])
            )
        else:
            write_fn = partial(layout.write_merged, table, existing_df, deletes_df, df)
        self._publish(table, log, write_fn, depth=depth, emptied=dirs_to_drop)

    def _folders(self, table: Table, log: Journal, condition: Column) -> list[str]:
        """List the batch directories (partition directories if unbatched) with matching rows."""
        dir_column = layout.partition_folder(table)
        scans = self._scans(table, log, ["*"])
        matches = (
            df.filter(condition).select(dir_column).distinct().collect()
            for _, df in scans
        )
        return [unquote(name) for rows in matches for (name,) in rows]

    def _read(
        self, table: Table, log: Journal, batches: Iterable[str]
    ) -> DataFrame | None:
        path = self.folder(table)
        dfs = [
            layout.select_table_columns(*scan, path)
            for scan in self._scans(table, log, batches)
        ]
        return union_widening(dfs) if dfs else None

    def _scans(
        self, table: Table, log: Journal, batches: Iterable[str]
    ) -> Iterator[tuple[Table, DataFrame]]:
        """Yield one scan per schema version used by the table or the selected batches."""
        root = Folder(self.spark, self.folder(table))
        for schema_version, stored_table in enumerate(
            _table_schema_versions(table, log)
        ):
            patterns = (_batch_folder(batch, schema_version) for batch in batches)
            if subdirs := (
                tuple(filter(root.last_name, patterns))
                if table.in_batches
                else _WHOLE_TABLE
            ):
                yield stored_table, self._scan(stored_table, log.length, subdirs)

    def _open(self, table: Table, _version: int, subdirs: tuple[str, ...]) -> DataFrame:
        return layout.scan(self.spark, table, self.folder(table), subdirs)

    def _no_rows(self, path: str) -> None:
        Folder(self.spark, path).create()

    def _log(self, table: Table) -> Journal:
        return PublishedFolder(
            self.spark, self.folder(table), not self._read_only
        ).log()

    def _publish(
        self,
        table: Table,
        log: Journal,
        write_fn: Callable[[str], None],
        properties: Mapping | None = None,
        depth: int = 0,
        emptied: Iterable[str] = (),
        schemas: list | None = None,
        batch: str | None = None,
    ) -> None:
        if self._read_only:
            raise PermissionError(f"{self.base} was opened for reading only")
        metadata = {
            "schemas": schemas or [table.columns],
            "properties": properties or log.latest().get("properties", {}),
            "batch": batch,
        }
        PublishedFolder(self.spark, self.folder(table)).publish(
            log, write_fn, metadata, depth, emptied
        )


def _read_schemas(log: Journal) -> list[dict[str, str]]:
    return list(log.latest().get("schemas", ()))


def _table_schema_versions(table: Table, log: Journal) -> list[Table]:
    """Return a table definition per stored schema version. These differ only for open tables."""
    return [
        table.with_columns(columns) if table.is_open else table
        for columns in _read_schemas(log)
    ]


def _batch_folder(batch: str, schema_version: int) -> str:
    return f"{BATCH_COLUMN}={batch}.{schema_version}"


def _validate_batch(table: Table, batch: str) -> str:
    if not table.in_batches:
        raise ValueError(f"{table.name} is not stored in batches")
    if not _BATCH_NAME.fullmatch(batch):
        raise ValueError(
            f"a batch name has only letters, digits, '_' and '-', not {batch!r}"
        )
    return batch
