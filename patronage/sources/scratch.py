"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.files import Folder
from patronage.sources.lake import Lake
from patronage.sources.layout import CODEC
from patronage.tables import Table


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the Spark application."""
    return Folder(spark, _shared_folder(spark)).create_temporary(f"patronage-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch storage so that repeated scans do not recompute it.

    Besides truncating lineage, Parquet gives the planner size statistics, so joins broadcast the
    result only if it really is small.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path, compression=CODEC)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize_as_table(table: Table, rows: DataFrame) -> DataFrame:
    """Write rows to scratch storage with a table's declared schema and layout, and read them back."""
    lake = Lake(rows.sparkSession, scratch_folder(rows.sparkSession, "lake"))
    lake.replace(table, rows)
    return lake.read(table)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()
