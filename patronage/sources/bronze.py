"""The Bronze layer: raw pulls and the watermarks that track ingestion progress.

A lake can be bootstrapped from an *archive*: a folder of historical pulls with one Parquet table
per Bronze table, named ``<table>.parquet``, and optional watermarks in
``watermark_manifest.parquet``. The archive is read in place and never modified; new pulls are
written to the lake.
"""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object, unix_micros

from patronage.functions.parsing import parse_time
from patronage.operators.keys import union_widening
from patronage.sources.files import Folder
from patronage.sources.lake import Lake
from patronage.sources.scratch import scratch_folder
from patronage.tables import Table

# The pull timestamp format, the watermark before a table's first pull, and its JSON field name.
PULL_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S"
INITIAL_WATERMARK = datetime(2020, 1, 1, tzinfo=UTC)
WATERMARK_FIELD = "last_watermark"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def register_archive(lake: Lake, folder: str) -> None:
    """Register an archive as the lake's initial Bronze data, without copying it."""
    if not Folder(lake.spark, str(folder)).exists():
        raise FileNotFoundError(f"no such folder: {folder}")
    lake.journal("archive").add({"folder": str(folder).rstrip("/")})


def create_sandbox(spark: SparkSession, archive: str) -> Lake:
    """Create a temporary lake backed by an archive, to run jobs without touching live tables."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    register_archive(lake, archive)
    return lake


def archive_path(lake: Lake, table_name: str) -> str | None:
    """Return a table's path in the registered archive, or else in the base folder if present."""
    archive_folder = lake.journal("archive").latest().get("folder")
    path = f"{archive_folder or lake.base}/{table_name}.parquet"
    return path if archive_folder or Folder(lake.spark, path).exists() else None


def read_bronze(lake: Lake, table: Table) -> DataFrame:
    """Read a table's pulls from the archive and lake. Columns whose type changed become strings."""
    path = archive_path(lake, table.name)
    if not path:
        return lake.read(table)
    archived = _drop_excluded_pulls(
        lake, lake.spark.read.schema(table.schema).parquet(path)
    )
    return (
        union_widening([archived, lake.read(table)]) if lake.exists(table) else archived
    )


def exclude_pulls_from(lake: Lake, tables: Iterable[Table], cutoff: str) -> None:
    """Exclude pulls at or after ``cutoff`` from reads. Earlier pulls and archive files are kept."""
    journal = lake.journal("archive")
    end = min(checked_stamp(cutoff), journal.latest().get("end", cutoff))
    if end != journal.latest().get("end"):
        journal.add(journal.latest() | {"end": end})
    for table in tables:
        lake.drop_batches(table, col("pulled_at") >= cutoff)


def stream_bronze(lake: Lake, table: Table) -> DataFrame:
    """Return a streaming DataFrame of a table's archived pulls and all pulls added to the lake."""
    pulls = lake.stream(table)
    if path := archive_path(lake, table.name):
        # Use a glob pattern so that the path can be either a single file or a folder.
        archived = lake.spark.readStream.schema(table.schema).parquet(f"{path}*")
        return pulls.unionByName(_drop_excluded_pulls(lake, archived))
    return pulls


def latest_pull(pulls: DataFrame) -> DataFrame:
    """Return the latest pull of a table that is ingested as full snapshots."""
    return pulls.filter(col("pulled_at") == pulls.select(F.max("pulled_at")).scalar())


def checked_stamp(pulled_at: str) -> str:
    """Validate and return a pull timestamp, which must sort chronologically as a string."""
    if (
        datetime.strptime(pulled_at, PULL_TIMESTAMP_FORMAT).strftime(
            PULL_TIMESTAMP_FORMAT
        )
        != pulled_at
    ):
        raise ValueError(
            f"a pull stamp has the form yyyyMMddTHHmmss, not {pulled_at!r}"
        )
    return pulled_at


def read_watermark(lake: Lake, table: Table) -> datetime:
    """Return the last saved watermark, falling back to the archive, then ``INITIAL_WATERMARK``."""
    if entry := lake.journal(f"marks/{table.name}").latest():
        return datetime.fromisoformat(entry[WATERMARK_FIELD])
    return _read_archived_watermark(lake, table) or INITIAL_WATERMARK


def advance_watermark(lake: Lake, table: Table, pull: DataFrame, column: str) -> None:
    """Advance the watermark to the latest timestamp in a stored pull. It never moves backwards."""
    max_timestamp = _max_timestamp(pull, col(column))
    if max_timestamp and max_timestamp > read_watermark(lake, table):
        lake.journal(f"marks/{table.name}").add(
            {WATERMARK_FIELD: max_timestamp.isoformat()}
        )


def reset_watermark(lake: Lake, table: Table, df: DataFrame, column: str) -> None:
    """Set the watermark to the latest timestamp in ``df``, or ``INITIAL_WATERMARK`` if it has none.

    This may move the watermark backwards.
    """
    watermark = _max_timestamp(df, col(column)) or INITIAL_WATERMARK
    lake.journal(f"marks/{table.name}").add({WATERMARK_FIELD: watermark.isoformat()})


def _drop_excluded_pulls(lake: Lake, archived: DataFrame) -> DataFrame:
    cutoff = lake.journal("archive").latest().get("end")
    return archived.filter(col("pulled_at") < cutoff) if cutoff else archived


def _read_archived_watermark(lake: Lake, table: Table) -> datetime | None:
    path = archive_path(lake, "watermark_manifest")
    if not path or not Folder(lake.spark, path).exists():
        return None
    manifest = lake.spark.read.schema("table_name string, body string").parquet(path)
    table_entries = manifest.filter(col("table_name") == table.name)
    return _max_timestamp(
        table_entries, get_json_object("body", f"$.{WATERMARK_FIELD}")
    )


def _max_timestamp(df: DataFrame, raw_timestamp: Column) -> datetime | None:
    # Collect as epoch microseconds, since PySpark converts timestamps to the driver's time zone.
    micros = df.agg(F.max(unix_micros(parse_time(raw_timestamp)))).first()[0]
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)
