"""File-based ingestion into Bronze, for sources that export files and cannot be queried."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from patronage.sources.bronze import checked_stamp
from patronage.sources.lake import Lake
from patronage.streaming.runner import start_stream
from patronage.tables import Table


def ingest_available(
    lake: Lake, table: Table, stream_df: DataFrame, pulled_at: str
) -> StreamingQuery:
    """Append all unprocessed raw rows to Bronze exactly once, then stop."""
    pull_timestamp = lit(checked_stamp(pulled_at))

    def append_batch(batch_df: DataFrame, batch: str) -> None:
        lake.append(table, batch_df.withColumn("pulled_at", pull_timestamp), batch)

    return start_stream(lake, f"ingest_{table.name}", stream_df, append_batch)
