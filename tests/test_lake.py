"""Tests for read consistency of lake tables after writes, retries and failures."""

from dataclasses import replace
from itertools import count
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error

from patronage.operators.keys import KeySet
from patronage.sources import publishing
from patronage.sources.files import ConcurrentWriteError, Folder
from patronage.sources.lake import Lake
from patronage.sources.scratch import materialize, scratch_folder
from patronage.tables import Table
from tests.comparing import values

SHOPS = Table(
    "gold",
    "shops",
    {"shop": "string", "number": "int"},
    key=("number",),
    partition_by=("shop",),
    cluster_by=("number",),
)
DELIVERIES = replace(SHOPS, in_batches=True, is_open=True)


def shops(spark, *rows):
    return SHOPS.literal(spark, rows) if rows else SHOPS.empty(spark)


def read_with_plain_spark(lake) -> list[tuple]:
    df = lake.spark.read.schema(SHOPS.schema).parquet(lake.folder(SHOPS))
    return values(df, *SHOPS.columns)


def test_missing_table_reads_as_empty_with_declared_schema(lake):
    assert not lake.exists(SHOPS)
    assert (lake.read(SHOPS).dtypes, lake.read(SHOPS).count()) == (
        list(SHOPS.columns.items()),
        0,
    )
    lake.create(SHOPS)
    assert lake.exists(SHOPS) and read_with_plain_spark(lake) == []


def test_partition_values_round_trip_through_writes_and_rewrites(spark, tmp_path):
    lake = Lake(spark, tmp_path / "a lake")
    names = [
        "000007",
        "7",
        " 7 ",
        "1e3",
        "a/b=%2F *",
        "[x]{y}?",
        "_hidden",
        "a+b:c",
        "é店",
        None,
    ]
    names += ["", "__HIVE_DEFAULT_PARTITION__", "~overflow", "9" * 300, "/" * 100]
    rows = [(name, number) for number, name in enumerate(names * 2)]
    lake.replace(SHOPS, shops(spark, *rows))
    assert set(values(lake.read(SHOPS))) == set(rows)
    lake.replace_where(SHOPS, col("number") < len(names), shops(spark))
    assert set(values(lake.read(SHOPS))) == set(rows[len(names) :])
    lake.replace_where(SHOPS, col("number") > len(names), shops(spark))
    assert read_with_plain_spark(lake) == [rows[len(names)]]


def test_plain_spark_reads_last_committed_version_after_failed_write(spark, lake):
    lake.replace(SHOPS, shops(spark, ("a", 1), ("b", 2)))
    lake.replace(
        SHOPS, lake.read(SHOPS).filter("shop = 'a'").withColumn("number", lit(3))
    )
    failing_df = shops(spark, ("b", 2)).withColumn("number", raise_error("out of disk"))
    with pytest.raises(Exception, match="out of disk"):
        lake.replace(SHOPS, failing_df)
    assert read_with_plain_spark(lake) == values(lake.read(SHOPS)) == [("a", 3)]
    assert lake.superseded() == []


def test_superseded_output_from_previous_run_is_retained(spark, lake, monkeypatch):
    lake.replace(SHOPS, shops(spark, ("a", 1), ("b", 2)))
    monkeypatch.setattr(publishing, "_THIS_RUN", "a later run")
    lake.replace_partitions(SHOPS, lit(False), shops(spark, ("a", 3)))
    for number in (4, 5):
        lake.replace(SHOPS, shops(spark, ("a", number)))
    reader = spark.read.option("recursiveFileLookup", "true")
    assert values(reader.parquet(*lake.superseded()), "number") == [1, 2, 3]
    assert read_with_plain_spark(lake) == [("a", 5)]


@pytest.mark.parametrize("renames_done", range(5))
def test_publish_interrupted_between_renames_is_rolled_forward(
    spark, lake, monkeypatch, renames_done
):
    original_move = Folder.move
    rename_counter = count()

    def flaky_move(*args):
        if next(rename_counter) == renames_done:
            raise OSError("power cut")
        original_move(*args)

    lake.replace(SHOPS, shops(spark, ("a", 1), ("b", 2), ("c", 3)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", flaky_move)
        lake.replace_partitions(
            SHOPS, col("shop") < "c", shops(spark, ("b", 4), ("d", 5))
        )
    with pytest.raises(publishing.IncompletePublishError):
        Lake(spark, lake.base, read_only=True).read(SHOPS)
    assert values(Lake(spark, lake.base).read(SHOPS)) == [("b", 4), ("c", 3), ("d", 5)]


def test_retried_tasks_write_each_row_exactly_once(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = Table("gold", "numbers", {"id": "bigint"})
    lake.replace(
        table,
        spark.range(0, 1000, numPartitions=2).mapInArrow(
            fail_first_attempt, "id bigint"
        ),
    )
    assert values(lake.read(table), "id") == list(range(1000))


def test_append_is_idempotent_until_batch_is_dropped(spark, lake):
    for batch_id, number in [("b1", 1), ("b10", 10), ("b1", 99)]:
        lake.append(DELIVERIES, shops(spark, ("a", number)), batch_id)
    assert values(lake.read(DELIVERIES), "number") == [1, 10]
    assert values(lake.read_batch(DELIVERIES, "b1"), "number") == [1]
    assert values(lake.read_since(DELIVERIES, 1), "number") == [10]
    assert lake.read_batch(DELIVERIES, "b") is None
    lake.drop_batches(DELIVERIES, col("number") == 1)
    lake.append(DELIVERIES, shops(spark, ("a", 2)).withColumn("van", lit("red")), "b1")
    assert values(lake.read(DELIVERIES)) == [("a", 2, "red"), ("a", 10, None)]


def test_append_rejects_path_traversal_in_batch_name(spark, lake):
    with pytest.raises(ValueError, match="batch name"):
        lake.append(DELIVERIES, shops(spark), "../elsewhere")


def test_replace_keys_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, lake
):
    lake.replace(SHOPS, shops(spark, ("a", 1), ("b", 2), ("b", 3), ("c", 4), ("d", 5)))
    unaffected_files = {
        file for file in lake.read(SHOPS).inputFiles() if "shop=c" in file
    }
    updates_df = shops(spark, ("d", 1), ("d", 2))
    for _ in range(2):
        lake.replace_keys(SHOPS, KeySet(updates_df.select("number")), updates_df)
        assert read_with_plain_spark(lake) == [
            ("b", 3),
            ("c", 4),
            ("d", 1),
            ("d", 2),
            ("d", 5),
        ]
        files = set(lake.read(SHOPS).inputFiles())
        assert unaffected_files < files and len(files) == 3


def test_replace_where_keeps_rows_when_predicate_is_null(spark, lake):
    lake.replace(SHOPS, shops(spark, ("a", 1), ("a", None)))
    lake.replace_where(SHOPS, col("number") == 1, shops(spark, ("a", 2)))
    assert values(lake.read(SHOPS), "number") == [2, None]


def test_second_concurrent_journal_writer_fails(lake):
    first_writer = lake.journal("marks")
    second_writer = lake.journal("marks")
    first_writer.add({"writer": 1})
    with pytest.raises(ConcurrentWriteError):
        second_writer.add({"writer": 2})
    assert lake.journal("marks").entries() == [{"writer": 1}]


def test_journal_returns_latest_entry_after_each_append(lake):
    for number in range(18):
        lake.journal("long").add({"number": number})
        assert lake.journal("long").latest() == {"number": number}


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = [urlparse(file).path for file in materialize(spark.range(3)).inputFiles()]
    assert files and all(
        file.startswith(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=fake_context), "table")
