"""Test shard balance, slot assignment and limits on data movement when the topology changes."""

from collections import Counter, defaultdict
from dataclasses import replace
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit, when

from patronage.llm.queries import document_shards
from patronage.llm.sharding import Shard, Topology, assign_shards, write_shards
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.plans import shuffle_sizes

NUM_KEYS = 40_000
REGULAR_TOPOLOGY = Topology.regular(16)


def count_shard_moves(spark, before: Topology, after: Topology) -> Counter:
    key = col("id")
    assignments_df = (
        spark.range(NUM_KEYS)
        .select(before.shard_of(key), after.shard_of(key))
        .toDF("old", "new")
    )
    return Counter(values(assignments_df.filter("old <> new")))


def assert_contiguous_slots(shards_and_slots) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in shards_and_slots:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_specs = [
        ("east", "a", 1),
        ("east", "a", 3),
        ("east", "b", 2),
        ("west", "a", 4),
    ]
    topology = Topology(
        tuple(Shard(shard_id, *spec) for shard_id, spec in enumerate(shard_specs))
    )
    counts = dict(
        values(
            spark.range(NUM_KEYS)
            .groupBy(topology.shard_of(col("id")).alias("s"))
            .count()
        )
    )
    assert counts == pytest.approx({0: 4000, 1: 12_000, 2: 8000, 3: 16_000}, rel=0.05)


def test_adding_region_moves_only_its_share_of_keys(spark):
    moves = count_shard_moves(spark, REGULAR_TOPOLOGY, Topology.regular(17))
    assert {new for _, new in moves} == {16}
    assert moves.total() == pytest.approx(NUM_KEYS / 17, rel=0.08)


def test_documents_move_only_into_subtrees_that_gained_weight(spark):
    reweighted = Topology(
        (replace(REGULAR_TOPOLOGY.shards[0], weight=3), *REGULAR_TOPOLOGY.shards[1:])
    )
    for old, new in count_shard_moves(spark, REGULAR_TOPOLOGY, reweighted):
        levels = zip(
            *(REGULAR_TOPOLOGY.shards[shard_id].path for shard_id in (old, new, 0))
        )
        assert next(
            target == upweighted
            for source, target, upweighted in levels
            if source != target
        )


def test_pinned_rack_weight_limits_rebalancing_to_that_rack(spark):
    expanded_shards = (*REGULAR_TOPOLOGY.shards, Shard(16, "region-0", "rack-1"))
    moves = count_shard_moves(
        spark,
        REGULAR_TOPOLOGY,
        Topology(expanded_shards, pinned={("region-0", "rack-1"): 4}),
    )
    assert set(moves) == {(old, 16) for old in range(4, 8)}


def test_manifest_handles_edge_case_texts(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 30
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    manifest = collect_by_id(document_shards(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row = manifest[doc_id]
        assert row["size"] == len((text or "").encode()) + 1
        assert row["text_crc32"] == crc32((text or "").encode())
        assert row["grown_shard"] in (row["shard"], 16) and 0 <= row["shard"] < 16
    assert_contiguous_slots((row["shard"], row["slot"]) for row in manifest.values())


def test_slots_are_partition_independent_with_edge_case_ids_and_conflicting_columns(
    spark,
):
    rows = [
        (None, "a"),
        (None, None),
        (4, "b"),
        (4, "b"),
        (4, "c"),
        *((n, "d") for n in range(99)),
    ]
    conflicting_cols = {
        name: lit("own") for name in ("slot", "shard", "piece", "count")
    }
    single_partition_df, multi_partition_df = (
        assign_shards(
            documents(spark, rows, num_partitions).withColumns(conflicting_cols),
            Topology.regular(3),
        )
        for num_partitions in (1, 5)
    )
    assert values(single_partition_df) == values(
        multi_partition_df
    ) and single_partition_df.count() == len(rows)
    assert_contiguous_slots(values(single_partition_df, "shard", "slot"))
    assert assign_shards(documents(spark, []), REGULAR_TOPOLOGY).count() == 0


def test_slot_assignment_spreads_hot_key_across_tasks(spark):
    source = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("source")
    skewed_df = spark.range(NUM_KEYS).select(
        col("id").alias("doc_id"), source, lit("t").alias("text")
    )
    partition_sizes = max(
        shuffle_sizes(assign_shards(skewed_df, REGULAR_TOPOLOGY, key="source")), key=sum
    )
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / len(partition_sizes)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, map(str, range(50))), Topology.regular(2)
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    part_df = spark.read.parquet(str(tmp_path / "shards/shard=1/part=1"))
    assert [row.slot for row in part_df.collect()] == list(range(10, 20))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 50


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "r", "a", 0),), (Shard(0, "r", "a"),) * 2]
)
def test_rejects_invalid_topology(shards):
    with pytest.raises(ValueError):
        Topology(shards)
