"""Shard documents by hierarchical weighted rendezvous hashing (as in CRUSH's straw2 buckets).

At each level (region, rack, shard), every child hashes the document's key and its own path to an
exponential draw with a rate equal to its weight, and the smallest draw is selected. Draws are
independent across nodes. When a weight changes, documents therefore move only into or out of that
node, never between its siblings.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from patronage.llm.execution import quoted

# Approximate total number of hash buckets used to assign slots. Their row counts are broadcast.
_PIECES = 1 << 16
_UNIFORM_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology, which receives documents in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, ...]:
        return self.region, self.rack, str(self.number)


@dataclass(frozen=True)
class Topology:
    """A hierarchy of regions, racks and shards.

    The weight of a region or rack is the sum of its children's, unless ``pinned`` overrides it for
    ``(region,)`` or ``(region, rack)``. Changes below a pinned node only rebalance its own subtree.
    """

    shards: tuple[Shard, ...]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self):
        weights = [*(shard.weight for shard in self.shards), *self.pinned.values()]
        if not self.shards or min(weights) <= 0:
            raise ValueError(
                "a topology needs a shard, and every weight must be positive"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be unique")

    @classmethod
    def regular(
        cls, n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
    ):
        """Build a topology of equally weighted shards, filling racks in order.

        When the last region is full, an added shard starts a new region, so documents move only
        to the new shard.
        """
        racks = (shard_id // shards_per_rack for shard_id in range(n_shards))
        return cls(
            tuple(
                Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
                for shard_id, rack in enumerate(racks)
            )
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Null is a valid key."""
        return self._descend(key, self.shards, 1)

    def _descend(self, key: Column, shards: Iterable[Shard], depth: int) -> Column:
        children = _group_by_ancestor(shards, depth)
        draws = (
            struct(
                (_exponential_draw(key, path) / self._weight(path, child_shards)).alias(
                    "time"
                ),
                lit(child_shards[0].number).alias("first_shard"),
            )
            for path, child_shards in children.items()
        )
        selected_child = array_min(array(*draws))["first_shard"]
        if depth == 3:
            return selected_child

        def descend_into_child(first_shard: Column) -> Column:
            return coalesce(
                *(
                    when(
                        first_shard == child_shards[0].number,
                        self._descend(key, child_shards, depth + 1),
                    )
                    for child_shards in children.values()
                )
            )

        # Bind the selection to a lambda variable so it is evaluated once, not once per child.
        return transform(array(selected_child), descend_into_child)[0]

    def _weight(self, path: tuple[str, ...], shards: list[Shard]) -> float:
        if len(path) == 3:
            return shards[0].weight
        children = _group_by_ancestor(shards, len(path) + 1)
        return self.pinned.get(path) or sum(
            self._weight(*child) for child in children.items()
        )


def assign_shards(
    documents: DataFrame, topology: Topology, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Add ``shard``, determined only by the key, and ``slot``, a gapless 0-based index within it.

    Slots are ordered by a hash of the id, which randomises each shard for training. Rows are
    numbered within range buckets of that hash, so no task processes a whole shard, even with a
    heavily skewed key. Rows with duplicate or null ids get adjacent slots, ordered by a hash of
    their ``content``.
    """
    buckets_per_shard = max(_PIECES // len(topology.shards), 2)
    sort_hash = xxhash64(col("doc_id").cast("long"), lit("slot"))
    bucket = shiftright(sort_hash, 64 - (buckets_per_shard.bit_length() - 1))
    sharded = documents.drop("slot").withColumn("shard", topology.shard_of(col(key)))

    bucket_counts = sharded.groupBy("shard", bucket.alias("piece")).count()
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("piece"))
    offset_struct = struct(
        "shard", "piece", (cumulative_count - col("count")).alias("first")
    )
    bucket_offsets = broadcast(bucket_counts.select(offset_struct.alias("slot")))
    join_condition = (col("shard") == col("slot.shard")) & (bucket == col("slot.piece"))
    joined = sharded.join(bucket_offsets, join_condition, "left")
    bucket_window = Window.partitionBy("shard", bucket).orderBy(
        sort_hash, xxhash64(content)
    )
    return joined.withColumn(
        "slot", col("slot.first") + row_number().over(bucket_window) - 1
    )


def write_shards(sharded: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet to a new folder, partitioned as ``shard=N/part=M`` and sorted by slot."""
    columns = (quoted(name) for name in sharded.columns if name.lower() != "part")
    with_part = sharded.select(
        *columns, floor(col("slot") / rows_per_file).alias("part")
    )
    ordered = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(folder)


def _group_by_ancestor(
    shards: Iterable[Shard], depth: int
) -> dict[tuple[str, ...], list[Shard]]:
    groups = {}
    for shard in shards:
        groups.setdefault(shard.path[:depth], []).append(shard)
    return groups


def _exponential_draw(key: Column, path: tuple[str, ...]) -> Column:
    """Hash the key and node path to a deterministic exponential draw with mean 1."""
    hashed = xxhash64(key.cast("string"), lit("\n".join(path)))
    return -log(
        (shiftrightunsigned(hashed, 64 - _UNIFORM_BITS) + 0.5) / 2**_UNIFORM_BITS
    )
