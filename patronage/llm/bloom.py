"""A Bloom filter cascade for exact membership tests over a known universe (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first filter's false positives among
the universe's other keys, the third holds the second's false positives among the members, and so on
until there are none. A key is a member if it passes an odd number of filters. The cascade uses a
few bytes per member regardless of key length, so it can be broadcast where a join is impractical.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, concat, pmod, xxhash64

from patronage.llm.arrays import to_list_array, mix64, lengths_to_offsets
from patronage.llm.execution import Columns, batch_udf, checkpoint, map_batches
from patronage.llm.text import Texts
from patronage.operators.keys import join_null_safe

MAX_CASCADE_BYTES = 256 << 20
# With a trillion non-member keys, this many members use about half of MAX_CASCADE_BYTES.
KEYS_PER_CASCADE = 1 << 25


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. Each has its own seed, so hash collisions do not carry to the next."""

    words: np.ndarray
    probes: int
    seed: int

    def may_hold(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership, with possible false positives but no false negatives."""
        word_indices, bit_masks = _places(keys, len(self.words), self.probes, self.seed)
        return (self.words[word_indices] & bit_masks != 0).all(0)


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact only for keys in the universe it was built from."""

    levels: tuple[BloomFilter, ...]

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Return whether each key is a member."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.may_hold(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member


def with_matched_keys(
    df: DataFrame,
    keys: Column,
    members: DataFrame,
    universe: DataFrame,
    error_rate: float = 0.01,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> tuple[DataFrame, str]:
    """Add an array of each row's ``keys`` found in ``members``. All keys must be in the universe.

    Returns the DataFrame and the unique name generated for the new column. If there are more than
    ``keys_per_cascade`` members, they are hash-partitioned by key. Each partition gets its own
    cascade and its own pass over the data, so only one cascade is in memory at a time.
    """
    spark, members, universe = (
        df.sparkSession,
        members.toDF("key"),
        universe.toDF("key"),
    )
    num_partitions = max(ceil(members.count() / keys_per_cascade), 1)
    output_col = f"listed_{uuid4().hex[:8]}"
    df = df.withColumn(output_col, array().cast("array<string>"))
    for partition_id in range(num_partitions):
        in_partition = _in_hash_partition(partition_id, num_partitions)
        partition_dfs = (
            table.filter(in_partition(col("key"))) for table in (members, universe)
        )
        cascade = spark.sparkContext.broadcast(
            build_cascade(*partition_dfs, error_rate)
        )
        matched_keys = _filter_keys_by_cascade(
            spark, F.filter(keys, in_partition), cascade
        )
        df = df.withColumn(output_col, concat(output_col, matched_keys))
        if partition_id < num_partitions - 1:
            df = checkpoint(df)
            cascade.destroy()
    return df, output_col


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    error_rate: float = 0.01,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomCascade:
    """Build a cascade from two DataFrames of one string column each, ignoring nulls and duplicates.

    The first level is sized to produce about as many false positives as it has members, so the
    cascade grows linearly with the members and only logarithmically with the universe. Later levels
    use ``error_rate``. Raises ``ValueError`` before building a level that would take the total size
    above ``max_bytes``.
    """
    included = checkpoint(members.toDF("text").dropna().distinct())
    candidates = checkpoint(universe.toDF("text").dropna().distinct())
    num_keys, levels = included.count(), []
    fp_rate = min(error_rate, num_keys / max(candidates.count(), 1))
    while num_keys:
        num_words = ceil(num_keys * -log(fp_rate) / log(2) ** 2 / 64)
        if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise ValueError(
                f"the cascade needs more than {max_bytes} bytes; split the list"
            )
        level = _build_bloom_filter(
            included, num_words, max(round(-log(fp_rate, 2)), 1), seed=len(levels)
        )
        false_positives = _apply_bloom_filter(candidates, level)
        if not levels:
            false_positives = join_null_safe(
                false_positives, included, ["text"], "left_anti"
            )
        levels.append(level)
        included, candidates = checkpoint(false_positives), included
        num_keys, fp_rate = included.count(), error_rate
    return BloomCascade(tuple(levels))


def _in_hash_partition(
    partition_id: int, num_partitions: int
) -> Callable[[Column], Column]:
    return lambda key: pmod(xxhash64(key), num_partitions) == partition_id


def _filter_keys_by_cascade(
    spark: SparkSession, keys: Column, cascade: Broadcast
) -> Column:
    def filter_batch(key_arrays: pa.ListArray) -> Columns:
        flat_keys = key_arrays.flatten()
        is_member = cascade.value.holds(flat_keys)
        offsets = lengths_to_offsets(key_arrays.value_lengths().fill_null(0).to_numpy())
        return {
            "listed": to_list_array(
                flat_keys.filter(is_member), lengths_to_offsets(is_member)[offsets]
            )
        }

    return batch_udf(spark, filter_batch, "listed array<string>", 1 << 16)(keys)[
        "listed"
    ]


def _build_bloom_filter(
    keys: DataFrame, num_words: int, num_probes: int, seed: int
) -> BloomFilter:
    """Build a Bloom filter on the executors, collecting only the aggregated words to the driver."""

    def compute_bit_masks(batch: pa.RecordBatch) -> Columns:
        word_indices, bit_masks = _places(batch["text"], num_words, num_probes, seed)
        return {"word": word_indices.ravel(), "bits": bit_masks.ravel()}

    masks_df = map_batches(keys, compute_bit_masks, "word int, bits long")
    nonzero_words = masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words.view(np.uint64), num_probes, seed)


def _apply_bloom_filter(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    spark = keys.sparkSession
    broadcast_filter = spark.sparkContext.broadcast(bloom_filter)
    membership_udf = batch_udf(
        spark,
        lambda text: {"passes": broadcast_filter.value.may_hold(text)},
        "passes boolean",
    )
    return keys.filter(membership_udf("text")["passes"])


def _places(
    keys: pa.Array, num_words: int, num_probes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and bit masks, with one row per probe and one column per key."""
    hashes = mix64(
        Texts(keys).whole().hashes(seed)
        + np.arange(num_probes, dtype=np.uint64)[:, None]
    )
    return ((hashes >> 6) % num_words).astype(np.intp), np.uint64(1) << (hashes & 63)
