"""Pigeonhole candidate generation for a Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

The sizes of two similar sets bound the size of their symmetric difference. Sets are grouped into
size bands, and each band hash-partitions the shingle space into its own number of segments. An
inverted index stores every set under its subset in each segment and, for the first few segments,
under that subset's deletion neighbourhood (every variant with one shingle removed).

A set can probe a segment at two levels. Level 1 finds sets with an identical subset, and level 2
finds those that differ by one shingle. Each probe that misses a set proves one more difference,
so with k differences allowed, k + 1 probes find every match. There are always spare probes, so
each set skips those with the longest posting lists, such as boilerplate.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    dense_rank,
    desc,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from patronage.llm.arrays import (
    hash_pairs,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from patronage.llm.execution import Columns, checkpoint, map_and_keep_duplicate_keys
from patronage.llm.shingles import SimilarityRules, hashed_shingle_sets
from patronage.operators.keys import join_null_safe

# A deletion neighbourhood costs one index entry per shingle, while a plain segment costs only one.
NEIGHBOURHOOD_SEGMENTS = 4

# Entries far outnumber documents, so four of their fields are packed into one long: (shift, bits).
_BIT_FIELDS = {
    "deleted": (0, 1),
    "segment": (1, 28),
    "spare": (29, 28),
    "band": (57, 6),
}
_MAX_SET_SIZE = 2**31


def candidate_groups(
    texts: DataFrame, doc_ids: DataFrame, similarity: SimilarityRules
) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``probing`` rows for the documents in ``doc_ids``.

    Any two similar documents share a group in which at least one of them is probing. Probed posting
    lists with the same minimum id are merged into one group, so near duplicates, which share
    hundreds of lists, fall into a few groups and are never materialised as pairs.
    """
    entries = map_and_keep_duplicate_keys(
        texts, SizeBands(similarity).entries, "doc_id long, key long, packed long"
    )
    entries = checkpoint(
        join_null_safe(entries, doc_ids.select("doc_id"), ["doc_id"], "left_semi")
    )
    entries = entries.select("key", "doc_id", *map(_unpack_field, _BIT_FIELDS))
    posting_stats = entries.groupBy("key").agg(
        count_if(col("deleted") == 0).alias("subsets"),
        F.sum("deleted").alias("deletions"),
        F.min("doc_id").alias("group"),
    )
    posting_stats = posting_stats.filter("subsets > 0 AND subsets + deletions > 1")
    lookups = checkpoint(
        _prune_costly_lookups(
            _posting_list_lookups(
                join_null_safe(entries, posting_stats, ["key"], "inner")
            )
        )
    )
    probed_keys = lookups.select("key", "deleted", "group").distinct()
    matched_entries = join_null_safe(entries, probed_keys, ["key", "deleted"], "inner")
    return (
        lookups.select("group", "doc_id", lit(True).alias("probing"))
        .union(matched_entries.select("group", "doc_id", lit(False)))
        .groupBy("group", "doc_id")
        .agg(bool_or("probing").alias("probing"))
    )


@dataclass(frozen=True)
class SizeBands:
    """Set size bands and their index entries. A pair is matched in its smaller set's band."""

    similarity: SimilarityRules

    @cached_property
    def tops(self) -> np.ndarray:
        """Maximum set size of each band. Similar sets are at most one band apart."""
        numerator, denominator = self.similarity.ratio
        upper_bounds = [1]
        while (bound := upper_bounds[-1]) < _MAX_SET_SIZE:
            upper_bounds.append(
                max(bound + 1, bound * 3 // 2, bound * denominator // numerator)
            )
        return np.array(upper_bounds)

    @cached_property
    def segments(self) -> np.ndarray:
        """Number of segments in each band: enough for its largest pair, plus a few spares."""
        numerator, denominator = self.similarity.ratio
        max_differences = self.differences(
            self.tops, self.tops * denominator // numerator
        )
        return max_differences + 1 + (max_differences + 15) // 16

    def differences(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the maximum symmetric difference size for similar sets of the given sizes."""
        numerator, denominator = self.similarity.ratio
        return (
            (left_sizes + right_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def entries(self, batch: pa.RecordBatch) -> Columns:
        """Build each text's index entries in its own band, and the one below if it can match there."""
        rows, shingles = hashed_shingle_sets(
            batch["text"], self.similarity.shingle_words
        )
        sizes = np.bincount(rows, minlength=len(batch))
        numerator, denominator = self.similarity.ratio
        own_bands = np.searchsorted(self.tops, sizes)
        min_bands = np.searchsorted(self.tops * denominator, sizes * numerator)
        band_entries = (
            self._entries_in(own_bands, sizes > 0, sizes, rows, shingles),
            self._entries_in(min_bands, min_bands < own_bands, sizes, rows, shingles),
        )
        keys, entry_rows, packed = map(np.concatenate, zip(*band_entries))
        return {
            "key": keys,
            "doc_id": batch["doc_id"].take(entry_rows),
            "packed": packed,
        }

    def _entries_in(
        self,
        bands: np.ndarray,
        row_mask: np.ndarray,
        sizes: np.ndarray,
        rows: np.ndarray,
        shingles: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the keys, row indices and packed fields of the entries in the given bands.

        A subset's key is a sum of hashes, so deleting a shingle just subtracts its hash.
        """
        shingle_mask = row_mask[rows]
        rows = rows[shingle_mask]
        shingles = shingles[shingle_mask]
        n_segments = np.where(row_mask, self.segments[bands], 0)
        n_probes = n_segments + np.minimum(n_segments, NEIGHBOURHOOD_SEGMENTS)
        n_spare_probes = (
            n_probes - self.differences(np.minimum(sizes, self.tops[bands]), sizes) - 1
        )

        offsets = lengths_to_offsets(n_segments)
        entry_rows = parent_indices(offsets)
        segment_ids = concat_ranges(0, n_segments)
        fields = {
            "segment": segment_ids,
            "spare": n_spare_probes[entry_rows],
            "band": bands[entry_rows],
        }
        packed = sum(values << _BIT_FIELDS[name][0] for name, values in fields.items())

        shingle_segments = (shingles >> 32).astype(np.int64) * n_segments[rows] >> 32
        subset_indices = offsets[rows] + shingle_segments
        mixed_hashes = mix64(shingles)
        keys = hash_pairs(bands[entry_rows], segment_ids)
        np.add.at(keys, subset_indices, mixed_hashes)

        is_deletable = shingle_segments < NEIGHBOURHOOD_SEGMENTS
        deletion_subsets = subset_indices[is_deletable]
        return (
            np.append(keys, keys[deletion_subsets] - mixed_hashes[is_deletable]),
            np.append(entry_rows, entry_rows[deletion_subsets]),
            np.append(
                packed, packed[deletion_subsets] | 1 << _BIT_FIELDS["deleted"][0]
            ),
        )


def _unpack_field(name: str) -> Column:
    shift, bits = _BIT_FIELDS[name]
    return shiftright("packed", shift).bitwiseAND(2**bits - 1).alias(name)


def _posting_list_lookups(entries: DataFrame) -> DataFrame:
    """Return the posting lists that each probe would read, with their lengths as the cost.

    Probes that read no list have zero cost. Level 2 depends on level 1, so it is emitted whenever
    level 1 is.
    """
    subsets = col("subsets")
    deletions = col("deletions")
    is_subset = col("deleted") == 0

    def build_lookup(level: int, deleted: int, cost: Column) -> Column:
        fields = lit(level).alias("level"), lit(deleted).cast("long").alias("deleted")
        return struct(*fields, cost.alias("cost"))

    exact_lookup = build_lookup(1, 0, subsets - 1)
    superset_lookup = build_lookup(2, 1, deletions)
    lookups = (
        when(~is_subset, array(build_lookup(2, 0, subsets)))
        .when(
            col("segment") < NEIGHBOURHOOD_SEGMENTS,
            array(exact_lookup, superset_lookup),
        )
        .otherwise(array(exact_lookup))
    )
    return entries.select(
        "doc_id", "band", "spare", "segment", "key", "group", inline(lookups)
    )


def _prune_costly_lookups(lookups: DataFrame) -> DataFrame:
    """Drop each set's ``spare`` most expensive probes, and any lookups with nothing to read."""
    partition_cols = ("doc_id", "band", "spare")
    cumulative_window = Window.partitionBy(*partition_cols, "segment").orderBy("level")
    cost_rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("total"), desc("level"), "segment"
    )
    return (
        lookups.repartition("doc_id")
        .withColumn("total", F.sum("cost").over(cumulative_window))
        .withColumn("dearest", dense_rank().over(cost_rank_window))
        .filter("dearest > spare AND cost > 0")
        .select("doc_id", "key", "deleted", "group")
    )
