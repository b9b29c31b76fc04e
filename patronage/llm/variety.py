"""Distinguish groups of diverse texts from groups of near-duplicates of a few texts.

Each text's word bigrams are hashed into 64 bins, and its MinHash sketch stores the minimum per bin
(one permutation hashing; Li, Owen and Zhang, 2012). The fraction of non-empty bins on which two
sketches agree estimates the Jaccard similarity of their bigrams. Within a group, a text is greedily
selected if it is not similar to any already selected. Selection runs per block and then on the
merged results, so each text needs only a few comparisons and a large group is never collected in
full.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    ceil,
    col,
    collect_list,
    concat,
    exists,
    floor,
    inline,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from patronage.llm.arrays import to_list_array, lengths_to_offsets
from patronage.llm.execution import (
    Columns,
    checkpoint,
    document_key_columns,
    map_batches,
    text_column,
)
from patronage.llm.shingles import hashed_shingles

_NUM_BINS = 64
_EMPTY_BIN = np.iinfo(np.uint64).max
_TEXTS_PER_BLOCK = 1024
_MERGE_FAN_IN = 64


def compute_minhash_sketches(documents: DataFrame) -> DataFrame:
    """Return a bitmask of non-empty ``bins`` and their ``minima`` per distinct ``text_hash``."""
    sketches = map_batches(
        documents.select(*document_key_columns(), text_column().alias("text")),
        _sketch_batch,
        "text_hash long, bins long, minima array<short>",
    )
    return checkpoint(sketches.distinct())


def find_diverse_groups(
    members: DataFrame,
    keys: Sequence[str],
    min_texts: int,
    threshold: float,
    block_size: int = _TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return the ``keys`` of the groups that yield ``min_texts`` mutually dissimilar texts.

    Two texts are dissimilar if their estimated Jaccard similarity is below ``threshold``.
    ``members`` has one row per distinct text in a group, with the keys, the group size ``texts``
    and the text's sketch. The result does not depend on row order.
    """
    n_blocks = ceil(col("texts") / block_size)
    last_block = (members.agg(F.max(n_blocks)).first()[0] or 1) - 1
    members = members.withColumn("block", pmod("text_hash", n_blocks))
    sketches = sort_array(collect_list(struct("text_hash", "bins", "minima")))
    selection = _select_dissimilar_sketches(sketches, min_texts, threshold).alias(
        "picks"
    )
    selected = members.groupBy(*keys, "block").agg(selection)
    while last_block:
        parent_block = floor(col("block") / _MERGE_FAN_IN).alias("block")
        selected = (
            selected.select(*keys, parent_block, inline("picks"))
            .groupBy(*keys, "block")
            .agg(selection)
        )
        last_block //= _MERGE_FAN_IN
    return selected.filter(size("picks") >= min_texts).select(*keys)


def _sketch_batch(batch: pa.RecordBatch) -> Columns:
    """Compute each text's MinHash sketch, truncating the minima to their low 16 bits.

    Six of those bits encode the bin, so minima from different bins never collide.
    """
    rows, hashes = hashed_shingles(batch["text"], 2)
    min_hashes = np.full(len(batch) * _NUM_BINS, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        min_hashes, rows * _NUM_BINS + (hashes & _NUM_BINS - 1).astype(np.int64), hashes
    )
    is_filled = min_hashes != _EMPTY_BIN
    bins = np.packbits(is_filled).view(np.uint64)
    minima = to_list_array(
        min_hashes[is_filled].astype(np.int16),
        lengths_to_offsets(np.bitwise_count(bins)),
    )
    return {"text_hash": batch["text_hash"], "bins": bins, "minima": minima}


def _select_dissimilar_sketches(
    sketches: Column, limit: int, threshold: float
) -> Column:
    """Greedily select up to ``limit`` sketches with pairwise similarity below ``threshold``."""

    def is_similar(left: Column, right: Column) -> Column:
        matching_bins = size(array_intersect(left["minima"], right["minima"]))
        return matching_bins >= threshold * bit_count(
            left["bins"].bitwiseOR(right["bins"])
        )

    def add_if_dissimilar(acc: Column, sketch: Column) -> Column:
        skip = (size(acc) >= limit) | exists(
            acc, lambda other: is_similar(other, sketch)
        )
        return when(skip, acc).otherwise(concat(acc, array(sketch)))

    return aggregate(sketches, F.slice(sketches, 1, 0), add_if_dissimilar)
