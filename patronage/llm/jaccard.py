"""Exact Jaccard similarity join on word shingles, and clustering of near-duplicate documents.

Identical texts are deduplicated first. ``segment_index`` then assigns the rest to candidate groups
with no false negatives, and candidates are verified on their actual words in bounded-size tiles.

Rows with a null id, null text or no words never match. Rows that share an id are treated as one
document with the matches of all their texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from patronage.llm.components import connected_components, local_connected_components
from patronage.llm.execution import (
    Columns,
    to_pyarrow_schema,
    to_record_batch,
    batch_udf,
    checkpoint,
    quoted,
    text_column,
    with_struct_fields,
)
from patronage.llm.segment_index import candidate_groups
from patronage.llm.shingles import (
    SimilarityRules,
    exact_shingle_sets,
    hashed_shingle_sets,
)
from patronage.llm.text import WORD_CHARACTER_PATTERN
from patronage.operators.keys import join_large, join_null_safe

# Target block size in documents or bytes, whichever is reached first.
BLOCK_DOCUMENTS = 256
_BLOCK_BYTES = 2 << 20
# Allow two blocks per side so that a slightly oversized block still fits in one tile.
_BLOCKS_PER_SIDE = 2
_MAX_MATRIX_CELLS = 1 << 22

_PAIRS_SCHEMA = "doc_id long, other_id long, shared long, total long"


@dataclass(frozen=True)
class JaccardJoinResult:
    """The full result of a Jaccard join. Each distinct text is represented by its minimum id.

    ``pairs`` holds every matching pair of representatives (``doc_id`` < ``other_id``) and its
    ``similarity``. ``members`` maps each ``doc_id`` to its ``representative``.
    """

    pairs: DataFrame
    members: DataFrame


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityRules = SimilarityRules(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> JaccardJoinResult:
    """Find all similar pairs of distinct texts. The output can be quadratic in a group's size."""
    join = _CandidateJoin(documents, similarity, block_documents)
    edges = join.verify(
        _assign_join_sides(join.members, F.col("probing"), lit(True)), spanning=False
    )
    pairs = edges.groupBy(
        least("doc_id", "other_id").alias("doc_id"),
        greatest("doc_id", "other_id").alias("other_id"),
    ).agg(F.max(F.col("shared") / F.col("total")).alias("similarity"))
    return JaccardJoinResult(pairs, join.copies.distinct())


def label_components(
    documents: DataFrame,
    similarity: SimilarityRules = SimilarityRules(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum id in the row's connected component."""

    def count_shingles(texts: pa.Array) -> Columns:
        rows, _ = hashed_shingle_sets(texts, similarity.shingle_words)
        return {"n_shingles": np.bincount(rows, minlength=len(texts))}

    components = _CandidateJoin(documents, similarity, block_documents).components()
    counts = batch_udf(documents.sparkSession, count_shingles, "n_shingles long")(
        text_column()
    )
    with_counts = with_struct_fields(documents.drop("component_id"), counts)
    labelled = join_large(with_counts, components, ["doc_id"], "left")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Keep the document with the minimum id in each connected component.

    Rows with the same id and text are also deduplicated.
    """
    components = _CandidateJoin(documents, similarity, BLOCK_DOCUMENTS).components()
    deduplicated = join_large(documents, components, ["doc_id"], "left_anti")
    deduplicated = deduplicated.select(*map(quoted, documents.columns))
    # Ids are normally unique, and checking that is much cheaper than grouping by text.
    has_duplicate_ids = (
        documents.groupBy("doc_id").count().filter("count > 1").count() > 0
    )
    return (
        deduplicated.dropDuplicates(["doc_id", "text"])
        if has_duplicate_ids
        else deduplicated
    )


class _CandidateJoin:
    """The checkpointed candidate groups of a corpus, along with their texts."""

    def __init__(
        self, documents: DataFrame, similarity: SimilarityRules, block_documents: int
    ):
        self._similarity = similarity
        texts = documents.select(
            F.col("doc_id").cast("long"), text_column().alias("text")
        )
        texts = texts.filter(
            F.col("doc_id").isNotNull() & F.col("text").rlike(WORD_CHARACTER_PATTERN)
        )
        # The fraction of a block a document occupies. Use a decimal so sums are order-independent.
        share = greatest(octet_length("text") / _BLOCK_BYTES, lit(1 / block_documents))
        share = share.cast("decimal(14,8)")
        digest = unhex(sha2("text", 256))
        digests = checkpoint(
            texts.select("doc_id", digest.alias("digest"), share.alias("share"))
        )
        distinct = digests.groupBy("digest").agg(
            F.min("doc_id").alias("representative"), F.max("share").alias("share")
        )
        self.copies = join_null_safe(
            digests, distinct.drop("share"), ["digest"], "inner"
        ).select("doc_id", "representative")
        representatives = distinct.groupBy(F.col("representative").alias("doc_id")).agg(
            F.sum("share").alias("share")
        )
        members = candidate_groups(texts, representatives, similarity)
        self.members = checkpoint(
            join_null_safe(members, representatives, ["doc_id"], "inner")
        )
        self._texts = checkpoint(
            join_large(texts, self.members, ["doc_id"], "left_semi")
        )

    def components(self) -> DataFrame:
        """Compute connected components, skipping pairs that are already known to be connected.

        The first pass compares each block of a group with itself and with the group's minimum id.
        This resolves small groups and connects most of a large near-duplicate cluster in linear
        time. The second pass compares documents still outside a large group's largest component
        with the entire group.
        """
        group_stats = self.members.groupBy("group").agg(
            ceil(F.sum("share")).cast("long").alias("blocks"),
            F.min("doc_id").alias("leader"),
        )
        members = checkpoint(
            join_null_safe(self.members, group_stats, ["group"], "inner")
        )
        edges = self.verify(_within_block_sides(members), spanning=True)
        components = connected_components(
            edges.select("doc_id", "other_id").union(self.copies)
        )
        large_groups = members.filter("blocks > 1")
        if large_groups.isEmpty():
            return components
        edges = self.verify(
            checkpoint(_cross_component_sides(large_groups, components)), spanning=True
        )
        return connected_components(
            edges.select("doc_id", "other_id").union(components)
        )

    def verify(self, sides: DataFrame, spanning: bool) -> DataFrame:
        """Return the similar pairs between each group's left and right sides.

        If ``spanning`` is set, return only enough edges to preserve connectivity.
        """
        similarity = self._similarity
        schema = to_pyarrow_schema(_PAIRS_SCHEMA)

        def verify_tile(tile: pa.Table) -> pa.Table:
            return pa.table(
                to_record_batch(_find_similar_pairs(tile, similarity, spanning), schema)
            )

        tiles = _build_tiles(sides, self._texts)
        return checkpoint(
            tiles.groupBy("group", "tile").applyInArrow(verify_tile, _PAIRS_SCHEMA)
        )


def _assign_join_sides(
    members: DataFrame, left: Column, right: Column, subgroup: Column | int = 0
) -> DataFrame:
    """Flag the ``left`` and ``right`` members to compare within each subgroup."""
    group = struct("group", lit(subgroup).cast("long").alias("part")).alias("group")
    sides = members.select(
        group, "doc_id", "share", left.alias("left"), right.alias("right")
    )
    return sides.filter(F.col("left") | F.col("right"))


def _within_block_sides(members: DataFrame) -> DataFrame:
    is_leader = F.col("doc_id") == F.col("leader")
    hash_block = array(pmod(xxhash64("doc_id"), "blocks"))
    block_ids = when(is_leader, sequence(lit(0), F.col("blocks") - 1)).otherwise(
        hash_block
    )
    block_members = members.withColumn("block", explode(block_ids))
    return _assign_join_sides(
        block_members, F.col("probing"), lit(True), F.col("block")
    )


def _cross_component_sides(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign join sides that cover all pairs with a probing member.

    Pairs within a group's largest component are skipped.
    """
    members = join_large(members, components, ["doc_id"], "left")
    members = members.withColumn("component_id", coalesce("component_id", "doc_id"))
    largest_components = (
        members.groupBy("group", "component_id")
        .count()
        .groupBy("group")
        .agg(F.max(struct("count", "component_id"))["component_id"].alias("main"))
    )
    members = join_null_safe(members, largest_components, ["group"], "inner")
    outside_main = F.col("component_id") != F.col("main")
    probing = F.col("probing")
    sides = _assign_join_sides(members, outside_main & probing, lit(True), 0)
    return sides.union(
        _assign_join_sides(members, ~outside_main & probing, outside_main & ~probing, 1)
    )


def _build_tiles(sides: DataFrame, texts: DataFrame) -> DataFrame:
    """Partition each group into a left-by-right grid and replicate each text to its tiles."""

    def count_splits(side: str) -> Column:
        return ceil(F.sum(when(F.col(side), F.col("share"))) / _BLOCKS_PER_SIDE).cast(
            "long"
        )

    grids = sides.groupBy("group").agg(
        count_splits("left").alias("rows"), count_splits("right").alias("cols")
    )
    joined = join_null_safe(sides, grids.dropna(), ["group"], "inner")
    joined = join_null_safe(joined, texts, ["doc_id"], "inner")
    rows = F.col("rows")
    cols = F.col("cols")
    tile = F.col("tile")
    row, col = (pmod(F.hash("doc_id"), count) for count in (rows, cols))
    row_tiles = when(F.col("left"), sequence(row * cols, row * cols + cols - 1))
    col_tiles = when(F.col("right"), sequence(col, (rows - 1) * cols + col, cols))
    tiles = array_union(row_tiles.otherwise(array()), col_tiles.otherwise(array()))
    return joined.withColumn("tile", explode(tiles)).select(
        "group",
        "tile",
        "doc_id",
        "text",
        (F.col("left") & tile.between(row * cols, row * cols + cols - 1)).alias("left"),
        (F.col("right") & (tile % cols == col)).alias("right"),
    )


def _find_similar_pairs(
    tile: pa.Table, similarity: SimilarityRules, spanning: bool
) -> Columns:
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    is_left = tile["left"].to_numpy()
    is_right = tile["right"].to_numpy()
    rows, shingles = exact_shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    set_sizes = np.bincount(rows, minlength=len(ids))
    intersection = _intersection_sizes(rows, shingles, is_left, is_right)
    union = set_sizes[is_left, None] + set_sizes[is_right] - intersection
    numerator, denominator = similarity.ratio
    is_match = (intersection * denominator >= union * numerator) & (
        ids[is_left, None] != ids[is_right]
    )
    left, right = np.nonzero(is_match)
    left = np.flatnonzero(is_left)[left]
    right = np.flatnonzero(is_right)[right]
    intersection = intersection[is_match]
    union = union[is_match]
    if spanning:
        roots = local_connected_components(left, right, len(ids))
        left = np.flatnonzero(roots != np.arange(len(ids)))
        right = roots[left]
        intersection = pa.nulls(len(left))
        union = pa.nulls(len(left))
    return {
        "doc_id": ids[left],
        "other_id": ids[right],
        "shared": intersection,
        "total": union,
    }


def _intersection_sizes(
    rows: np.ndarray, shingles: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Count shared shingles for each left-right pair of different rows, using matrix products."""
    doc_freq = np.bincount(shingles)
    is_shared = doc_freq > 1
    for side in (is_left, is_right):
        is_shared &= np.bincount(shingles[side[rows]], minlength=len(doc_freq)) > 0
    mask = is_shared[shingles]
    rows = rows[mask]
    columns = (np.cumsum(is_shared) - 1)[shingles[mask]]
    intersection = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    num_columns = int(is_shared.sum())
    chunk_size = _MAX_MATRIX_CELLS // len(is_left) + 1
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(is_left), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence[is_left] @ incidence[is_right].T).astype(np.int64)
    return intersection
