"""Deduplication of long repeated passages using a sparse suffix array.

Only suffixes that start at minimisers are indexed (see ``suffixes``). They are sorted in two
stages: first by a hash of their leading words, then by the words themselves where that hash is
shared. Each suffix is compared with the adjacent one, and matches are extended in both directions.

Comparing only adjacent suffixes can miss a repeat, because a third suffix may sort between its two
occurrences. Wherever that can happen, one occurrence of each window is also checked by fingerprint.
The same check handles skew: a very common passage can be sorted in many small salted buckets.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    pmod,
    struct,
    when,
    xxhash64,
)

from patronage.llm.arrays import (
    to_list_array,
    interval_mask,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from patronage.llm.execution import (
    DOCUMENT_KEY,
    Columns,
    join_on_document_key,
    batch_udf,
    checkpoint,
    document_key_columns,
    map_batches,
    text_column,
    with_struct_fields,
    map_and_keep_duplicate_keys,
)
from patronage.llm.suffixes import (
    MATCHES_SCHEMA,
    SEEDS_SCHEMA,
    SUFFIXES_SCHEMA,
    Minimisers,
    PassageRules,
    match_adjacent_suffixes,
)
from patronage.llm.text import Spans, Texts, bytes_to_column
from patronage.operators.keys import join_null_safe

# Suffixes that share a prefix are sorted together in salted buckets of about this size.
PIECE_SUFFIXES = 256

_RESULT_SCHEMA = (
    "text string, n_words long, n_repeated_words long, n_removed_words long, "
    "passages array<struct<first_word long, n_words long>>"
)


def drop_repeated_passages(
    documents: DataFrame,
    rules: PassageRules = PassageRules(),
    piece_suffixes: int = PIECE_SUFFIXES,
) -> DataFrame:
    """Remove passages from ``text`` that occur earlier in the corpus, ordered by id then position.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words`` (the original count),
    ``passages`` (those that also occur elsewhere, in the same or another document),
    ``n_repeated_words`` (the words in those passages) and ``n_removed_words``. Whitespace after a
    removed passage is removed with it.

    All rows are returned, and a null text stays null. Null ids sort first, and rows that share an
    id are ordered by text hash. Duplicate rows count as repeats of each other, but none of them is
    treated as the earlier occurrence.
    """
    repeats = _find_repeated_ranges(
        documents.select("doc_id", "text"), rules, piece_suffixes
    )
    ranges_agg = collect_list(struct("start", "end", "later")).alias("stretches")
    joined_df, ranges_col = join_on_document_key(
        documents, checkpoint(repeats.groupBy(*DOCUMENT_KEY).agg(ranges_agg))
    )
    remove_ranges_udf = batch_udf(
        documents.sparkSession, _remove_repeated_ranges, _RESULT_SCHEMA
    )
    text = when(col("text").isNotNull(), text_column())
    return with_struct_fields(joined_df, remove_ranges_udf(text, ranges_col)).drop(
        ranges_col
    )


def _find_repeated_ranges(
    texts: DataFrame, rules: PassageRules, piece_suffixes: int
) -> DataFrame:
    """Return word ranges covering all repeated windows, flagging those that also occur earlier."""
    n_salt_buckets = ceil(col("run_size") / piece_suffixes)
    sorted_suffixes = (
        _suffixes_with_shared_prefix(texts, rules)
        .repartition("key", pmod(xxhash64(*DOCUMENT_KEY, "position"), n_salt_buckets))
        .sortWithinPartitions("key", "text", "before")
    )
    matches = checkpoint(
        map_batches(
            sorted_suffixes,
            lambda batch: match_adjacent_suffixes(batch, rules),
            MATCHES_SCHEMA,
        )
    )
    window_key = ("key", "fingerprint")
    location = struct(*DOCUMENT_KEY, "start")
    candidates = matches.filter(col("fingerprint").isNotNull())
    duplicate_keys = (
        candidates.groupBy(*window_key).count().filter("count > 1").select(*window_key)
    )
    confirmed = checkpoint(
        join_null_safe(candidates, duplicate_keys, window_key, "left_semi")
    )
    first_occurrences = confirmed.groupBy(*window_key).agg(
        F.min(location).alias("earliest")
    )
    fingerprint_matches = join_null_safe(
        confirmed, first_occurrences, window_key, "inner"
    ).withColumn("later", location > col("earliest"))
    adjacent_matches = matches.filter(col("fingerprint").isNull())
    return adjacent_matches.unionByName(fingerprint_matches.drop("earliest")).drop(
        *window_key
    )


def _suffixes_with_shared_prefix(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the indexed suffixes that share a prefix with another suffix, along with their words."""
    seeds = checkpoint(
        map_and_keep_duplicate_keys(
            texts.select(*document_key_columns(), text_column().alias("text")),
            lambda batch: Minimisers(batch, rules).seeds(),
            SEEDS_SCHEMA,
        )
    )
    key_counts = seeds.groupBy("key").agg(count("*").alias("run_size"))
    positions = (
        join_null_safe(seeds, key_counts, ["key"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("position", "run_size")).alias("wanted"))
    )
    joined_df, positions_col = join_on_document_key(
        texts, checkpoint(positions), "inner"
    )
    return map_batches(
        joined_df.select(
            *document_key_columns(), positions_col, text_column().alias("text")
        ),
        lambda batch: Minimisers(batch, rules).suffixes(batch[positions_col]),
        SUFFIXES_SCHEMA,
    )


def _remove_repeated_ranges(column: pa.Array, stretches: pa.ListArray) -> Columns:
    texts = Texts(column)
    words, ranges = texts.words(), stretches.flatten()
    range_counts = stretches.value_lengths().fill_null(0).to_numpy()
    base_offsets = np.repeat(words.offsets[:-1], range_counts)
    starts, ends = (
        base_offsets + ranges.field(name).to_numpy() for name in ("start", "end")
    )
    is_later_occurrence = ranges.field("later").to_numpy(zero_copy_only=False)
    is_repeated = interval_mask(starts, ends, len(words.starts))
    remove_mask = interval_mask(
        starts[is_later_occurrence], ends[is_later_occurrence], len(words.starts)
    )

    rows, run_starts, run_ends = _runs_by_text(is_repeated, words)
    passages = pa.StructArray.from_arrays(
        [run_starts - words.offsets[rows], run_ends - run_starts],
        ["first_word", "n_words"],
    )
    return {
        "text": pc.if_else(
            column.is_valid(), _remove_words(texts, words, remove_mask), None
        ),
        "n_words": words.counts,
        "n_repeated_words": segment_sums(is_repeated, words.offsets, np.int64),
        "n_removed_words": segment_sums(remove_mask, words.offsets, np.int64),
        "passages": to_list_array(passages, np.searchsorted(run_starts, words.offsets)),
    }


def _runs_by_text(mask: np.ndarray, words: Spans) -> tuple[np.ndarray, ...]:
    """Return the text index, start and exclusive end of each run of words selected by ``mask``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[words.offsets] = False
    run_starts = np.flatnonzero(mask & ~continues_run[:-1])
    run_ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return np.searchsorted(words.offsets, run_starts, "right") - 1, run_starts, run_ends


def _remove_words(texts: Texts, words: Spans, remove_mask: np.ndarray) -> pa.Array:
    rows, run_starts, run_ends = _runs_by_text(remove_mask, words)
    text_ends = texts.offsets[1:] - 1
    next_word_starts = np.append(words.starts, len(texts.data))[run_ends]
    lengths = np.minimum(next_word_starts, text_ends[rows]) - words.starts[run_starts]
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[concat_ranges(words.starts[run_starts], lengths)] = keep_mask[
        text_ends
    ] = False
    n_removed_bytes = np.bincount(rows, lengths, len(text_ends)).astype(np.int64)
    return bytes_to_column(
        texts.data[keep_mask],
        lengths_to_offsets(np.diff(texts.offsets) - 1 - n_removed_bytes),
    )
