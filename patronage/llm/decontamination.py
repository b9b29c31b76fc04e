"""Detect benchmark items in training documents, including lightly edited copies.

Words are case-folded alphanumeric runs. At each word position in a document, windows matching the
item sizes get a SimHash fingerprint, and a Hamming index returns every item whose fingerprint is
within a given radius. Around each candidate position, every window of exactly the item's length
is compared with the item using the weighted Jaccard similarity of their exact shingles.

Fingerprints use word bigrams, so editing a word changes only two features rather than one per
overlapping shingle. Window sizes are rounded down to size buckets, and each item is indexed under
all of its windows of that size, so a benchmark needs about a dozen sizes instead of hundreds. Exact
copies are always found; edited copies are found if a fingerprint stays within the radius.

Reaching the similarity threshold requires nearly the whole item. Set ``MatchRules.quotations`` to
detect partial quotations as well.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from patronage.llm.arrays import mix64, lengths_to_offsets, concat_ranges, window_hashes
from patronage.llm.execution import (
    DOCUMENT_KEY,
    join_on_document_key,
    batch_udf,
    checkpoint,
    document_key_columns,
    quoted,
    text_column,
    with_struct_fields,
)
from patronage.llm.quotations import QuotationIndex, QuotationRules
from patronage.llm.simhash import HammingIndex, window_fingerprints
from patronage.llm.text import Spans, Texts
from patronage.operators.keys import union_all

# The index is about 50 times the size of the items it contains.
BENCHMARK_BLOCK_BYTES = 1 << 20
_ITEM_OVERHEAD_BYTES = 64

_MATCHES_TYPE = "array<struct<item_id long, first_word long, similarity double>>"


@dataclass(frozen=True)
class MatchRules:
    """Criteria for matching a document window to a benchmark item.

    Each shingle occurrence is weighted by its length in characters, so runs of short common words
    count less. An item shorter than a shingle is treated as one shingle. A smaller ``radius`` is
    faster but lowers recall for edited items. Each window size is at most ``size_step`` times the
    previous size, or two words larger.

    If ``quotations`` is set, a window that quotes the item matches regardless of its similarity.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    size_step: float = 1.25
    quotations: QuotationRules | None = None

    def window_words(self, item_words: int) -> int:
        """Return an item's size bucket. Even sizes have an odd bigram count, which avoids ties."""
        size, next_size = 1, 2
        while next_size <= item_words:
            size = next_size
            next_size = max(size + 2, int(size * self.size_step) // 2 * 2)
        return size


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add ``matches``, with the best window for each matched item, and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A document shorter than an item is
    compared in full. Texts and items that are null or contain no words never match. Duplicate items
    count once, and ties between windows go to the earliest.
    """
    df, matches = _with_matches(documents, benchmark, rules, block_bytes)
    flagged = with_struct_fields(df, struct(matches.alias("matches")))
    flagged = flagged.drop(*set(df.columns) - set(documents.columns))
    return flagged.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents that ``flag_contamination`` would flag as contaminated."""
    df, matches = _with_matches(documents, benchmark, rules, block_bytes)
    return df.filter(F.size(matches) == 0).select(*map(quoted, documents.columns))


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules, block_bytes: int
) -> tuple[DataFrame, Column]:
    """Find matches with one document scan per benchmark block. A single block needs no shuffle."""
    spark = documents.sparkSession
    items = benchmark.select(
        col("item_id").cast("long"), text_column().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_blocks = max(ceil(total_bytes / block_bytes), 1)

    def broadcast_index(block_id: int) -> Broadcast:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        )
        return spark.sparkContext.broadcast(_ItemIndex(block_items.toArrow(), rules))

    def find_matches(index: Broadcast) -> Column:
        search_udf = batch_udf(
            spark,
            lambda texts: {"matches": index.value.matches(texts)},
            f"matches {_MATCHES_TYPE}",
        )
        return search_udf(text_column())["matches"]

    if num_blocks == 1:
        return documents, sort_array(array_distinct(find_matches(broadcast_index(0))))
    block_matches = []
    for index in map(broadcast_index, range(num_blocks)):
        matches = documents.select(
            *document_key_columns(), explode(find_matches(index)).alias("match")
        )
        block_matches.append(checkpoint(matches))
        index.destroy()
    doc_matches = (
        union_all(block_matches)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("match").alias("matches"))
    )
    joined, matches = join_on_document_key(documents, checkpoint(doc_matches))
    return joined, sort_array(coalesce(matches, array().cast(_MATCHES_TYPE)))


class _ItemIndex:
    """Search index holding the fingerprints and words of one block of benchmark items."""

    def __init__(self, items: pa.Table, rules: MatchRules):
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        words = _words(items["text"].combine_chunks())
        self._words = words.strings()
        self._offsets = words.offsets
        hashes = words.hashes()
        windows_by_size = defaultdict(list)
        for item in np.flatnonzero(words.counts):
            item_hashes = hashes[words.offsets[item] : words.offsets[item + 1]]
            size = rules.window_words(len(item_hashes))
            simhashes = _fingerprints(item_hashes, [size])[size]
            windows_by_size[size].append(
                (simhashes, np.full(len(simhashes), item), np.arange(len(simhashes)))
            )
        self._by_size = {}
        for size, windows in windows_by_size.items():
            fingerprints, item_indices, positions = map(np.concatenate, zip(*windows))
            self._by_size[size] = (
                HammingIndex(fingerprints, rules.radius),
                item_indices,
                positions,
            )
        self._quotations = None
        if rules.quotations:
            self._quotations = QuotationIndex(
                words, rules.quotations, rules.shingle_words
            )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the item id, first word position and similarity of every match in each text."""
        words = _words(texts)
        matches_by_row = [[] for _ in range(len(texts))]
        for (row, item), starts in self._candidates(words).items():
            item_words = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].to_pylist()
            best_similarity, best_start = -1.0, None
            for start, end in _candidate_ranges(
                sorted(starts), len(item_words), int(words.counts[row])
            ):
                doc_words = _decode_words(
                    words, words.offsets[row] + start, words.offsets[row] + end
                )
                similarity, offset = find_best_window(
                    doc_words, item_words, self._rules.shingle_words
                )
                if similarity > best_similarity and self._counts(
                    similarity, item, item_words, doc_words
                ):
                    best_similarity = similarity
                    best_start = start + offset
            if best_start is not None:
                matches_by_row[row].append(
                    (self._ids[item], best_start, best_similarity)
                )
        return matches_by_row

    def _counts(
        self, similarity: float, item: int, item_words: list[str], doc_words: list[str]
    ) -> bool:
        if similarity >= self._rules.threshold:
            return True
        return self._quotations is not None and self._quotations.is_quoted(
            item, item_words, doc_words
        )

    def _candidates(self, words: Spans) -> dict[tuple[int, int], set[int]]:
        """Look up candidate start positions in the indexes, keyed by (row, item)."""
        candidates = defaultdict(set)
        hashes = words.hashes()
        if self._quotations:
            for row, item, start in self._quotations.candidates(hashes, words.offsets):
                candidates[row, item].add(start)
        # Pad each text so that one containing only most of an item still produces windows.
        pad_lengths = (np.minimum(words.counts, max(self._by_size, default=0)) + 2) // 3
        pad_positions = np.repeat(words.offsets[1:], pad_lengths)
        hashes = np.insert(hashes, pad_positions, mix64(concat_ranges(0, pad_lengths)))
        offsets = lengths_to_offsets(words.counts + pad_lengths)
        for size, fingerprints in _fingerprints(hashes, self._by_size).items():
            index, item_indices, positions = self._by_size[size]
            windows, entries = index.search(fingerprints)
            rows = np.searchsorted(offsets, windows, "right") - 1
            starts = windows - offsets[rows] - positions[entries]
            hits = np.column_stack([rows, item_indices[entries], starts])
            for row, item, start in hits[windows + size <= offsets[rows + 1]].tolist():
                candidates[row, item].add(start)
        return candidates


def find_best_window(
    words: Sequence[str], item_words: Sequence[str], width: int
) -> tuple[float, int]:
    """Return the weighted Jaccard similarity and start position of the best item-sized window."""
    width = min(width, len(item_words))
    item_counts = Counter(_shingles(item_words, width))
    shingles = _shingles(words, width)
    window_size = item_counts.total()
    window_counts = Counter()
    intersection = 0
    union = sum(len(shingle) * count for shingle, count in item_counts.items())
    best_similarity, best_start = 0.0, 0
    for i, incoming in enumerate(shingles):
        if i >= window_size:
            outgoing = shingles[i - window_size]
            window_counts[outgoing] -= 1
            if window_counts[outgoing] < item_counts[outgoing]:
                intersection -= len(outgoing)
            else:
                union -= len(outgoing)
        if window_counts[incoming] < item_counts[incoming]:
            intersection += len(incoming)
        else:
            union += len(incoming)
        window_counts[incoming] += 1
        if (
            i + 1 >= min(window_size, len(shingles))
            and intersection / union > best_similarity
        ):
            best_similarity = intersection / union
            best_start = max(i + 1 - window_size, 0)
    return best_similarity, best_start


def _shingles(words: Sequence[str], width: int) -> list[str]:
    return [
        " ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
    ]


def _words(texts: pa.Array) -> Spans:
    casefolded = pa.array([text.casefold() for text in texts.to_pylist()], pa.string())
    return Texts(casefolded).alphanumeric_runs()


def _decode_words(words: Spans, start_word: int, end_word: int) -> list[str]:
    bounds = zip(
        words.starts[start_word:end_word].tolist(),
        words.ends[start_word:end_word].tolist(),
    )
    return [words.data[start:stop].tobytes().decode() for start, stop in bounds]


def _fingerprints(hashes: np.ndarray, sizes: Sequence[int]) -> dict[int, np.ndarray]:
    """Return sliding-window fingerprints by window size. One-word windows use the word's hash."""
    by_size = {1: hashes} if 1 in sizes else {}
    if bigram_counts := [size - 1 for size in sizes if size > 1]:
        by_bigram_count = window_fingerprints(window_hashes(hashes, 2), bigram_counts)
        by_size |= {
            count + 1: fingerprints for count, fingerprints in by_bigram_count.items()
        }
    return by_size


def _candidate_ranges(
    starts: list[int], length: int, num_words: int
) -> Iterator[tuple[int, int]]:
    """Yield word ranges covering every window within ``length / 4`` words of a candidate start."""
    margin = length // 4 + 1
    max_start = max(num_words - length, 0)
    low = high = starts[0]
    for start in [*starts[1:], None]:
        if start is None or start - high > length:
            yield min(max(low - margin, 0), max_start), min(
                max(high + margin, 0) + length, num_words
            )
            low = start
        high = start
