"""Detect quotations of benchmark items that are too short or too edited for whole-item matching.

Each text shingle is checked against a filter of item shingles, and only the few hits are combined
into longer n-grams. Hashes only generate candidates; matches are verified on the actual words.

Fuzzy matching uses the pigeonhole principle: an item that allows k edits is split into k + 1
segments, so at least one segment matches exactly.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np

from patronage.llm.arrays import concat_ranges, run_offsets, window_hashes
from patronage.llm.text import NEWLINE, Spans

_SLOTS_PER_HASH = 32


@dataclass(frozen=True)
class QuotationRules:
    """Thresholds for how much of an item a text must contain to count as a quotation.

    A text matches if it contains ``part_words`` consecutive words, or a full line of at least
    ``line_words`` words. The first line followed by the last also matches, since that is what
    boilerplate removal leaves of a frequently quoted item. A match is never shorter than a shingle.

    For a short item, a contiguous ``part_share`` of its words is enough, with a minimum of
    ``line_words``. The full item also matches with up to one word substitution, insertion or
    deletion per ``words_per_edit`` words.
    """

    part_words: int = 13
    line_words: int = 8
    part_share: float = 0.8
    words_per_edit: int = 10


class QuotationIndex:
    """N-gram index over a block of benchmark items, with no false negatives under the rules."""

    def __init__(self, items: Spans, rules: QuotationRules, shingle_words: int):
        if (
            min(rules.part_words, rules.line_words, rules.words_per_edit // 2)
            < shingle_words
        ):
            raise ValueError(
                "a part or a line needs a shingle's words, and an edit twice as many"
            )
        self._rules = rules
        self._width = shingle_words
        self._offsets = items.offsets
        self._lines = np.searchsorted(
            np.flatnonzero(items.data == NEWLINE), items.starts
        )
        word_hashes = items.hashes()
        entries_by_size = defaultdict(list)
        self._known = np.zeros(
            1 << (len(word_hashes) * _SLOTS_PER_HASH).bit_length(), bool
        )
        for item in np.flatnonzero(items.counts):
            for positions, size in self._passages(item) + self._pieces(item):
                shingles = window_hashes(
                    word_hashes[items.offsets[item] + positions], self._width
                )
                self._known[self._slots(shingles)] = True
                ngram_hashes = window_hashes(shingles, size - self._width + 1)
                starts = positions[0] + np.arange(len(ngram_hashes))
                entries_by_size[size].append(
                    (ngram_hashes, np.full(len(ngram_hashes), item), starts)
                )
        self._parts = {
            size: _NgramHashTable(entries) for size, entries in entries_by_size.items()
        }

    def candidates(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield candidate matches as [text row, item index, word position of the item's start]."""
        shingles = window_hashes(word_hashes, self._width)
        hit_indices = np.flatnonzero(self._known.take(self._slots(shingles)))
        rows = np.searchsorted(offsets, hit_indices, "right") - 1
        shingles = shingles[hit_indices]
        positions = hit_indices - offsets[rows]
        for size, table in self._parts.items():
            ngram_hashes = window_hashes(shingles, size - self._width + 1)
            yield from table.hits(ngram_hashes, rows, positions).tolist()

    def is_quoted(
        self, item: int, item_words: Sequence[str], text_words: Sequence[str]
    ) -> bool:
        """Return whether ``text_words`` contains a quotation of ``item_words``."""
        ngrams_by_size = {}
        for positions, size in self._passages(item):
            if size not in ngrams_by_size:
                ngrams_by_size[size] = set(_word_ngrams(text_words, size))
            if not ngrams_by_size[size].isdisjoint(
                _word_ngrams([item_words[pos] for pos in positions], size)
            ):
                return True
        return (
            substring_edit_distance(text_words, item_words)
            <= len(item_words) // self._rules.words_per_edit
        )

    def _passages(self, item: int) -> list[tuple[np.ndarray, int]]:
        """Return (word positions, n-gram size required to match) for each passage of the item."""
        rules = self._rules
        line_numbers = self._lines[self._offsets[item] : self._offsets[item + 1]]
        all_positions = np.arange(len(line_numbers))
        lines = np.split(all_positions, run_offsets(line_numbers)[1:-1])
        passages = [
            line for line in lines if rules.line_words <= len(line) < rules.part_words
        ]
        if len(lines) > 2:
            passages.append(np.append(lines[0], lines[-1]))
        sized_passages = [
            (positions, min(len(positions), rules.part_words)) for positions in passages
        ]
        min_match_words = max(
            ceil(rules.part_share * len(all_positions)), rules.line_words
        )
        sized_passages.append(
            (all_positions, min(len(all_positions), rules.part_words, min_match_words))
        )
        return [
            (positions, size)
            for positions, size in sized_passages
            if size >= self._width
        ]

    def _pieces(self, item: int) -> list[tuple[np.ndarray, int]]:
        """Return (word positions, size) per segment; the allowed edits leave at least one intact."""
        n_words = int(self._offsets[item + 1] - self._offsets[item])
        n_segments = n_words // self._rules.words_per_edit + 1
        size = n_words // n_segments
        return [
            (np.arange(size) + segment * size, size)
            for segment in range(n_segments)
            if n_segments > 1
        ]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._known) - 1


class _NgramHashTable:
    """Sorted lookup table from n-gram hashes to their items and word positions in those items."""

    def __init__(self, entries: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        hashes, items, positions = map(np.concatenate, zip(*entries))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = items[order]
        self._places = positions[order]

    def hits(
        self, hashes: np.ndarray, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return (row, item, item start position) for each entry that matches a query hash."""
        low, high = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        query_indices = np.repeat(np.arange(len(hashes)), high - low)
        entry_indices = concat_ranges(low, high - low)
        starts = positions[query_indices] - self._places[entry_indices]
        return np.column_stack(
            [rows[query_indices], self._items[entry_indices], starts]
        )


def substring_edit_distance(
    text_words: Sequence[str], item_words: Sequence[str]
) -> int:
    """Return the minimum word-level Levenshtein distance from the item to any span of the text."""
    word_array = np.array(text_words, object)
    positions = np.arange(len(text_words) + 1)
    costs = np.zeros(len(positions), np.int64)
    for word in item_words:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (word_array != word))
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def _word_ngrams(words: Sequence[str], size: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[start:] for start in range(size)))
