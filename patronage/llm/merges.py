"""Byte-pair encoding (BPE), with words pre-split at boundaries that no merge can cross.

A merge across two adjacent bytes produces a token containing that byte pair. If no vocabulary token
contains the pair, no merge can cross it, so the word is split there before merging. Each distinct
fragment is merged once, independently of the others, and the resulting tokens are concatenated.
"""

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from patronage.llm.arrays import (
    to_list_array,
    factorize,
    lengths_to_offsets,
    concat_ranges,
)
from patronage.llm.text import column_to_bytes, bytes_to_column

# Vocabulary files map visible Latin-1 bytes to themselves and the rest to U+0100 and above.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODE_POINT_TO_BYTE = {
    256 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
}

# Vectorised merging takes one pass per merge, so it is only efficient for short fragments.
_SHORT_FRAGMENT_LENGTH = 48
_TOMBSTONE = -1


def token_bytes(spelling: str) -> bytes:
    """Decode a vocabulary entry to its raw bytes."""
    return spelling.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each range ``offsets[i]:offsets[i + 1]`` into a single list."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


class MergeTable:
    """BPE merge rules for a byte-level vocabulary, with an optional end-of-word ``suffix``."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
    ):
        alphabet = [chr(byte).translate(_BYTE_TO_CODE_POINT) for byte in range(256)]
        self._inner = np.array([vocabulary[char] for char in alphabet])
        self._final = np.array([vocabulary[char + suffix] for char in alphabet])
        pairs = [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        self._rank_of = {pair: rank for rank, pair in enumerate(pairs)}
        self._pairs = pd.Index(pairs, np.int64)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self._joinable = np.zeros((256, 256), bool)
        decoded_tokens = [
            token_bytes(token.removesuffix(suffix)) for token in vocabulary
        ]
        data, offsets = column_to_bytes(pa.array(decoded_tokens, pa.binary()))
        pair_starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - 1, 0))
        self._joinable[data[pair_starts], data[pair_starts + 1]] = True

    def fragment_offsets(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        """Return split offsets: at word boundaries and between bytes not adjacent in any token."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of token ids. Words must be non-empty byte strings."""
        data, word_offsets = column_to_bytes(words)
        boundaries = self.fragment_offsets(data, word_offsets)
        symbols = self._inner.astype(np.int32)[data]
        symbols[word_offsets[1:] - 1] = self._final[data[word_offsets[1:] - 1]]
        fragments = bytes_to_column(
            symbols.view(np.uint8), boundaries * symbols.itemsize, pa.large_binary()
        )
        fragment_ids, unique_fragments = factorize(fragments)
        packed, offsets = column_to_bytes(unique_fragments)
        tokens = self._merge(
            packed.view(np.int32).astype(np.int64), offsets // symbols.itemsize
        )
        return concat_lists(
            tokens.take(fragment_ids), np.searchsorted(boundaries, word_offsets)
        )

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= _SHORT_FRAGMENT_LENGTH
        self._merge_in_step(
            symbols,
            concat_ranges(starts[is_short], lengths[is_short]),
            lengths[is_short],
        )
        for start, end in zip(starts[~is_short], offsets[1:][~is_short]):
            symbols[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        keep_mask = symbols != _TOMBSTONE
        return to_list_array(
            symbols[keep_mask].astype(np.int32), lengths_to_offsets(keep_mask)[offsets]
        )

    def _merge_in_step(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply one merge per active fragment in each pass: lowest rank first, then leftmost."""
        no_merge_rank = np.iinfo(np.int32).max
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            active_symbols = symbols[positions]
            ranks = np.append(
                self._pairs.get_indexer(active_symbols[:-1] << 32 | active_symbols[1:]),
                -1,
            )
            ranks[offsets[1:] - 1] = -1
            ranks &= no_merge_rank
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_merges >> 32 != no_merge_rank
            merge_indices = best_merges[has_merge] & 0xFFFFFFFF
            symbols[positions[merge_indices]] = self._merged[ranks[merge_indices]]
            symbols[positions[merge_indices + 1]] = _TOMBSTONE
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[merge_indices + 1] = False
            positions = positions[keep_mask]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one fragment of any length using a heap, in the same order as ``_merge_in_step``."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def get_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == end or symbols[pos] == _TOMBSTONE:
                return None
            return self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heappush(heap, (rank, pos))

        for pos in range(end):
            push_candidate(pos)
        while heap:
            rank, pos = heappop(heap)
            if get_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = (
                    int(self._merged[rank]),
                    _TOMBSTONE,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols
