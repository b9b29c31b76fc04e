"""Word shingle sets for Jaccard similarity."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.arrays import (
    hash_pairs,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    unique_counts,
    window_hashes,
    window_numbers,
    window_starts,
)
from patronage.llm.text import Texts


@dataclass(frozen=True)
class SimilarityRules:
    """When two texts count as near duplicates.

    A text's set holds its distinct runs of ``shingle_words`` words, with A to Z in lower case. A
    shorter text has all its words as one shingle, and a text without words has none. Two texts are
    linked when their sets share at least ``threshold`` of their union, and are not empty.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle, including duplicates."""
    words = Texts(pc.ascii_lower(texts)).words()
    return _shingles(words.hashes(), words.offsets, width, window_hashes)


def hashed_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each row's distinct shingles, in no particular order."""
    rows, hashes = hashed_shingles(texts, width)
    keys = hash_pairs(rows, hashes)
    order = np.argsort(keys)
    unique_indices = order[run_offsets(keys[order])[:-1]]
    return rows[unique_indices], hashes[unique_indices]


def exact_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and ids of each row's distinct shingles, collision-free in this batch."""
    words = Texts(pc.ascii_lower(texts)).words()
    rows, shingle_ids = _shingles(
        words.numbers() + 1, words.offsets, width, window_numbers
    )
    unique_keys, _ = unique_counts(rows << 32 | shingle_ids)
    return unique_keys >> 32, unique_keys & 0xFFFFFFFF


def _shingles(
    words: np.ndarray, offsets: np.ndarray, width: int, encode_windows: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and encoding of every shingle. Short texts are padded with 0 (no word)."""
    word_counts = np.diff(offsets)
    pad_lengths = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded_words = np.insert(words, np.repeat(offsets[1:], pad_lengths), 0)
    starts, shingle_offsets = window_starts(
        lengths_to_offsets(word_counts + pad_lengths), width
    )
    return parent_indices(shingle_offsets), encode_windows(padded_words, width)[starts]
