"""Exact counts of low-quality text signals: symbols, duplicate lines and repeated n-grams."""

import numpy as np
import pyarrow as pa

from patronage.llm.arrays import (
    interval_mask,
    factorize,
    parent_indices,
    segment_sums,
    unique_counts,
    window_numbers,
    window_starts,
)
from patronage.llm.execution import Columns
from patronage.llm.text import Spans, Texts

STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 3


def compute_text_statistics(column: pa.Array) -> Columns:
    """Compute the ``STATISTICS_SCHEMA`` columns for each text; all are 0 for null or empty text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts the non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by any occurrence of a
    trigram that appears more than once in the text.
    """
    texts = Texts(column)
    words = texts.words()
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    word_bytes = segment_sums(words.ends - words.starts, words.offsets)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes
        - _count_by_text(~texts.character_starts(), texts.offsets),
        "n_symbols": _count_by_text(is_symbol, texts.offsets),
        "n_dup_lines": _count_duplicate_lines(texts.lines(), words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_by_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_duplicate_lines(lines: Spans, words: Spans) -> np.ndarray:
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    keys, counts = unique_counts(
        (parent_indices(lines.offsets) << 32 | lines.numbers())[has_words]
    )
    return np.bincount(keys >> 32, counts - 1, len(lines.counts)).astype(np.int64)


def _count_repeated_words(words: Spans) -> np.ndarray:
    starts, ngram_offsets = window_starts(words.offsets, PHRASE_WORDS)
    ngram_ids = window_numbers(words.numbers(), PHRASE_WORDS)[starts]
    ngram_ids, _ = factorize(parent_indices(ngram_offsets) << 32 | ngram_ids)
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = interval_mask(
        repeat_starts, repeat_starts + PHRASE_WORDS, len(words.starts)
    )
    return _count_by_text(is_repeated, words.offsets)
