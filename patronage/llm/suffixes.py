"""Batch operations for a sparse word-level suffix array: suffix sampling and comparison.

A *window* is a sequence of ``min_words`` words, and a *seed* is a shorter n-gram within it. The
window's *minimiser* is the position of the seed with the smallest hash, leftmost on ties. Equal
windows have their minimisers at the same offset, so sorting only the suffixes that start at
minimisers is enough to group all duplicates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.arrays import (
    to_list_array,
    reduce_windows,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    window_hashes,
    window_starts,
)
from patronage.llm.execution import DOCUMENT_KEY, Columns
from patronage.llm.text import Spans, Texts

SEEDS_SCHEMA = "doc_id long, text_hash long, key long, position int"
SUFFIXES_SCHEMA = (
    "key long, run_size long, doc_id long, text_hash long, position int, windows int, "
    "before string, text string"
)
MATCHES_SCHEMA = "doc_id long, text_hash long, start int, end int, later boolean, key long, fingerprint long"


@dataclass(frozen=True)
class PassageRules:
    """Settings for detecting duplicate passages of at least ``min_words`` consecutive words.

    About two in every ``min_words - seed_words + 2`` suffixes are sampled. Shorter seeds sample
    fewer suffixes but produce more false candidates. The seed length does not affect the result.
    """

    min_words: int = 50
    seed_words: int = 16

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("a seed needs between one and min_words words")


class Minimisers:
    """The suffixes sampled from a text batch, each with the windows that share its minimiser."""

    def __init__(self, batch: pa.RecordBatch, rules: PassageRules):
        self._batch, self._rules = batch, rules
        self._words = Texts(batch["text"]).words()
        self._seeds = window_hashes(self._words.hashes(), rules.seed_words)
        windows, _ = window_starts(self._words.offsets, rules.min_words)
        minimisers = _sliding_argmin(
            self._seeds, rules.min_words - rules.seed_words + 1
        )[windows]
        runs = run_offsets(minimisers)
        self._places = minimisers[runs[:-1]]
        self._first_window = windows[runs[:-1]]
        self._windows = np.diff(runs)

    def seeds(self) -> Columns:
        """Return the location of each sampled suffix, with its seed hash as the sort key."""
        rows = np.searchsorted(self._words.offsets, self._places, "right") - 1
        return self._located(rows, self._places)

    def suffixes(self, candidates: pa.ListArray) -> Columns:
        """Return the suffixes at the candidate positions, with all words their windows cover."""
        rows = pc.list_parent_indices(candidates).to_numpy()
        entries = candidates.flatten()
        word_indices = self._words.offsets[rows] + entries.field("position").to_numpy()
        suffix_indices = np.searchsorted(self._places, word_indices)
        first_window = self._first_window[suffix_indices]
        n_windows = self._windows[suffix_indices]
        words = self._words.strings().cast(pa.string())

        def join_words(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            selected = words.take(concat_ranges(starts, ends - starts))
            return pc.binary_join(
                to_list_array(selected, lengths_to_offsets(ends - starts)), " "
            )

        return self._located(rows, word_indices) | {
            "run_size": entries.field("run_size"),
            "windows": n_windows,
            "before": join_words(first_window, word_indices),
            "text": join_words(
                word_indices, first_window + n_windows - 1 + self._rules.min_words
            ),
        }

    def _located(self, rows: np.ndarray, word_indices: np.ndarray) -> dict:
        document_key = {name: self._batch[name].take(rows) for name in DOCUMENT_KEY}
        positions = word_indices - self._words.offsets[rows]
        return document_key | {"key": self._seeds[word_indices], "position": positions}


def match_adjacent_suffixes(batch: pa.RecordBatch, rules: PassageRules) -> Columns:
    """Compare each sorted suffix with the previous one, extending the match left and right.

    Adjacent suffixes that share a window form a chain. Its members are emitted as word ranges, and
    all but the first in corpus order are flagged ``later``. A window can have several chains, split
    by a suffix with different left context or by a batch boundary. If the run of equal keys could
    contain another chain, the earliest member is also emitted with the window's ``fingerprint``.
    """
    before = Texts(batch["before"]).words()
    after = Texts(batch["text"]).words()
    left_match = _common_affix_lengths(before, from_end=True)
    right_match = _common_affix_lengths(after, from_end=False)

    # Element [shift, suffix] represents the window starting `shift` words before that suffix.
    shift = np.arange(rules.min_words - rules.seed_words + 1)[:, None]
    has_window = (shift <= before.counts) & (
        shift > before.counts - batch["windows"].to_numpy()
    )
    is_match = (
        has_window & (left_match >= shift) & (right_match >= rules.min_words - shift)
    )
    chain_offsets = np.append(np.flatnonzero(~is_match), is_match.size)
    lengths = np.diff(chain_offsets)
    ranks = np.broadcast_to(_corpus_order(batch), is_match.shape)
    min_ranks = np.repeat(
        np.minimum.reduceat(ranks.ravel(), chain_offsets[:-1]), lengths
    )
    is_later = ranks > min_ranks.reshape(is_match.shape)
    chain_sizes = np.repeat(lengths, lengths).reshape(is_match.shape)

    rows, min_shifts, max_shifts, states = _run_length_encode(
        (chain_sizes > 1) + is_later.astype(np.int8)
    )
    needs_fingerprint = has_window & ~is_later & _may_continue(batch, chain_sizes)
    head_shifts, head_rows = np.nonzero(needs_fingerprint)
    fingerprints = _fingerprints(before, after, head_rows, head_shifts, rules.min_words)
    is_range = np.arange(len(rows) + len(head_rows)) < len(rows)
    rows = np.append(rows, head_rows)
    positions = batch["position"].to_numpy()[rows]
    return {
        **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
        "start": positions - np.append(max_shifts, head_shifts),
        "end": positions - np.append(min_shifts, head_shifts) + rules.min_words,
        "later": np.pad(states == 2, (0, len(head_rows))),
        "key": pa.array(batch["key"].to_numpy()[rows], mask=is_range),
        "fingerprint": pa.array(np.pad(fingerprints, (len(states), 0)), mask=is_range),
    }


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    packed = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    return (reduce_windows(packed, width, np.minimum) & 0xFFFFFFFF).view(np.int64)


def _common_affix_lengths(words: Spans, from_end: bool) -> np.ndarray:
    """Count the leading or trailing words that each text shares with the previous one."""
    word_ids, counts = words.numbers(), words.counts
    max_lengths = np.minimum(counts[1:], counts[:-1])
    steps = concat_ranges(0, max_lengths)
    offsets = lengths_to_offsets(max_lengths)
    pairs = parent_indices(offsets)
    anchors, deltas = (
        (words.offsets[1:] - 1, -steps) if from_end else (words.offsets[:-1], steps)
    )
    previous = anchors[:-1][pairs] + deltas
    current = anchors[1:][pairs] + deltas
    mismatches = np.flatnonzero(word_ids[previous] != word_ids[current])
    first_mismatch = np.append(mismatches, len(steps))[
        np.searchsorted(mismatches, offsets[:-1])
    ]
    return np.append(0, np.minimum(first_mismatch - offsets[:-1], max_lengths))


def _corpus_order(batch: pa.RecordBatch) -> np.ndarray:
    """Return dense ranks by id (nulls first), text hash and position. Duplicate rows tie."""
    ids = batch["doc_id"]
    columns = [ids.is_valid().cast(pa.int8()), ids.fill_null(0), batch["text_hash"]]
    keys = [column.to_numpy() for column in (*columns, batch["position"])]
    order = np.lexsort(keys[::-1])
    ranks = np.empty(len(batch), np.int32)
    ranks[order] = parent_indices(run_offsets(*(key[order] for key in keys)))
    return ranks


def _may_continue(batch: pa.RecordBatch, chain_sizes: np.ndarray) -> np.ndarray:
    """Check whether each run spans batches or is long enough for a gap and a second chain."""
    lengths = np.diff(run_offsets(batch["key"].to_numpy()))
    local_run_sizes = np.repeat(lengths, lengths)
    return (local_run_sizes < batch["run_size"].to_numpy()) | (
        chain_sizes + 2 <= local_run_sizes
    )


def _run_length_encode(states: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the suffix index, min and max shift, and state of each run of a non-zero state."""
    width = len(states) + 1
    flat = np.pad(states.T, ((0, 0), (0, 1))).ravel()
    runs = run_offsets(flat)
    is_nonzero = flat[runs[:-1]] > 0
    first = runs[:-1][is_nonzero]
    last = runs[1:][is_nonzero] - 1
    return first // width, first % width, last % width, flat[first]


def _fingerprints(
    before: Spans, after: Spans, rows: np.ndarray, shifts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the windows that start ``shifts`` words before the given suffixes."""
    insert_indices = np.repeat(after.offsets[:-1], before.counts)
    hashes = np.insert(after.hashes(), insert_indices, before.hashes())
    suffix_starts = before.offsets[1:] + after.offsets[:-1]
    return window_hashes(hashes, width)[suffix_starts[rows] - shifts].view(np.int64)
