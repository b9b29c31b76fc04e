"""SimHash fingerprints of sliding windows, and an index for Hamming radius search."""

from collections.abc import Collection

import numpy as np

from patronage.llm.arrays import lengths_to_offsets

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
# Sized so that the bit counts for a batch of windows fit in the CPU cache.
_WINDOW_BATCH_SIZE = 4096


def window_fingerprints(
    features: np.ndarray, widths: Collection[int]
) -> dict[int, np.ndarray]:
    """Compute the SimHash (bitwise majority) of every sliding window of 64-bit features, per width.

    A window's bit counts are the difference of two prefix sums. The counters are summed eight bytes
    at a time; carries between adjacent counters cancel out in the subtraction.
    """
    max_width = max(widths)
    counter_dtype = np.min_scalar_type(max_width)
    batch_size = max(_WINDOW_BATCH_SIZE, max_width)
    fingerprints_by_width = {
        width: np.empty(max(len(features) - width + 1, 0), np.uint64)
        for width in widths
    }
    for start in range(0, len(features), batch_size):
        batch = np.append(
            np.uint64(0), features[start : start + batch_size + max_width - 1]
        )
        bits = np.unpackbits(batch.view(np.uint8)).astype(counter_dtype, copy=False)
        prefix_sums = np.cumsum(bits.view(np.uint64).reshape(len(batch), -1), axis=0)
        for width, fingerprints in fingerprints_by_width.items():
            target = fingerprints[start : start + batch_size]
            counts = (
                prefix_sums[width : width + len(target)] - prefix_sums[: len(target)]
            )
            target[:] = np.packbits(counts.view(counter_dtype) > width // 2).view(
                np.uint64
            )
    return fingerprints_by_width


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four blocks of 16 bits.

    Fingerprints within the radius differ by at most ``radius // 4`` bits in at least one block.
    Each block's table indexes a fingerprint under every value within that distance of its own, so
    four lookups find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            neighbours = (block[:, None] ^ flip_masks).ravel()
            postings = (
                np.argsort(neighbours, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            counts = np.bincount(neighbours, minlength=_BLOCK_VALUES)
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        pairs = [np.zeros(0, np.int64)]
        for block, (is_occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_indices = np.flatnonzero(is_occupied.take(block))
            values = block[query_indices].astype(np.intp)
            cursors = offsets[values]
            ends = offsets[values + 1]
            while len(query_indices):
                candidates = postings.take(cursors)
                distances = np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints.take(candidates)
                )
                matches = np.flatnonzero(distances <= self._radius)
                pairs.append(query_indices[matches] << 32 | candidates[matches])
                remaining = np.flatnonzero(cursors + 1 < ends)
                query_indices = query_indices[remaining]
                cursors = cursors[remaining] + 1
                ends = ends[remaining]
        unique_pairs = np.unique(np.concatenate(pairs))
        return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
