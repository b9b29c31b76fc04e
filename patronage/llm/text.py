"""Vectorised splitting of Arrow text batches into words and lines, as UTF-8 byte spans."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.arrays import (
    mix64,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# A word is a run of characters other than ASCII whitespace.
WORD_CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"
NEWLINE = ord("\n")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges ``data[start:end]``, grouped into texts by ``offsets``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the content of each span as a string."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return bytes_to_column(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the spans by content. The ids are only valid within this batch."""
        return factorize(self.strings())[0]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each span's content, stable across batches."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        salt = mix64(np.array([seed])) | 1

        def hash_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            block = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(block + remaining.astype(np.uint64) * salt)

        lengths = self.ends - self.starts
        hashes = hash_block(self.starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        tail_blocks = (lengths[long_spans] - 1) // 8
        starts = np.repeat(self.starts[long_spans], tail_blocks) + 8 * concat_ranges(
            1, tail_blocks
        )
        block_hashes = hash_block(
            starts, np.repeat(self.ends[long_spans], tail_blocks) - starts
        )
        hashes[long_spans] += segment_sums(
            block_hashes, lengths_to_offsets(tail_blocks)
        )
        return hashes


class Texts:
    """A batch of texts in one buffer. Each is newline-terminated so no word spans two texts."""

    def __init__(self, column: pa.Array):
        terminated = pc.binary_join_element_wise(
            column.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.offsets = column_to_bytes(terminated)

    def blanks(self) -> np.ndarray:
        """Return a byte mask of ASCII whitespace."""
        return (self.data == ord(" ")) | self._among("\t", "\r")

    def ascii_letters(self) -> np.ndarray:
        """Return a byte mask of ASCII letters."""
        return self._among("a", "z") | self._among("A", "Z")

    def digits(self) -> np.ndarray:
        """Return a byte mask of ASCII digits."""
        return self._among("0", "9")

    def character_starts(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return self.data & 0xC0 != 0x80

    def beyond_ascii(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return a byte mask of the non-ASCII characters that satisfy a vectorised predicate."""
        indices = np.flatnonzero(self.data >= 0x80)
        encoded = self.data[indices]
        mask = np.zeros(len(self.data), bool)
        mask[indices] = predicate(code_points(encoded).view("<U1"))[
            np.cumsum(encoded >= 0xC0) - 1
        ]
        return mask

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the contiguous runs of bytes selected by ``mask``, which must exclude newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Split each text on ASCII whitespace."""
        return self.runs(~self.blanks())

    def letter_runs(self) -> Spans:
        """Return the runs of Unicode letters."""
        return self.runs(self.ascii_letters() | self.beyond_ascii(np.strings.isalpha))

    def alphanumeric_runs(self) -> Spans:
        """Return the runs of Unicode letters and digits."""
        is_ascii_alnum = self.ascii_letters() | self.digits()
        return self.runs(is_ascii_alnum | self.beyond_ascii(np.strings.isalnum))

    def lines(self) -> Spans:
        """Split each text on newlines. An empty text has one empty line."""
        ends = np.flatnonzero(self.data == NEWLINE)
        starts = np.append(0, ends + 1)[:-1]
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def whole(self) -> Spans:
        """Return each text as a single span."""
        starts = self.offsets[:-1]
        ends = self.offsets[1:] - 1
        return Spans(self.data, starts, ends, np.arange(len(self.offsets)))

    def _among(self, first: str, last: str) -> np.ndarray:
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)


def column_to_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column that has no nulls."""
    binary = column.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bytes_to_column(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow column from a byte buffer and its row offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
