"""Pre-tokenization: split texts into the words that byte-pair encoding (BPE) operates on.

Texts are split into chunks only at boundaries where the tokenizer is guaranteed to split too. Most
chunks are a single plain word and are normalised in bulk. Every other distinct chunk goes through
the normaliser and pre-tokenizer declared in the tokenizer file.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from patronage.llm.merges import token_bytes
from patronage.llm.text import Spans, Texts

# The two configurations with known split boundaries. The first preserves every byte and attaches a
# space to the start of the next word. The second drops whitespace and lowercases the text.
_SPACE_PRESERVING_CONFIG = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
_SPACE_DROPPING_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            _SPACE_PRESERVING_CONFIG[1] | {"use_regex": False},
        ],
    },
)

# Latin, Greek and Cyrillic letters that are already NFC-composed and have a single lowercase
# letter in every Unicode version.
PLAIN_LETTER_RANGES = ("ÀÖ", "Øö", "øį", "ıſ", "ΑΡ", "Σώ", "Ѐџ")
_PLAIN_WORD_PATTERN = f"^ ?[A-Za-z{''.join(map('-'.join, PLAIN_LETTER_RANGES))}]+$"
_SIMPLE_SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[][!-~]*")


class PreTokenizer:
    """Splits text according to a tokenizer file. Raises ``ValueError`` for unsupported configs."""

    def __init__(self, config: dict):
        steps = config["normalizer"], config["pre_tokenizer"]
        added_tokens = config["added_tokens"]
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if steps not in (_SPACE_PRESERVING_CONFIG, _SPACE_DROPPING_CONFIG) or not all(
            _SIMPLE_SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            and not any(map(token.get, unsupported_options))
            for token in added_tokens
        ):
            raise ValueError(
                "this tokenizer splits text in a way that is not supported"
            )
        self.ignores_space_and_case = steps == _SPACE_DROPPING_CONFIG
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._without_model = json.dumps(
            config | {"model": empty_model, "added_tokens": []}
        )

    def plain_words(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the chunks that are a single plain word, and their normalised bytes."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN)
        words = chunks.filter(is_plain)
        if self.ignores_space_and_case:
            words = pc.utf8_lower(pc.ascii_ltrim_whitespace(words))
        return is_plain.to_numpy(zero_copy_only=False), words.cast(pa.large_binary())

    def pieces(self, chunk: str) -> Iterator[bytes | int]:
        """Pre-tokenize an arbitrary chunk, yielding words as bytes and special tokens as ids."""
        normalizer, pre_tokenizer = self._steps
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                yield self.special_ids[part]
            else:
                normalized = (
                    part if normalizer is None else normalizer.normalize_str(part)
                )
                yield from (
                    token_bytes(word)
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )

    @cached_property
    def _steps(self) -> tuple:
        tokenizer = Tokenizer.from_str(self._without_model)
        return tokenizer.normalizer, tokenizer.pre_tokenizer

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_steps"}


def split_independent_chunks(column: pa.Array) -> Spans:
    """Split texts into chunks that can be encoded independently without changing the tokens.

    It is safe to split where whitespace begins, and around a plain word that is preceded by a
    single whitespace character and followed by an ASCII character. A space stays attached to the
    following word.
    """
    texts = Texts(column)
    data = texts.data
    is_whitespace = texts.blanks()
    text_ends = texts.offsets[1:] - 1
    may_be_space = (data <= ord(" ")) | texts.beyond_ascii(np.strings.isspace)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_whitespace[1:] & ~may_be_space[:-1]
    is_boundary[texts.offsets[:-1]] = is_boundary[text_ends] = True

    letter_runs = texts.runs(
        texts.ascii_letters() | texts.beyond_ascii(_is_plain_letter)
    )
    prev_positions = letter_runs.starts - 1
    is_word = (
        is_whitespace[prev_positions]
        & is_boundary[prev_positions]
        & (data[letter_runs.ends] < 0x80)
    )
    is_boundary[letter_runs.ends[is_word]] = True
    is_boundary[letter_runs.starts[is_word & (data[prev_positions] != ord(" "))]] = True

    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.delete(
        np.arange(len(boundaries)), np.searchsorted(boundaries, text_ends)
    )
    starts = boundaries[start_indices]
    return Spans(
        data,
        starts,
        boundaries[start_indices + 1],
        np.searchsorted(starts, texts.offsets),
    )


def _is_plain_letter(characters: np.ndarray) -> np.ndarray:
    bounds = [
        bound
        for first, last in PLAIN_LETTER_RANGES
        for bound in (ord(first), ord(last) + 1)
    ]
    return np.searchsorted(bounds, characters.view(np.uint32), "right") % 2 == 1
