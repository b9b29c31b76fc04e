"""Encode documents to BPE token ids and decode them, matching the ``tokenizers`` library.

Each batch is split into words and then into fragments (see ``merges``), and merges are applied only
to distinct fragments. There is no shuffle, truncation or padding, and no special tokens are added.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from patronage.llm.arrays import (
    to_list_array,
    factorize,
    lengths_to_offsets,
    segment_sums,
)
from patronage.llm.execution import Columns, batch_udf, text_column, with_struct_fields
from patronage.llm.merges import MergeTable, concat_lists, token_bytes
from patronage.llm.pretokens import PreTokenizer, split_independent_chunks

# Larger slices have a higher proportion of duplicate words, which are encoded only once.
ENCODING_SLICE_BYTES = 4 << 20


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(directory, filename)


class BpeCodec:
    """A byte-level BPE tokenizer built from the contents of a tokenizer JSON file.

    Raises ``ValueError`` for other tokenizer types rather than producing incorrect tokens.
    """

    def __init__(self, config: str | bytes):
        config = json.loads(config)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_plain = model.get("type") == "BPE" and not any(
            map(model.get, unsupported_options)
        )
        if not is_plain or decoder not in (None, "ByteLevel"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        self.splitter = PreTokenizer(config)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        try:
            self.merges = MergeTable(
                model["vocab"], merges, model.get("end_of_word_suffix") or ""
            )
        except KeyError as missing:
            raise ValueError(f"the vocabulary lacks the token {missing}") from None

        to_bytes = token_bytes if decoder else str.encode
        bytes_by_id = {
            token_id: to_bytes(token) for token, token_id in model["vocab"].items()
        }
        bytes_by_id |= {
            token_id: text.encode()
            for text, token_id in self.splitter.special_ids.items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )
        self._separator = b"" if decoder else b" "

    @classmethod
    def from_file(cls, path: str | Path) -> "BpeCodec":
        return cls(Path(path).read_bytes())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        tokens, chunk_indices, offsets = self._encode_chunks(texts)
        return concat_lists(tokens.take(chunk_indices), offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count for each text."""
        tokens, chunk_indices, offsets = self._encode_chunks(texts)
        return segment_sums(
            tokens.value_lengths().to_numpy()[chunk_indices], offsets, np.int64
        )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Without a decoder, tokens are joined by spaces."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
        )
        tokens = self._spellings.take(flat_ids)
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(
            to_list_array(tokens.drop_null(), offsets), self._separator
        )

    def _encode_chunks(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return the encoded distinct chunks, each chunk's index into them, and offsets by text."""
        chunks = split_independent_chunks(texts)
        codes, distinct_chunks = factorize(chunks.strings())
        is_plain, words = self.splitter.plain_words(distinct_chunks)
        mixed_tokens = self._encode_mixed(distinct_chunks.filter(~is_plain).to_pylist())
        indices = (
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )
        tokens = pa.concat_arrays([self.merges.encode(words), mixed_tokens])
        return tokens, indices[codes], chunks.offsets

    def _encode_mixed(self, chunks: list[str]) -> pa.ListArray:
        """Encode chunks that may contain multiple words or special tokens."""
        special_ids = list(self.splitter.special_ids.values())
        index_by_piece = {token_id: index for index, token_id in enumerate(special_ids)}
        piece_indices, offsets = [], [0]
        for chunk in chunks:
            for piece in self.splitter.pieces(chunk):
                piece_indices.append(
                    index_by_piece.setdefault(piece, len(index_by_piece))
                )
            offsets.append(len(piece_indices))
        words = self.merges.encode(
            pa.array(list(index_by_piece)[len(special_ids) :], pa.large_binary())
        )
        tokens = pa.concat_arrays(
            [pa.array([[token_id] for token_id in special_ids], words.type), words]
        )
        return concat_lists(
            tokens.take(np.array(piece_indices, np.int64)), np.array(offsets)
        )


def encode_documents(documents: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add a ``token_ids`` column, which is empty for null or empty text.

    Special token strings in the text are encoded as the corresponding special tokens.
    """
    spark = documents.sparkSession
    broadcast_codec = spark.sparkContext.broadcast(codec)
    encode_udf = batch_udf(
        spark,
        lambda texts: {"token_ids": broadcast_codec.value.encode(texts)},
        "token_ids array<int>",
        ENCODING_SLICE_BYTES,
    )
    return with_struct_fields(documents, encode_udf(text_column()))


def decode_documents(encoded: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    Null and unknown ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    spark = encoded.sparkSession
    broadcast_codec = spark.sparkContext.broadcast(codec)
    decode_udf = batch_udf(
        spark, lambda ids: {"bytes": broadcast_codec.value.decode(ids)}, "bytes binary"
    )
    return encoded.withColumn("decoded", _decode_utf8(decode_udf("token_ids")["bytes"]))


def round_trip_documents(documents: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in one UDF to avoid transferring the ids between steps."""
    spark = documents.sparkSession
    broadcast_codec = spark.sparkContext.broadcast(codec)

    def round_trip(texts: pa.Array) -> Columns:
        token_ids = broadcast_codec.value.encode(texts)
        return {
            "token_ids": token_ids,
            "decoded": broadcast_codec.value.decode(token_ids),
        }

    schema = "token_ids array<int>, decoded binary"
    result = batch_udf(spark, round_trip, schema, ENCODING_SLICE_BYTES)(text_column())
    return with_struct_fields(documents, result).withColumn(
        "decoded", _decode_utf8(col("decoded"))
    )


def _decode_utf8(content: Column) -> Column:
    return make_valid_utf8(content.cast("string"))
