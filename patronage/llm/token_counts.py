"""Token counts, cached by content and tokenizer.

The cache is a Parquet directory of content digests and counts, partitioned by tokenizer digest.
Each run joins the corpus to the cache, tokenizes one document per missing digest, and appends the
new counts. Concurrent runs may write duplicate counts, which is harmless.
"""

from collections.abc import Callable
from functools import cached_property
from hashlib import blake2b
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, struct

from patronage.llm.arrays import to_list_array
from patronage.llm.bpe import ENCODING_SLICE_BYTES, BpeCodec
from patronage.llm.execution import (
    DOCUMENT_KEY,
    Columns,
    join_on_document_key,
    batch_udf,
    checkpoint,
    document_key_columns,
    text_column,
)
from patronage.llm.text import Texts
from patronage.operators.keys import broadcast_if_small, join_null_safe
from patronage.sources.files import Folder

_DIGEST_BYTES = 16
# Some combining marks compose with a lowercase letter but not its uppercase form, e.g. j + caron.
_CAPITAL_WITH_MARK_PATTERN = r"[A-Z]\p{M}"
# Part of the tokenizer version, to invalidate counts cached under an older text normalisation.
_NORMALISATION = 2


class TokenCounter:
    """Token counter matching ``tokenizers`` (.json files) or ``sentencepiece`` (.model files).

    No special tokens are added, and truncation and padding are disabled. ``version`` depends on
    the file's content, the library version and the text normalisation used for digests.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_bytes()
        self._is_piece_model = Path(path).suffix == ".model"
        library = sentencepiece if self._is_piece_model else tokenizers
        version_header = (
            f"{library.__name__} {library.__version__} {_NORMALISATION}\n".encode()
        )
        self.version = _digest(version_header + self._definition).hex()
        self._codec = (
            None if self._is_piece_model else _codec_if_supported(self._definition)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self._codec:
            return self._codec.count(texts)
        return np.array(
            [len(self._library_encode(text)) for text in texts.to_pylist()], np.int64
        )

    def digests(self, texts: pa.Array) -> list[bytes]:
        """Return content digests that are equal only for texts with the same tokens.

        ASCII case and whitespace are normalised first if the tokenizer ignores them. Case still
        matters in special tokens and before combining marks, so such texts are not lowercased.
        """
        if self._codec and self._codec.splitter.ignores_space_and_case:
            special_patterns = (
                rf"(?i:\Q{token}\E)" for token in self._codec.splitter.special_ids
            )
            case_sensitive = pc.match_substring_regex(
                texts, "|".join([_CAPITAL_WITH_MARK_PATTERN, *special_patterns])
            )
            words = Texts(
                pc.if_else(case_sensitive, texts, pc.ascii_lower(texts))
            ).words()
            texts = pc.binary_join(
                to_list_array(words.strings().cast(pa.string()), words.offsets), " "
            )
        return [_digest(text) for text in texts.cast(pa.binary()).to_pylist()]

    @cached_property
    def _library_encode(self) -> Callable:
        if self._is_piece_model:
            return sentencepiece.SentencePieceProcessor(
                model_proto=self._definition
            ).encode
        tokenizer = tokenizers.Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_library_encode"
        }


def count_tokens(
    documents: DataFrame, counter: TokenCounter, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, the text size ``n_bytes`` and ``n_tokens`` for each row.

    The cache is updated eagerly. Null text is treated as empty. Duplicate rows, and rows with a
    shared or null id, each get the count for their own text.
    """
    spark = documents.sparkSession
    broadcast_counter = spark.sparkContext.broadcast(counter)
    partition_path = f"{str(cache_dir).rstrip('/')}/tokenizer={counter.version}"

    def digest_texts(texts: pa.Array) -> Columns:
        return {"content": broadcast_counter.value.digests(texts)}

    def count_texts(texts: pa.Array) -> Columns:
        return {"n_tokens": broadcast_counter.value.count(texts)}

    digest = batch_udf(spark, digest_texts, "content binary")(text_column())["content"]
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    digests = checkpoint(
        documents.select(
            *document_key_columns(), n_bytes.alias("n_bytes"), digest.alias("content")
        )
    )
    unique_docs = digests.groupBy("content").agg(
        F.min(struct(*DOCUMENT_KEY)).alias("example")
    )
    misses = unique_docs.join(
        _read_cached_counts(spark, partition_path), "content", "left_anti"
    )
    misses = checkpoint(misses.select("example.*", "content"))
    if not misses.isEmpty():
        texts = documents.select("doc_id", "text")
        uncached_docs, content = join_on_document_key(
            texts, broadcast_if_small(misses), "inner"
        )
        count_udf = batch_udf(spark, count_texts, "n_tokens long", ENCODING_SLICE_BYTES)
        new_counts = uncached_docs.select(content, count_udf(text_column())["n_tokens"])
        new_counts.toDF("content", "n_tokens").hint("rebalance").write.parquet(
            partition_path, "append"
        )

    cached_counts = _read_cached_counts(spark, partition_path)
    counts = cached_counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return join_null_safe(digests, counts, ["content"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    Folder(spark, partition_path).create()
    return spark.read.schema("content binary, n_tokens long").parquet(partition_path)


def _codec_if_supported(definition: bytes) -> BpeCodec | None:
    try:
        return BpeCodec(definition)
    except ValueError:
        return None


def _digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=_DIGEST_BYTES).digest()
