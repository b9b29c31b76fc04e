"""Test token counts against the tokenizer libraries and verify cache reuse."""

import json
from string import ascii_letters

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from patronage.llm.bpe import resolve_tokenizer_path
from patronage.llm.queries import TOKENIZER, token_counts
from patronage.llm.token_counts import TokenCounter, count_tokens
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

TEXT_VARIANTS = [
    "Some  text",
    "some\ntext ",
    "a <|endoftext|>",
    "A <|ENDOFTEXT|>",
    "a <|ENDOFTEXT|>",
]


def make_reference_token_counter(path):
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def shared_cache(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("cache"))


@pytest.mark.parametrize(
    "name", [TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_shared_cache_isolates_counts_by_tokenizer(spark, shared_cache, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + TEXT_VARIANTS),
        (3, "x"),
        (3, "another text"),
        (None, "no id"),
    ]
    docs = documents(spark, rows).withColumns(
        {"content": lit(1), "n_tokens": lit("own")}
    )
    reference_counter = make_reference_token_counter(resolve_tokenizer_path(name))
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in rows
    ]
    actual = values(
        count_tokens(docs, TokenCounter(resolve_tokenizer_path(name)), shared_cache)
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_encodes_only_distinct_cache_misses_and_reuses_cached_counts(spark, tmp_path):
    counter = TokenCounter(resolve_tokenizer_path(TOKENIZER))
    cache_dir = str(tmp_path)
    assert count_tokens(documents(spark, []), counter, cache_dir).count() == 0
    for _ in range(2):
        count_tokens(documents(spark, TEXT_VARIANTS[:2] * 50), counter, cache_dir)
        assert spark.read.parquet(cache_dir).count() == 1

    # Seed a fake count that can only come from a cache hit.
    seed_rows = [(counter.digests(pa.array(["known"]))[0], 77)]
    seed_df = spark.createDataFrame(seed_rows, "content binary, n_tokens long")
    seed_df.write.parquet(f"{cache_dir}/tokenizer={counter.version}", "append")
    counts_df = count_tokens(
        documents(spark, ["KNOWN", "new", "some text"]), counter, cache_dir
    )
    assert values(counts_df, "doc_id", "n_tokens") == [(0, 77), (1, 1), (2, 2)]
    assert spark.read.parquet(cache_dir).count() == 3


def test_letters_with_combining_marks_share_digest_only_if_counts_match():
    texts = [
        letter + chr(mark) for letter in ascii_letters for mark in range(0x300, 0x370)
    ]
    digests = TokenCounter(resolve_tokenizer_path(TOKENIZER)).digests(pa.array(texts))
    counts = list(
        map(make_reference_token_counter(resolve_tokenizer_path(TOKENIZER)), texts)
    )
    cache = dict(zip(digests, counts))
    assert [cache[digest] for digest in digests] == counts


def test_modified_tokenizer_gets_new_version_and_ignores_truncation(tmp_path):
    truncation = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    overrides = {"normalizer": {"type": "NFKC"}, "truncation": truncation}
    path = tmp_path / "changed.json"
    path.write_text(
        json.dumps(
            json.loads(resolve_tokenizer_path(TOKENIZER).read_text()) | overrides
        )
    )
    modified_counter = TokenCounter(path)
    assert (
        modified_counter.version
        != TokenCounter(resolve_tokenizer_path(TOKENIZER)).version
    )
    assert modified_counter.count(pa.array(["a b c d", ""])).tolist() == [4, 0]


def test_flags_only_documents_above_token_limit(spark, tmp_path):
    documents(spark, ["a " * 2048, "a " * 2049]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert values(token_counts(spark, str(tmp_path))) == [
        (0, 4096, 2048, False),
        (1, 4098, 2049, True),
    ]
