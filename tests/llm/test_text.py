"""Test batched word splitting, line splitting and hashing against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, when, xxhash64

from patronage.llm.arrays import window_hashes, window_numbers
from patronage.llm.execution import (
    batch_udf,
    text_column,
    with_struct_fields,
    map_and_keep_duplicate_keys,
)
from patronage.llm.text import Spans, Texts
from tests.comparing import values
from tests.llm.corpora import documents, words_of
from tests.plans import plan_of, shuffle_sizes

TEXTS = st.lists(st.none() | st.text() | st.text("ab \n\té東1"), max_size=8)


def spans_to_strings(spans: Spans) -> list[list[str]]:
    strings = spans.strings().to_pylist()
    return [strings[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_spans_match_python_reference(texts):
    batch = Texts(pa.array(["skipped", *texts], pa.string())[1:])
    coalesced_texts = [text or "" for text in texts]
    assert spans_to_strings(batch.words()) == list(map(words_of, coalesced_texts))
    assert spans_to_strings(batch.lines()) == [
        text.split("\n") for text in coalesced_texts
    ]
    letters_only = (
        "".join(char if char.isalpha() else " " for char in text)
        for text in coalesced_texts
    )
    assert spans_to_strings(batch.letter_runs()) == [
        re.findall("[^ ]+", text) for text in letters_only
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", max_size=30), max_size=40))
def test_hashes_match_only_for_equal_strings_regardless_of_batch_order(texts):
    hashes = Texts(pa.array(texts, pa.string())).whole().hashes().tolist()
    assert len(set(hashes)) == len(set(texts)) == len(set(zip(hashes, texts)))
    assert (
        Texts(pa.array(texts[::-1], pa.string())).whole().hashes().tolist()
        == hashes[::-1]
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
def test_window_ids_match_only_for_equal_windows(numbers, width):
    windows = [tuple(numbers[i : i + width]) for i in range(len(numbers) - width + 1)]
    for compute_ids in (window_numbers, window_hashes):
        window_ids = compute_ids(np.array(numbers, np.int64), width).tolist()
        assert len(window_ids) == len(windows)
        assert (
            len(set(window_ids))
            == len(set(windows))
            == len(set(zip(window_ids, windows)))
        )


def test_duplicate_detection_handles_hot_key_without_skew(spark, configure):
    configure("spark.sql.shuffle.partitions", "16")
    id_col = col("id")
    key = (
        when(id_col % 3 == 0, -1)
        .when(id_col % 1000 == 1, id_col % 3000)
        .otherwise(id_col)
    )
    skewed_df = spark.range(60_000, numPartitions=4).select(
        id_col.alias("doc_id"), xxhash64(key).alias("key"), lit("").alias("text")
    )
    duplicates_df = map_and_keep_duplicate_keys(
        skewed_df, lambda batch: batch, "key long, doc_id long"
    )
    expected = [
        doc_id for doc_id in range(60_000) if doc_id % 3 == 0 or doc_id % 1000 == 1
    ]
    assert values(duplicates_df, "doc_id") == expected
    (partition_sizes,) = shuffle_sizes(duplicates_df)
    assert max(partition_sizes) < 1.5 * np.mean(partition_sizes)


def test_batch_udf_receives_valid_utf8_and_runs_once_when_filtered(spark):
    # Append bytes that are deliberately invalid UTF-8.
    malformed_df = documents(spark, ["a", None]).withColumn(
        "text", concat("text", lit(b"\xff\xc3").cast("string"))
    )
    identity_udf = batch_udf(
        spark, lambda texts: {"seen": texts.to_pylist()}, "seen string"
    )
    result_df = with_struct_fields(
        malformed_df.withColumn("a.`b", lit(1)), identity_udf(text_column())
    )
    assert result_df.columns == ["doc_id", "text", "a.`b", "seen"]
    assert values(result_df, "seen") == ["", "a\ufffd\ufffd"]
    assert plan_of(result_df.filter("seen <> ''")).count("ArrowEvalPython") == 1
