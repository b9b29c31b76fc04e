"""Test repeated passage removal against a brute-force sliding-window reference."""

import re
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from patronage.llm.passages import drop_repeated_passages
from patronage.llm.queries import read_table, texts_without_repeats
from patronage.llm.suffixes import Minimisers, PassageRules
from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    words_of,
)


def assert_matches_brute_force(actual: dict, texts: dict, window_size: int) -> None:
    occurrences = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = words_of(text)
        for start in range(len(words) - window_size + 1):
            occurrences[tuple(words[start : start + window_size])].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for first, *duplicates in occurrences.values():
        for doc_id, start in duplicates:
            removed[doc_id].update(range(start, start + window_size))
        for doc_id, start in [first, *duplicates] if duplicates else []:
            repeated[doc_id].update(range(start, start + window_size))
    for doc_id, text in texts.items():
        row = actual[doc_id]
        spans = (
            range(passage["first_word"], sum(passage.values()))
            for passage in row["passages"]
        )
        assert [index for span in spans for index in span] == sorted(repeated[doc_id])
        assert row["n_repeated_words"] == len(repeated[doc_id])
        assert row["n_removed_words"] == len(removed[doc_id])
        leading_whitespace, *words = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text or ""
        )
        retained_words = (
            word for index, word in enumerate(words) if index not in removed[doc_id]
        )
        assert row["text"] == (text and leading_whitespace + "".join(retained_words))


@pytest.mark.parametrize(
    "rules, piece_suffixes",
    [
        (PassageRules(16, 4), 10_000),
        (PassageRules(14, 9), 3),
        (PassageRules(13, 13), 256),
    ],
)
def test_matches_brute_force_on_two_word_vocabulary_with_partial_matches(
    spark, rules, piece_suffixes
):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b\n"], k=rng.randint(0, 120))) for _ in range(90)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "c " * 500, " d e f" * 40]
    actual = collect_by_id(
        drop_repeated_passages(documents(spark, texts), rules, piece_suffixes)
    )
    assert_matches_brute_force(actual, dict(enumerate(texts)), rules.min_words)


def test_deduplicates_overlapping_excerpts_of_widely_shared_passage(spark):
    rng = Random(2)
    passage, texts = random_words(rng, 150), []
    for _ in range(700):
        start = rng.randrange(60)
        excerpt = passage[start : start + rng.randint(45, 90)]
        texts.append(
            " ".join(
                random_words(rng, rng.randrange(30)) + excerpt + random_words(rng, 5)
            )
        )
    for length in (49, 50, 51):
        shared = random_words(rng, length)
        texts += [
            " ".join(random_words(rng, 70) + shared),
            "\t".join(shared + random_words(rng, 9)),
        ]
    actual = collect_by_id(drop_repeated_passages(documents(spark, texts)))
    assert_matches_brute_force(actual, dict(enumerate(texts)), 50)
    assert [actual[doc_id]["n_removed_words"] for doc_id in range(700, 706)] == [
        0,
        0,
        0,
        50,
        0,
        51,
    ]


def test_matches_brute_force_on_sample_corpus(spark, sample):
    texts = dict(values(read_table(spark, sample, "documents"), "doc_id", "text"))
    assert_matches_brute_force(
        collect_by_id(texts_without_repeats(spark, sample)), texts, 50
    )


def test_minimisers_select_small_fraction_of_suffixes():
    text = " ".join(random_words(Random(3), 36_000))
    batch = pa.record_batch({"doc_id": [1], "text_hash": [1], "text": [text]})
    assert len(Minimisers(batch, PassageRules()).seeds()["key"]) == pytest.approx(
        2000, rel=0.1
    )


def test_handles_edge_case_ids_duplicate_rows_and_column_collisions(spark):
    text_a, text_b, text_c = (
        " ".join(random_words(Random(seed), 60)) for seed in range(3)
    )
    df = documents(
        spark,
        [
            (None, text_a),
            (-4, text_a),
            (2, text_b),
            (2, text_b),
            (2, text_c),
            (3, text_b),
        ],
    )
    df = df.withColumns({name: lit("own") for name in ("passages", "key", "text_hash")})
    cleaned_df = drop_repeated_passages(df)
    assert values(cleaned_df, "doc_id", "n_repeated_words", "text", "key") == [
        (*row, "own")
        for row in [
            (-4, 60, ""),
            (2, 0, text_c),
            *[(2, 60, text_b)] * 2,
            (3, 60, ""),
            (None, 60, text_a),
        ]
    ]


def test_handles_empty_corpus(spark):
    assert drop_repeated_passages(documents(spark, [])).count() == 0
