"""Test language identification on held-out documents and synthetic mixed-language texts."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from patronage.llm.language import (
    identify_languages,
    filter_by_language_share,
    train_language_model,
)
from patronage.llm.queries import document_languages, read_table
from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    random_words,
)

# Synthetic languages, distinguished by their partially overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnoé"}


def generate_text(rng: Random, **word_counts: int) -> str:
    return " ".join(
        " ".join(random_words(rng, n, ALPHABETS[lang]))
        for lang, n in word_counts.items()
    )


def make_labelled_df(spark, rows):
    return make_df(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, **{lang: 300}), lang)
        for lang in ALPHABETS
        for _ in range(20)
    ]
    edge_cases = [(None, "aa"), ("", "bb"), (generate_text(rng, aa=900), None)]
    return train_language_model(make_labelled_df(spark, rows + edge_cases))


def test_predicts_language_of_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    expected = collect_by_id(read_table(spark, folder, "documents"))
    actual = collect_by_id(document_languages(spark, folder))
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in actual.items()
    )
    is_correct = [
        row["lang_pred"] == expected[doc_id]["lang"]
        for doc_id, row in actual.items()
        if row["held_out"]
    ]
    assert actual.keys() == expected.keys() and np.mean(is_correct) >= 0.98


def test_held_out_labels_do_not_affect_predictions(spark, sample, tmp_path):
    is_held_out = F.crc32(col("doc_id").cast("string")) % 4 == 2
    corrupted_label = when(is_held_out, "xx").otherwise(col("lang"))
    relabelled_df = read_table(spark, sample, "documents").withColumn(
        "lang", corrupted_label
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(document_languages(spark, str(tmp_path))) == collect_by_id(
        document_languages(spark, sample)
    )


def test_detects_languages_and_shares_in_mixed_language_texts(spark, model):
    rng = Random(2)
    mixes = [{"aa": 200}, {"cc": 140, "aa": 60}, {"bb": 150, "aa": 90, "cc": 60}]
    mixes.append({"bb": 30_000, "cc": 100})
    df = documents(spark, [generate_text(rng, **mix) for mix in mixes])
    actual = collect_by_id(identify_languages(df, model))
    for doc_id, mix in enumerate(mixes):
        shares = {
            entry["lang"]: entry["share"] for entry in actual[doc_id]["languages"]
        }
        expected = {lang: n_words / sum(mix.values()) for lang, n_words in mix.items()}
        assert list(shares) == list(mix) and shares == pytest.approx(expected, abs=0.03)
        assert (actual[doc_id]["lang_pred"], actual[doc_id]["score"]) == next(
            iter(shares.items())
        )


def test_penalty_prevents_single_foreign_word_from_adding_language(spark, model):
    df = documents(spark, [generate_text(Random(3), aa=100) + " mnoémnoé"])
    assert len(identify_languages(df, model).first().languages) == 1
    assert len(identify_languages(df, model, penalty=0).first().languages) == 2


def test_handles_edge_case_texts_and_column_collisions(spark, model):
    texts = [*EDGE_CASE_TEXTS, "только кириллица здесь", "abc dab cab"]
    df = documents(spark, texts).withColumn("score", lit("own"))
    actual = collect_by_id(identify_languages(df, model))
    for doc_id, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert actual[doc_id]["lang_pred"] in (ALPHABETS if has_letter else ["und"])
        assert 0 <= actual[doc_id]["score"] <= has_letter
    assert actual[len(texts) - 2]["score"] == 0
    filtered_rows = values(
        filter_by_language_share(df.union(df), model), "text", "score"
    )
    assert filtered_rows.count(("abc dab cab", "own")) == 2
    assert not {text for text, _ in filtered_rows} & {
        None,
        "",
        "12 34 ... !!",
        texts[-2],
    }


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    df = documents(spark, [(None, "same words")])
    tied_model = train_language_model(
        make_labelled_df(spark, [("same words", "zz"), ("same words", "yy")])
    )
    assert values(identify_languages(df, tied_model), "lang_pred") == ["yy"]
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert values(identify_languages(df, empty_model), "lang_pred", "score") == [
        ("und", 0)
    ]
    assert identify_languages(documents(spark, []), tied_model).count() == 0
