"""Test text statistics against a Python reference and the classifier on held-out labels."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from patronage.llm.quality import score_quality, fit_platt_scaling, train_quality_model
from patronage.llm.queries import read_table
from patronage.llm.text_statistics import compute_text_statistics
from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_words,
    words_of,
)


def reference_statistics(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


@settings(deadline=None)
@example(EDGE_CASE_TEXTS)
@example(["a b c a b c d\n\n \n \na b c a b c d", "a b", "c a b c"])
@given(st.lists(st.none() | st.text() | st.text("a \n#é", min_size=20), max_size=6))
def test_statistics_match_reference(texts):
    actual = compute_text_statistics(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert {
            name: column[i] for name, column in actual.items()
        } == reference_statistics(text)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    docs = read_table(spark, input_dir, "documents")
    labels_df = read_table(spark, input_dir, "labels")
    model = train_quality_model(docs, labels_df.filter("doc_id % 3 > 0"), max_rows=2000)
    scored_df = score_quality(
        docs.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"), model
    )
    y_true, probability = np.array(values(scored_df, "quality", "probability")).T
    assert ((probability >= 0.5) == y_true).mean() >= 0.93
    assert ((probability - y_true) ** 2).mean() < 0.5 * y_true.var()
    for mask in (probability >= 0.5, probability < 0.5):
        assert probability[mask].mean() == pytest.approx(y_true[mask].mean(), abs=0.08)


def test_platt_scaling_recovers_known_coefficients_and_stays_finite():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    y_true = rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * margins))
    assert fit_platt_scaling(margins, y_true) == pytest.approx((3, -1), abs=0.12)
    assert np.isfinite(fit_platt_scaling(margins, margins > 0)).all()
    assert np.isfinite(fit_platt_scaling(np.ones(4), np.array([True, False] * 2))).all()


@pytest.mark.parametrize(
    "given_labels",
    [
        [],
        [(20, 1), (21, None), (None, 0), (99, 0)],
        [(doc_id, 0) for doc_id in range(10)] + [(20, 1)] * 2,
    ],
    ids=["none", "one class", "odd texts"],
)
def test_quality_rules_apply_regardless_of_labels(spark, given_labels):
    words = random_words(Random(2), 50)
    half_repeated = words[:13] + words[:39]
    texts = [
        *EDGE_CASE_TEXTS,
        (20, " ".join(words)),
        (20, " ".join(words)),
        (21, " ".join(words[1:])),
    ]
    texts += [
        (22, " ".join(half_repeated)),
        (23, " ".join(half_repeated[:-1])),
        (None, "a " * 80),
    ]
    docs = documents(spark, texts).withColumns(
        {"kept": lit("own"), "label": lit("own")}
    )
    model = train_quality_model(docs, labels(spark, given_labels))
    scored_rows = score_quality(docs, model).toArrow().to_pylist()
    assert sorted(row["doc_id"] for row in scored_rows if not row["base_failed"]) == [
        20,
        20,
        22,
    ]
    for row in scored_rows:
        assert 0 <= row["probability"] <= 1 and (
            given_labels or row["probability"] == 0.5
        )
        assert row["kept"] == (not row["base_failed"] and row["probability"] >= 0.5)
        assert (row["grade"] != "low") == row["kept"]
    assert score_quality(documents(spark, []), model).count() == 0
