"""Test the five pipeline stages on a synthetic corpus that exercises each of them."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, split, when
from tokenizers import Tokenizer

import corpus_pipeline
from patronage.llm.bpe import resolve_tokenizer_path
from patronage.llm.queries import TOKENIZER
from patronage.sources.scratch import materialize
from tests.comparing import values
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    make_df,
    random_words,
)

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


def write_benchmark(spark, directory, items) -> None:
    df = make_df(spark, enumerate(items), item_id=pa.int64(), text=pa.string())
    df.write.parquet(str(directory / "benchmark.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    benchmark_item = " ".join(random_words(rng, 30))
    footer = " ".join(random_words(rng, 8))
    bodies = {doc_id: " ".join(random_words(rng, 200)) for doc_id in [*range(20), None]}
    bodies[19] = " ".join(random_words(rng, 30_000))
    bodies |= {
        20: bodies[3],
        21: " ".join(apply_random_edits(rng, bodies[4].split(), 2)),
    }
    bodies[22] = f"{' '.join(random_words(rng, 100))} {benchmark_item}"
    texts = {doc_id: f"{body}\n{footer}" for doc_id, body in bodies.items()}
    texts |= {23: None, 24: "", 25: "12 34", 26: "совсем другой язык", 27: footer}
    rows = [
        (doc_id, text, None if doc_id in (5, 26) else "aa", None, None)
        for doc_id, text in texts.items()
    ]
    conflicting_cols = (
        "score",
        "matches",
        "component_id",
        "n_lines",
        "token_ids",
        "text_hash",
    )
    docs = make_df(spark, rows + rows[:1], **COLUMNS).withColumns(
        dict.fromkeys(conflicting_cols, lit(7))
    )
    write_benchmark(spark, tmp_path, [benchmark_item])

    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append(values(docs, "doc_id"))
        assert docs.dtypes == input_dtypes and set(values(docs, *conflicting_cols)) == {
            (7,) * len(conflicting_cols)
        }
    assert ids_by_stage == [
        [0, *range(23), 27, None],
        [0, *range(23), None],
        [*range(20), 22, None],
        [*range(20), None],
    ]
    assert values(docs, "doc_id", "text", "n_chars") == [
        (doc_id, bodies[doc_id], len(bodies[doc_id])) for doc_id in ids_by_stage[-1]
    ]

    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    encoded = collect_by_id(corpus_pipeline.tokenize(spark, docs, str(tmp_path)))
    assert encoded.keys() == set(ids_by_stage[-1])
    for doc_id, row in encoded.items():
        assert row["token_ids"] == reference_tokenizer.encode(bodies[doc_id]).ids
        assert row["decoded"] == reference_tokenizer.decode(row["token_ids"])


def test_near_deduplication_keeps_one_copy_with_body_intact(spark, tmp_path):
    rng = Random(2)
    paragraphs = [random_words(rng, 80) for _ in range(5)]
    footer = " ".join(random_words(rng, 8))

    def make_variant(edited_index: int | None) -> str:
        lines = (
            apply_random_edits(rng, words, i == edited_index)
            for i, words in enumerate(paragraphs)
        )
        return "\n".join(map(" ".join, lines))

    expected_texts = [
        make_variant(None),
        *(" ".join(random_words(rng, 100)) for _ in range(10)),
    ]
    bodies = expected_texts + [make_variant(i % 5) for i in range(30)]
    docs = documents(spark, [f"{body}\n{footer}" for body in bodies])
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert values(docs, "doc_id", "text") == list(enumerate(expected_texts))


def test_removes_dominant_boilerplate_and_preserves_near_duplicate_body(
    spark, tmp_path
):
    rng = Random(4)

    def make_line(num_words: int) -> str:
        return " ".join(random_words(rng, num_words))

    footer = make_line(150)
    article = make_line(200)
    notice = make_line(600)
    pages, comments, long_pages = (
        [make_line(size) for _ in range(12)] for size in (60, 80, 2000)
    )
    variants = [f"{article}\n{make_line(3)}" for _ in range(20)]
    # The pages look like near-duplicates until the shared notice is removed.
    texts = [f"{page}\n{footer}\n{notice}" for page in pages]
    texts += [f"{page}\n{notice}" for page in long_pages]
    texts += [f"{article}\n{comment}" for comment in comments]
    docs = documents(spark, [*texts, *variants, texts[0]])
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
    expected_texts = [*pages, *long_pages, *comments, variants[0]]
    assert values(docs, "doc_id", "text") == list(enumerate(expected_texts))


def test_detects_frequent_benchmark_leaks_after_boilerplate_removal(spark, tmp_path):
    rng = Random(3)

    def make_line(num_words: int) -> str:
        return " ".join(random_words(rng, num_words))

    line_lengths = [(15, 20, 15), (9, 20, 2), (7, 20, 7), (2, 20, 3)]
    items = ["\n".join(map(make_line, lengths)) for lengths in line_lengths]
    texts = [
        make_line(100),
        f"{make_line(50)} {items[2].splitlines()[0]} {make_line(50)}",
    ]
    texts += [
        f"{make_line(100)} {item} {make_line(100)}" for item in items for _ in range(12)
    ]
    write_benchmark(spark, tmp_path, items)
    docs = documents(spark, texts)
    docs = materialize(corpus_pipeline.remove_boilerplate(spark, docs, str(tmp_path)))
    assert docs.filter(F.size(split("text", "\n")) == 2).count() == 12 * len(items)
    decontaminated_df = corpus_pipeline.remove_benchmark_leaks(
        spark, docs, str(tmp_path)
    )
    assert values(decontaminated_df, "doc_id") == [0, 1]


def test_failed_run_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    documents(spark, ["a", "b", "c"]).write.parquet(str(tmp_path / "documents.parquet"))
    failing_predicate = when(col("doc_id") == 2, raise_error("power cut")).otherwise(
        True
    )

    def run_pipeline(**predicates):
        stages = [
            (
                name,
                lambda spark, docs, input_dir, predicate=predicate: docs.filter(
                    predicate
                ),
            )
            for name, predicate in predicates.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    with pytest.raises(Exception, match="power cut"):
        run_pipeline(first="doc_id > 0", second=failing_predicate)
    results = run_pipeline(first=failing_predicate, second="doc_id > 1")
    assert [values(df, "doc_id") for df in results.values()] == [[1, 2], [2]]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, [], **COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
