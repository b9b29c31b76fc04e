"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last preserve their input columns, so any stage can be run or skipped independently.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from patronage.llm.bpe import BpeCodec, round_trip_documents, resolve_tokenizer_path
from patronage.llm.decontamination import drop_contaminated
from patronage.llm.execution import checkpoint
from patronage.llm.jaccard import drop_near_duplicates
from patronage.llm.language import filter_by_language_share, train_language_model
from patronage.llm.line_templates import TemplateRules, drop_template_lines
from patronage.llm.queries import CONTAMINATION_RULES, TOKENIZER, read_table
from patronage.llm.shingles import SimilarityRules
from patronage.llm.text import WORD_CHARACTER_PATTERN
from patronage.session import build_session
from patronage.sources.files import Folder

NEAR_DUPLICATE_SIMILARITY = SimilarityRules()
# Lines shared only by near-duplicates are left for the next stage, which keeps one document per
# group. Documents it will not merge count towards the boilerplate threshold, however similar.
BOILERPLATE_RULES = TemplateRules(
    version_similarity=1 / 3, near_copies=NEAR_DUPLICATE_SIMILARITY
)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages labelled in ``lang``.

    Documents whose text is null, empty or has no letters are dropped. Unlabelled documents are
    classified like the rest; if no document has a label, the result is empty.
    """
    return filter_by_language_share(docs, train_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates and recompute ``n_chars``.

    Documents with null or empty text, or with no words remaining, are dropped.
    """
    cleaned = drop_template_lines(docs, BOILERPLATE_RULES, report=False)
    cleaned = cleaned.filter(col("text").rlike(WORD_CHARACTER_PATTERN))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 5-word shingle Jaccard similarity >= 0.8, keeping the lowest ID per group.

    Texts with no words never match another document and are kept. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept.

    Partial matches count too, because boilerplate removal strips lines from widely quoted items.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), CONTAMINATION_RULES
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs, token count and decoded text per row. Null text yields no tokens."""
    codec = BpeCodec.from_file(resolve_tokenizer_path(TOKENIZER))
    return round_trip_documents(docs, codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "decoded",
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet after each."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like ``run``, but write each result under ``output`` and return the results by stage name.

    A result is renamed to its final path only once fully written, so an interrupted run resumes
    from the first incomplete stage. Use a different ``output`` for different input.
    """
    output_dir, results = Folder(spark, output), {}
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_dir.has(name):
            staging_name = f"_{name}-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{staging_name}")
            output_dir.move(staging_name, name)
        docs = results[name] = spark.read.parquet(f"{output}/{name}")
    return results


def main() -> None:
    """Run the pipeline with checkpoints and print each stage's output row count."""
    parser = ArgumentParser(
        description="Clean, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the results; finished stages are not redone"
    )
    args = parser.parse_args()
    for name, df in run_with_checkpoints(
        build_session(), args.tables, args.output
    ).items():
        print(f"{name}: {df.count()} documents")


if __name__ == "__main__":
    main()
