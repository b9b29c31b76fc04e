"""Queries that run each corpus operator on the full tables in a folder with production settings."""

from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from patronage.llm.arrays import lengths_to_offsets
from patronage.llm.bpe import (
    BpeCodec,
    decode_documents,
    encode_documents,
    resolve_tokenizer_path,
)
from patronage.llm.decontamination import MatchRules, flag_contamination
from patronage.llm.execution import Columns, batch_udf
from patronage.llm.jaccard import label_components
from patronage.llm.language import identify_languages, train_language_model
from patronage.llm.line_templates import drop_template_lines
from patronage.llm.passages import drop_repeated_passages
from patronage.llm.quality import score_quality, train_quality_model
from patronage.llm.quotations import QuotationRules
from patronage.llm.sharding import Topology, assign_shards
from patronage.llm.shingles import SimilarityRules
from patronage.llm.token_counts import TokenCounter, count_tokens
from patronage.llm.url_filter import ALLOW, BLOCK, classify_urls
from patronage.sources.scratch import scratch_folder

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 16
CONTAMINATION_RULES = MatchRules(quotations=QuotationRules())

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
# Advertising, adult, gambling and spam sites, each blocked under all three top-level domains.
BLOCKED_SITES = (
    "ads-track",
    "adult-x",
    "casino-win",
    "cheap-pills",
    "free-bets",
    "spam-farm",
)
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}" for site in BLOCKED_SITES for tld in ("com", "net", "org")
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    components = label_components(
        read_table(spark, folder, "documents"), SimilarityRules(3, 0.9)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages, holding out a quarter of the documents from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _crc32(col("doc_id")) % 4 == 2
    model = train_language_model(documents.filter(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard.

    A document's size includes a trailing separator byte. Null text is treated as empty.
    """
    text = coalesce("text", lit(""))
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        _crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(manifest, Topology.regular(SHARDS), content="text_crc32")
    return sharded.withColumn(
        "grown_shard", Topology.regular(SHARDS + 1).shard_of(col("doc_id"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing exact, edited or partial benchmark items and list the matches."""
    flagged = flag_contamination(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        CONTAMINATION_RULES,
    )
    return flagged.select("doc_id", "contaminated", "matches")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on the labels and return each document's statistics and quality result."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(documents, read_table(spark, folder, "labels"))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return score_quality(documents, model).select(
        "doc_id", *stat_cols, "base_failed", "kept", "probability", "grade"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, applying ``URL_RULES`` then ``BLOCKED_DOMAINS``."""
    one_row = spark.range(1, numPartitions=1)
    rules = one_row.select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    domains = one_row.select(explode(lit(list(BLOCKED_DOMAINS))))
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, rules.toDF("verdict", "host", "path"), domains).drop(
        "url"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    codec = BpeCodec.from_file(resolve_tokenizer_path(TOKENIZER, tokenizers))
    encoded = encode_documents(read_table(spark, folder, "documents"), codec)
    digest_udf = batch_udf(spark, _digest_ids, "digest string")
    return decode_documents(encoded, codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        digest_udf("token_ids")["digest"].alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizers: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window.

    The cache starts empty unless ``cache`` points to a persistent cache folder.
    """
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        TokenCounter(resolve_tokenizer_path(TOKENIZER, tokenizers)),
        cache or scratch_folder(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines whose templates recur across the corpus."""
    cleaned = drop_template_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped_lines", "text")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's repeated passages and deduplicate them, keeping the first occurrence."""
    cleaned = drop_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        (col("n_repeated_words") > 0).alias("has_repeats"),
        "n_words",
        "n_repeated_words",
        "n_removed_words",
        "passages",
        "text",
    )


def _crc32(value: Column) -> Column:
    return crc32(value.cast("string").cast("binary"))


def _digest_ids(ids: pa.ListArray) -> Columns:
    """Compute the SHA-256 of each id list, encoded as little-endian unsigned 32-bit integers."""
    flat_ids = ids.flatten().to_numpy().astype("<u4")
    bounds = pairwise(lengths_to_offsets(ids.value_lengths().to_numpy()).tolist())
    return {
        "digest": [sha256(flat_ids[start:end]).hexdigest() for start, end in bounds]
    }
