"""Boilerplate line removal, including lines with variable names, dates or numbers.

Lines are parsed like log messages, using a fixed-depth parse tree (Drain; He et al., 2017). Each
line is routed to a leaf by its token count and then by its leading tokens. Tokens containing a
digit or ``@`` are masked up front. Within a leaf, a token's support is the number of texts that
have it at the same position, and tokens with much lower support than the line's median (by default)
also become wildcards. The result is the line's template. Lines whose template recurs in many texts
are dropped.

Support is computed by aggregation rather than by processing a leaf's lines sequentially, so the
result does not depend on row order and no leaf has to fit in a single task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    lit,
    max_by,
    percentile,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from patronage.llm.arrays import (
    to_list_array,
    hash_pairs,
    mix64,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from patronage.llm.execution import (
    DOCUMENT_KEY,
    Columns,
    join_on_document_key,
    checkpoint,
    document_key_columns,
    map_batches,
    quoted,
    text_column,
)
from patronage.llm.jaccard import label_components
from patronage.llm.shingles import SimilarityRules
from patronage.llm.text import Texts
from patronage.llm.variety import compute_minhash_sketches, find_diverse_groups
from patronage.operators.keys import join_large, join_null_safe

WILDCARD = "<*>"

# Lines that differ only in their masked tokens have the same shape.
_SHAPE_KEY = ("leaf", "shape")
_TEMPLATE_KEY = ("leaf", "template_hash")
_LINES_SCHEMA = "doc_id long, text_hash long, line int, leaf long, shape long"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for extracting templates and deciding when they count as recurring.

    At least ``min_constant_share`` of a line's tokens stay unmasked, and the same share of those
    after the ``leading_tokens`` are never generalised, which preserves prose and rows of numbers.
    Identical texts count once toward ``min_texts``, so duplicating a document does not make it
    boilerplate.

    Near-duplicates count separately, and would all lose their prose, unless ``version_similarity``
    is set. Any number of texts whose word bigrams have roughly that Jaccard similarity or higher
    then also count once. At 1/3, two equal-length texts count once if they share half their bigrams.

    On its own, that setting also retains the footer of pages that are mostly footer. With
    ``near_copies``, texts containing a retained line are clustered exactly using those similarity
    rules. A line found in at least ``min_texts`` clusters is then dropped, except from a cluster
    that holds the majority of its texts, where it is treated as content.
    """

    leading_tokens: int = 2
    min_constant_share: float = 0.5
    min_texts: int = 10
    version_similarity: float | None = None
    near_copies: SimilarityRules | None = None


def find_recurring_lines(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return one row per line with a recurring template. Lines without tokens have no template.

    Columns are ``doc_id``, ``text_hash``, the zero-based ``line`` number, ``template``, and
    ``texts`` (the number of texts containing the template).
    """
    texts = documents.select("doc_id", "text")
    lines = checkpoint(
        map_batches(
            texts.select(*document_key_columns(), text_column().alias("text")),
            lambda batch: _ParsedLines(batch["text"], rules).routes(batch),
            _LINES_SCHEMA,
        )
    )
    templates = checkpoint(
        _assign_templates(_candidate_shapes(lines, texts, rules), rules)
    )
    matched_lines = checkpoint(
        join_null_safe(lines, templates.drop("template"), _SHAPE_KEY, "inner")
    )
    recurring = _recurring_templates(matched_lines, rules)
    if rules.version_similarity is not None:
        recurring = checkpoint(recurring)
        diverse_templates = checkpoint(
            _recurring_after_version_dedup(recurring, matched_lines, texts, rules)
        )
        if rules.near_copies is None:
            recurring = diverse_templates
        else:
            matched_lines = _filter_after_near_dedup(
                matched_lines, recurring, diverse_templates, texts, rules
            )
    shapes = join_null_safe(templates, recurring, _TEMPLATE_KEY, "inner").drop(
        "template_hash"
    )
    return join_null_safe(matched_lines, shapes, _SHAPE_KEY, "inner").select(
        *DOCUMENT_KEY, "line", "template", "texts"
    )


def drop_template_lines(
    documents: DataFrame, rules: TemplateRules = TemplateRules(), report: bool = True
) -> DataFrame:
    """Remove lines with a recurring template from ``text``, leaving other lines unchanged.

    With ``report``, add ``n_lines`` (the original count) and ``n_dropped_lines``. All rows are
    returned: a null text stays null with zero lines, and a text that loses every line becomes
    empty. Duplicate rows get the same result, and rows with a shared or null id are each processed
    according to their own text.
    """
    lines = find_recurring_lines(documents, rules)
    line_numbers = lines.groupBy(*DOCUMENT_KEY).agg(collect_set("line").alias("lines"))
    joined_df, dropped_col = join_on_document_key(documents, checkpoint(line_numbers))
    cleaned_text = _remove_lines(text_column(), col(dropped_col))
    column_updates = {
        "text": when(col(dropped_col).isNull(), col("text")).otherwise(cleaned_text)
    }
    if not report:
        return joined_df.withColumns(column_updates).select(
            *map(quoted, documents.columns)
        )
    arrays_to_count = {
        "n_lines": split("text", "\n"),
        "n_dropped_lines": col(dropped_col),
    }
    for name, array in arrays_to_count.items():
        column_updates[name] = coalesce(array_size(array), lit(0)).cast("long")
    return joined_df.withColumns(column_updates).drop(dropped_col)


class _ParsedLines:
    """The tokenized lines of a batch of texts, with variable tokens masked."""

    def __init__(self, column: pa.Array, rules: TemplateRules):
        texts = Texts(column)
        self._rules = rules
        self._lines = texts.lines()
        self._words = texts.words()
        starts = self._words.starts
        self._offsets = np.append(
            np.searchsorted(starts, self._lines.starts), len(starts)
        )
        self._lengths = np.diff(self._offsets)
        marker_positions = np.flatnonzero(texts.digits() | (texts.data == ord("@")))
        is_variable = np.zeros(len(starts), bool)
        is_variable[np.searchsorted(starts, marker_positions, "right") - 1] = True
        constant_counts = segment_sums(~is_variable, self._offsets, np.int64)
        has_enough_constants = (
            constant_counts >= rules.min_constant_share * self._lengths
        )
        self._masked = is_variable & np.repeat(has_enough_constants, self._lengths)

    def routes(self, batch: pa.RecordBatch) -> Columns:
        """Compute the leaf and shape hashes of every line with at least one token."""
        positions = concat_ranges(0, self._lengths)
        token_hashes = hash_pairs(
            positions, np.where(self._masked, np.uint64(0), self._words.hashes())
        )
        leading_hashes = np.where(
            positions < self._rules.leading_tokens, token_hashes, np.uint64(0)
        )
        nonblank_lines = np.flatnonzero(self._lengths)
        rows = parent_indices(self._lines.offsets)[nonblank_lines]
        return {
            **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
            "line": nonblank_lines - self._lines.offsets[rows],
            "leaf": hash_pairs(
                mix64(self._lengths), segment_sums(leading_hashes, self._offsets)
            )[nonblank_lines],
            "shape": segment_sums(token_hashes, self._offsets)[nonblank_lines],
        }

    def tokens(self) -> pa.ListArray:
        """Return the tokens of each line, with masked tokens replaced by the wildcard."""
        words = self._words.strings().cast(pa.string())
        return to_list_array(pc.if_else(self._masked, WILDCARD, words), self._offsets)


def _candidate_shapes(
    lines: DataFrame, texts: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the ``tokens`` and ``texts`` count of each shape whose leaf could contain boilerplate.

    Most prose lines are the only line in their leaf, so their tokens are never materialised.
    """
    shapes = checkpoint(
        lines.groupBy(*_SHAPE_KEY).agg(
            count_distinct("text_hash").alias("texts"),
            F.min(struct(*DOCUMENT_KEY, "line")).alias("example"),
        )
    )
    leaf_counts = shapes.groupBy("leaf").agg(F.sum("texts").alias("texts"))
    frequent_leaves = leaf_counts.filter(col("texts") >= rules.min_texts).select("leaf")
    examples = (
        join_null_safe(shapes, frequent_leaves, ["leaf"], "left_semi")
        .select(*_SHAPE_KEY, "texts", "example.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(struct(*_SHAPE_KEY, "texts", "line")).alias("wanted"))
    )
    joined_df, examples_col = join_on_document_key(texts, checkpoint(examples), "inner")

    def tokenize_examples(batch: pa.RecordBatch) -> Columns:
        lines = Texts(batch["text"]).lines()
        batch_examples = batch[examples_col].flatten()
        parent_rows = pc.list_parent_indices(batch[examples_col]).to_numpy()
        example_lines = lines.strings().take(
            lines.offsets[parent_rows] + batch_examples.field("line").to_numpy()
        )
        fields = {name: batch_examples.field(name) for name in (*_SHAPE_KEY, "texts")}
        return fields | {"tokens": _ParsedLines(example_lines, rules).tokens()}

    tokens = map_batches(
        joined_df.select(examples_col, text_column().alias("text")),
        tokenize_examples,
        "leaf long, shape long, texts long, tokens array<string>",
    )
    return checkpoint(tokens.dropDuplicates(list(_SHAPE_KEY)))


def _assign_templates(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Derive each shape's ``template`` and ``template_hash`` by generalising low-support tokens."""
    token_key = ("leaf", "position", "token")
    tokens = shapes.select(
        *_SHAPE_KEY, "texts", posexplode("tokens").alias("position", "token")
    )
    support = tokens.groupBy(*token_key).agg(F.sum("texts").alias("support"))
    trailing_support = when(col("position") >= rules.leading_tokens, col("support"))
    shapes_with_support = (
        join_null_safe(tokens, support, token_key, "inner")
        .groupBy(*_SHAPE_KEY)
        .agg(
            sort_array(collect_list(struct("position", "token", "support"))).alias(
                "tokens"
            ),
            percentile(trailing_support, 1 - rules.min_constant_share).alias("steady"),
        )
    )
    template_tokens = transform(
        "tokens",
        lambda x: when(2 * x["support"] < col("steady"), WILDCARD).otherwise(
            x["token"]
        ),
    )
    templates = shapes_with_support.select(
        *_SHAPE_KEY, array_join(template_tokens, " ").alias("template")
    )
    return templates.withColumn("template_hash", xxhash64("template"))


def _recurring_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the templates found in at least ``min_texts`` distinct texts, with their counts."""
    template_counts = lines.groupBy(*_TEMPLATE_KEY).agg(
        count_distinct("text_hash").alias("texts")
    )
    return template_counts.filter(col("texts") >= rules.min_texts)


def _recurring_after_version_dedup(
    recurring: DataFrame, lines: DataFrame, texts: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the templates that still recur when all versions of a text are counted once."""
    template_texts = lines.select(*_TEMPLATE_KEY, "text_hash").distinct()
    template_texts = join_null_safe(template_texts, recurring, _TEMPLATE_KEY, "inner")
    template_texts = checkpoint(
        join_large(
            template_texts, compute_minhash_sketches(texts), ["text_hash"], "inner"
        )
    )
    diverse_templates = find_diverse_groups(
        template_texts, _TEMPLATE_KEY, rules.min_texts, rules.version_similarity
    )
    return join_null_safe(recurring, diverse_templates, _TEMPLATE_KEY, "left_semi")


def _filter_after_near_dedup(
    lines: DataFrame,
    recurring: DataFrame,
    diverse_templates: DataFrame,
    texts: DataFrame,
    rules: TemplateRules,
) -> DataFrame:
    """Return lines that match ``diverse_templates`` or recur across near-duplicate clusters."""
    confirmed_lines = checkpoint(
        join_null_safe(lines, diverse_templates, _TEMPLATE_KEY, "left_semi")
    )
    candidate_templates = join_null_safe(
        recurring, diverse_templates, _TEMPLATE_KEY, "left_anti"
    )
    candidate_lines = checkpoint(
        join_null_safe(lines, candidate_templates, _TEMPLATE_KEY, "left_semi")
    )
    if candidate_lines.isEmpty():
        return confirmed_lines
    clusters = _cluster_similar_texts(
        candidate_lines, confirmed_lines, texts, rules.near_copies
    )
    candidate_lines = checkpoint(
        join_null_safe(candidate_lines, clusters, ["text_hash"], "inner")
    )
    cluster_sizes = candidate_lines.groupBy(*_TEMPLATE_KEY, "family").agg(
        count_distinct("text_hash").alias("texts")
    )
    majority_cluster = when(
        2 * F.max("texts") > F.sum("texts"), max_by("family", "texts")
    )
    template_stats = cluster_sizes.groupBy(*_TEMPLATE_KEY).agg(
        count("*").alias("families"), majority_cluster.alias("owner")
    )
    template_stats = checkpoint(
        template_stats.filter(col("families") >= rules.min_texts)
    )
    lines_to_drop = join_null_safe(
        candidate_lines, template_stats, _TEMPLATE_KEY, "inner"
    )
    lines_to_drop = lines_to_drop.filter(~col("family").eqNullSafe(col("owner")))
    return confirmed_lines.unionByName(checkpoint(lines_to_drop.select(*lines.columns)))


def _cluster_similar_texts(
    lines: DataFrame,
    dropped_lines: DataFrame,
    texts: DataFrame,
    similarity: SimilarityRules,
) -> DataFrame:
    """Assign a cluster (``family``) to each ``text_hash`` in ``lines``, ignoring ``dropped_lines``."""
    examples = lines.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"))
    line_numbers = dropped_lines.groupBy("text_hash").agg(
        collect_set("line").alias("lines")
    )
    examples = checkpoint(join_large(examples, line_numbers, ["text_hash"], "left"))
    joined_df, dropped_col = join_on_document_key(texts, examples, "inner")
    cleaned_text = _remove_lines(
        text_column(), coalesce(dropped_col, F.array().cast("array<int>"))
    )
    cleaned_df = checkpoint(
        joined_df.select(xxhash64("text").alias("doc_id"), cleaned_text.alias("text"))
    )
    components = label_components(cleaned_df, similarity).select(
        "doc_id", "component_id"
    )
    return checkpoint(components.toDF("text_hash", "family"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per line.
    return transform(F.array(split(text, "\n")), join_remaining_lines)[0]
