"""Test that extra input columns never affect operator results, regardless of their names."""

import re
from functools import partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map, lit

from patronage import llm
from patronage.llm.bpe import (
    BpeCodec,
    decode_documents,
    encode_documents,
    resolve_tokenizer_path,
)
from patronage.llm.decontamination import flag_contamination
from patronage.llm.execution import checkpoint
from patronage.llm.jaccard import drop_near_duplicates, label_components
from patronage.llm.language import identify_languages, train_language_model
from patronage.llm.line_templates import TemplateRules, drop_template_lines
from patronage.llm.passages import drop_repeated_passages
from patronage.llm.quality import score_quality, train_quality_model
from patronage.llm.queries import TOKENIZER, URL_RULES
from patronage.llm.sharding import Topology, assign_shards
from patronage.llm.token_counts import TokenCounter, count_tokens
from patronage.llm.url_filter import classify_urls
from patronage.session import run_concurrently
from patronage.sources.scratch import scratch_folder
from tests.llm.corpora import collect_by_id, documents, make_df, random_words

RANDOM = Random(1)
PASSAGE = " ".join(random_words(RANDOM, 60))
TEXTS = [
    None,
    "",
    PASSAGE,
    PASSAGE,
    *(f"menu\n{' '.join(random_words(RANDOM, 60))}" for _ in range(3)),
]
INPUTS = {"doc_id", "text", "lang", "url"}


def tokens(rows):
    codec = BpeCodec.from_file(resolve_tokenizer_path(TOKENIZER))
    return decode_documents(encode_documents(rows, codec), codec)


def counts(rows):
    cache_dir = scratch_folder(rows.sparkSession, "counts")
    return count_tokens(
        rows, TokenCounter(resolve_tokenizer_path(TOKENIZER)), cache_dir
    )


def leaks(rows):
    benchmark_df = make_df(
        rows.sparkSession, [(1, PASSAGE)], item_id=pa.int64(), text=pa.string()
    )
    return flag_contamination(rows, benchmark_df, block_bytes=400)


def quality(rows):
    labels_df = make_df(
        rows.sparkSession, [(2, 1)], doc_id=pa.int64(), quality=pa.int32()
    )
    return score_quality(rows, train_quality_model(rows, labels_df))


def verdicts(rows):
    columns = dict.fromkeys(("verdict", "host", "path"), pa.string())
    return classify_urls(rows, make_df(rows.sparkSession, URL_RULES, **columns))


OPERATORS = {
    "components": label_components,
    "near duplicates": drop_near_duplicates,
    "languages": lambda rows: identify_languages(rows, train_language_model(rows)),
    "shards": partial(assign_shards, topology=Topology.regular(3)),
    "leaks": leaks,
    "quality": quality,
    "verdicts": verdicts,
    "tokens": tokens,
    "lines": partial(
        drop_template_lines, rules=TemplateRules(min_texts=3, version_similarity=0.3)
    ),
    "counts": counts,
    "passages": drop_repeated_passages,
}


@pytest.fixture(scope="module")
def tables(spark):
    """Return a corpus and a copy with an extra column per name quoted in the operators' source."""
    source_code = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    names = [
        name.upper()
        for name in set(re.findall(r'"([a-z][a-z_0-9]*)"', source_code)) - INPUTS
    ]
    extra_columns = dict.fromkeys([*sorted(names), "meta.url", "a `b` c"], lit("own"))
    extra_columns["tags"] = create_map(lit("cannot be"), lit("compared"))
    required_columns = {"lang": lit("aa"), "url": lit("http://example.net/")}
    base_df = documents(spark, TEXTS, partitions=1).withColumns(required_columns)
    return checkpoint(base_df), checkpoint(base_df.withColumns(extra_columns))


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(spark, tables, name):
    def run_operator(rows):
        return collect_by_id(OPERATORS[name](rows))

    expected, actual = run_concurrently(
        spark, (partial(run_operator, df) for df in tables)
    )
    assert actual.keys() == expected.keys()
    for doc_id, row in expected.items():
        assert {column: actual[doc_id][column] for column in row} == row
        assert len({column.lower() for column in actual[doc_id]}) == len(actual[doc_id])
