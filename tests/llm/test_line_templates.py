"""Test template line removal against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict
from random import Random
from statistics import median

from pyspark.sql.functions import lit

from patronage.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_lines,
)
from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    words_of,
)


def shape_of(line: str) -> tuple[str, ...]:
    words = words_of(line)
    masked = ["<*>" if re.search("[0-9@]", word) else word for word in words]
    return tuple(masked if 2 * masked.count("<*>") <= len(words) else words)


def reference_remove_templates(texts: list, min_texts: int) -> list:
    texts_by_shape = defaultdict(set)
    support = Counter()
    templates = {}
    for text in filter(None, texts):
        for shape in filter(None, map(shape_of, text.split("\n"))):
            texts_by_shape[shape].add(text)
    token_keys = {
        shape: [(len(shape), shape[:2], *token) for token in enumerate(shape)]
        for shape in texts_by_shape
    }
    for shape, keys in token_keys.items():
        support.update(dict.fromkeys(keys, len(texts_by_shape[shape])))
    texts_by_template = defaultdict(set)
    for shape, keys in token_keys.items():
        median_support = median([support[key] for key in keys[2:]] or [0])
        templates[shape] = tuple(
            "<*>" if 2 * support[key] < median_support else key[-1] for key in keys
        )
        texts_by_template[templates[shape]] |= texts_by_shape[shape]

    def should_keep(line: str) -> bool:
        return len(texts_by_template[templates.get(shape_of(line))]) < min_texts

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def test_removes_boilerplate_with_variable_fields_and_preserves_prose(spark):
    rng, texts, bodies = Random(1), [], []
    for doc_id in range(30):
        name, town = random_words(rng, 2)
        bodies.append(
            f"It was {' '.join(random_words(rng, 6))}\n\n{doc_id} {doc_id + 7} 1{doc_id}"
        )
        byline = f"Posted by {name} in {town} on 2024-03-{doc_id} with no comments"
        texts.append(f"{byline}\n{bodies[-1]}\n  All rights\treserved.")
    df = documents(spark, texts)
    assert set(values(find_recurring_lines(df), "line", "template", "texts")) == {
        (0, "Posted by <*> in <*> on <*> with no comments", 30),
        (4, "All rights reserved.", 30),
    }
    expected = [(doc_id, body, 5, 2) for doc_id, body in enumerate(bodies)]
    assert values(drop_template_lines(df)) == expected


def test_counting_near_duplicates_once_preserves_prose_and_removes_footer(spark):
    rng, footer = Random(3), "all rights are reserved"
    paragraphs = [random_words(rng, 60) for _ in range(3)]

    def make_variant(unchanged_index: int) -> str:
        """Prepend a random word to two of the three paragraphs so that those lines are unique."""
        lines = (
            random_words(rng, i != unchanged_index) + words
            for i, words in enumerate(paragraphs)
        )
        return "\n".join(map(" ".join, lines))

    original = "\n".join(map(" ".join, paragraphs))
    near_duplicates = [original, *(make_variant(i % 3) for i in range(1500))]
    unrelated_texts = [" ".join(random_words(rng, 8)) for _ in range(9)]
    bodies = near_duplicates + unrelated_texts * 2
    df = documents(spark, [*(f"{body}\n{footer}" for body in bodies), "", None])

    def clean_texts(**rules) -> list:
        cleaned_df = drop_template_lines(df, TemplateRules(**rules))
        return [text for _, text in values(cleaned_df, "doc_id", "text")]

    assert clean_texts()[0] == ""
    assert clean_texts(version_similarity=1 / 3) == [*bodies, "", None]
    assert find_recurring_lines(
        df, TemplateRules(min_texts=11, version_similarity=1 / 3)
    ).isEmpty()


def test_matches_reference_on_random_lines_with_small_vocabulary(spark):
    rng = Random(2)

    def random_line() -> str:
        words = rng.choices(["a", "b", "c", "d", "7", "é@"], [9, 4, 2, 1, 1, 1], k=7)
        return " ".join(words[: rng.randint(0, 7)])

    texts = EDGE_CASE_TEXTS + [
        "\n".join(random_line() for _ in range(rng.randint(1, 9))) for _ in range(300)
    ]
    actual = collect_by_id(
        drop_template_lines(documents(spark, texts), TemplateRules(min_texts=4))
    )
    assert [
        actual[doc_id]["text"] for doc_id in range(len(texts))
    ] == reference_remove_templates(texts, 4)


def test_handles_duplicates_edge_case_ids_and_column_collisions(spark):
    duplicates = [(doc_id, "copied\nwhole") for doc_id in range(10, 20)]
    edge_cases = [
        (None, "menu\na"),
        (1, "b\nmenu"),
        (1, "b\nmenu"),
        (1, "c\nd"),
        (2, "menu"),
        (3, None),
    ]
    df = documents(spark, [*duplicates, *edge_cases, (4, "menu\n" * 50_000 + "end")])
    df = df.withColumns(
        {name: lit("own") for name in ("n_lines", "lines", "text_hash")}
    )
    cleaned_df = drop_template_lines(df, TemplateRules(min_texts=4))
    assert cleaned_df.columns == [*df.columns, "n_dropped_lines"]
    assert values(cleaned_df, "doc_id", "text", "n_lines", "n_dropped_lines") == [
        *[
            (1, "b", 2, 1),
            (1, "b", 2, 1),
            (1, "c\nd", 2, 0),
            (2, "", 1, 1),
            (3, None, 0, 0),
        ],
        (4, "end", 50_001, 50_000),
        *[(*row, 2, 0) for row in duplicates],
        (None, "a", 2, 1),
    ]


def test_handles_empty_corpus(spark):
    assert drop_template_lines(documents(spark, [])).count() == 0
