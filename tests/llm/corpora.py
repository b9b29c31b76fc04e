"""Helpers for building small synthetic test corpora."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Covers null and blank text, control characters, non-Latin scripts and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "two words",
    "12 34 ... !!",
    "\n\nline\n\nline\n",
    "nul\x00byte no\u00a0break\u2003space \x1c\x85",
    "ÉCOLE Straße ΟΔΟΣ İstanbul e\u0301 Москва 東京 🙂👍🏽",
    "y" * 70_000,
]


def documents(spark: SparkSession, rows: Iterable, partitions: int = 3) -> DataFrame:
    """Create a corpus from ``(doc_id, text)`` pairs or plain texts, whose index becomes the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_df(spark, pairs, doc_id=pa.int64(), text=pa.string()).repartition(
        partitions
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column names and Arrow types."""
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def collect_by_id(rows: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by ``key``, asserting that the key is unique."""
    records = rows.toArrow().to_pylist()
    records_by_id = {record[key]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[index : index + n_removed] = random_words(rng, n_added)
    return words
