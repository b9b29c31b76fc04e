"""Test selection of dissimilar texts from groups with known near-duplicate clusters."""

from random import Random

import pytest
from pyspark.sql.functions import bit_count, count, size, xxhash64

from patronage.llm.variety import compute_minhash_sketches, find_diverse_groups
from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
)


@pytest.mark.parametrize("block_texts", [1024, 2])
def test_group_diversity_depends_on_cluster_count_not_size(spark, block_texts):
    rng, texts = Random(1), []
    for num_clusters in range(1, 7):
        for cluster_size in (300, 40, 2, 1, 1, 1)[:num_clusters]:
            original = random_words(rng, 100)
            texts += [
                (num_clusters, " ".join(apply_random_edits(rng, original, 4)))
                for _ in range(cluster_size)
            ]
    docs = documents(spark, texts)
    group_sizes = docs.groupBy("doc_id").agg(count("*").alias("texts"))
    members = docs.join(group_sizes, "doc_id").withColumn("text_hash", xxhash64("text"))
    members = members.join(compute_minhash_sketches(docs), "text_hash")
    assert values(
        find_diverse_groups(members, ["doc_id"], 4, 1 / 3, block_texts), "doc_id"
    ) == [4, 5, 6]


def test_one_sketch_per_distinct_text_and_empty_if_no_words(spark):
    sketches = compute_minhash_sketches(documents(spark, EDGE_CASE_TEXTS * 2))
    sizes = sketches.select(bit_count("bins").alias("bins"), size("minima")).collect()
    assert len(sizes) == len(EDGE_CASE_TEXTS) and all(
        num_bins == num_minima for num_bins, num_minima in sizes
    )
    assert [num_bins for num_bins, _ in sizes].count(0) == 3
