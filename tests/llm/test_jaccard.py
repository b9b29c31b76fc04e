"""Test the Jaccard join and connected components against a brute-force all-pairs reference."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from patronage.llm.components import connected_components, local_connected_components
from patronage.llm.jaccard import drop_near_duplicates, jaccard_join, label_components
from patronage.llm.segment_index import SizeBands, candidate_groups
from patronage.llm.shingles import SimilarityRules
from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    make_df,
    random_words,
    words_of,
)


def shingle_set(text: str | None, width: int) -> set:
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    texts: list, similarity: SimilarityRules
) -> dict[tuple[int, int], float]:
    shingle_sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    scores = {
        (left_id, right_id): Fraction(len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b)
    }
    threshold = Fraction(str(similarity.threshold))
    return {pair: float(score) for pair, score in scores.items() if score >= threshold}


def component_min_ids(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def families(seed: int) -> list:
    """Generate texts of varied length, with duplicates and variants above and below any threshold."""
    rng = Random(seed)
    texts = EDGE_CASE_TEXTS + ["X", "Two\tWORDS", "x"]
    boilerplate = random_words(rng, 25)
    for size in [*range(1, 30, 2), 35, 44, 60, 90, 140, 210, 320, 700, 3000]:
        base = random_words(rng, size) + rng.choice([[], boilerplate])
        texts += [" ".join(base), " ".join(base), "\n".join(base).upper()]
        texts += (
            " ".join(base[: int(len(base) * fraction)])
            for fraction in (0.8, 0.85, 0.9, 0.95)
        )
        for _ in range(5):
            base = apply_random_edits(rng, base, rng.randint(1, 1 + size // 40))
            texts.append(" ".join(base))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityRules(3, 0.9),
        SimilarityRules(5, 0.8),
        SimilarityRules(1, 0.5),
        SimilarityRules(2, 1),
    ],
)
def test_jaccard_join_matches_brute_force_on_distinct_texts(spark, similarity):
    texts = families(1)
    result = jaccard_join(documents(spark, texts), similarity, block_documents=4)
    canonical_ids = {
        doc_id: texts.index(text) for doc_id, text in enumerate(texts) if words_of(text)
    }
    expected = {
        pair: score
        for pair, score in brute_force_similar_pairs(texts, similarity).items()
        if all(canonical_ids[doc_id] == doc_id for doc_id in pair)
    }
    assert {(a, b): score for a, b, score in values(result.pairs)} == expected
    assert dict(values(result.members)) == canonical_ids


@pytest.mark.parametrize("block_documents", [5, 256])
def test_labels_components_of_chains_and_large_cluster_near_threshold(
    spark, block_documents
):
    rng = Random(2)
    similarity = SimilarityRules(3, 0.9)
    base = random_words(rng, 150)
    variants = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(100)]
    variants += [apply_random_edits(rng, words, 1) for words in variants[:60]]
    texts = families(3) + list(map(" ".join, variants))
    actual = collect_by_id(
        label_components(documents(spark, texts), similarity, block_documents)
    )
    expected = component_min_ids(
        len(texts), brute_force_similar_pairs(texts, similarity)
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["component_id"] == expected[doc_id]
        assert actual[doc_id]["n_shingles"] == len(shingle_set(text, 3))


def test_shared_boilerplate_generates_few_candidates(spark):
    rng = Random(4)
    boilerplate = random_words(rng, 40)
    df = documents(
        spark, [" ".join(boilerplate + random_words(rng, 100)) for _ in range(400)]
    )
    candidates_df = candidate_groups(df, df, SimilarityRules(3, 0.9))
    assert candidates_df.filter("probing").count() <= 2


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 0.99, 1])
def test_bands_have_enough_segments_and_matches_are_at_most_one_band_apart(threshold):
    bands = SizeBands(SimilarityRules(5, threshold))
    intersection, union = bands.similarity.ratio
    sizes = np.arange(1, 50_000)
    max_match_sizes = sizes * union // intersection
    band_ids = np.searchsorted(bands.tops, sizes)
    match_band_ids = np.searchsorted(bands.tops, max_match_sizes)
    assert (match_band_ids - band_ids).max() <= 1 and len(bands.tops) <= 64
    assert (bands.segments[band_ids] > bands.differences(sizes, max_match_sizes)).all()


def test_handles_edge_case_ids_duplicate_rows_and_column_collisions(spark):
    text_a, text_b, text_c = (
        " ".join(random_words(Random(seed), 40)) for seed in range(3)
    )
    pairs = [
        (None, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_b + " end"),
        (3, text_a),
        (9, text_c),
        (9, text_c),
    ]
    df = documents(spark, pairs + [(11, None), (12, None)])
    df = df.withColumns({name: lit("own") for name in ("component_id", "key", "count")})
    labelled_df = label_components(df)
    assert values(labelled_df, "doc_id", "component_id") == [
        *[
            (3, 3),
            (5, 3),
            (5, 3),
            (7, 3),
            (9, 9),
            (9, 9),
            (11, 11),
            (12, 12),
            (None, None),
        ]
    ]
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert values(deduped_df, "doc_id", "component_id") == [
        (doc_id, "own") for doc_id in (3, 9, 11, 12, None)
    ]


def test_empty_corpus_has_no_components(spark):
    assert label_components(documents(spark, [])).count() == 0


def test_connected_components_on_long_shuffled_chain_and_star_graph(spark):
    chain = Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((700, leaf) for leaf in range(300, 600)),
        (900, 900),
    ]
    components_df = connected_components(
        make_df(spark, edges, a=pa.int64(), b=pa.int64())
    )
    expected = component_min_ids(901, edges)
    assert values(components_df) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]
    assert local_connected_components(*np.array(edges).T, 901).tolist() == expected
