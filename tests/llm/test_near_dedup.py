"""Tests for weighted MinHash, and for near-duplicate clustering against an all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfmate.llm import near_dedup, queries, shingle_weights
from shelfmate.llm.documents import shard_texts
from shelfmate.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from shelfmate.llm.weighted_minhash import consistent_weighted_samples, weighted_jaccard
from tests.comparing import assert_rows_equal, run_query
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_unchanged_rows,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)


def expected_clusters(texts: dict):
    def count_shingles(text):
        words = text.lower().encode().split()
        return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))

    shingle_counts = {doc: count_shingles(text) for doc, text in texts.items()}
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: math.log(1 + 1 / (n / len(texts) + 0.02))
        for shingle, n in doc_freq.items()
    }
    vectors = {
        doc: Counter(
            {shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()}
        )
        for doc, counts in shingle_counts.items()
    }
    clusters = {doc: doc for doc in texts}
    for (a, vec_a), (b, vec_b) in combinations(vectors.items(), 2):
        if (
            vec_a.keys() & vec_b.keys()
            and (vec_a & vec_b).total() >= 0.8 * (vec_a | vec_b).total()
        ):
            min_id, max_id = sorted([clusters[a], clusters[b]])
            clusters = {
                doc: min_id if cluster_id == max_id else cluster_id
                for doc, cluster_id in clusters.items()
            }
    return [
        (doc, cluster_id, doc == cluster_id) for doc, cluster_id in clusters.items()
    ]


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("factor", [1.0, 1.25, 3.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(factor):
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 2**64, 700, np.uint64)
    weights = rng.uniform(0.2, 9, 700).astype(np.float32)
    left = (elements[:650], weights[:650])
    right = (elements[50:], weights[50:] * factor)
    collision_rate = np.mean(
        consistent_weighted_samples(*left, 3_000)
        == consistent_weighted_samples(*right, 3_000)
    )
    assert collision_rate == pytest.approx(weighted_jaccard(*left, *right), abs=0.03)


def test_clusters_match_all_pairs_reference(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHARD_BYTES", 20_000)
    words = prose(0, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 200]) for start in range(0, 200, 15)
    ]
    variants = [apply_random_edits(prose(1, 200), seed % 7, seed) for seed in range(60)]
    shared_prefix_texts = [f"{prose(2, 60)} {prose(seed)}" for seed in range(10, 40)]
    texts = [
        *sliding_windows,
        *variants,
        *shared_prefix_texts,
        prose(3),
        prose(3).upper().replace(" ", "\n"),
    ]
    expected = expected_clusters(dict(enumerate(texts)))
    assert {cluster_id for _, cluster_id, _ in expected[: len(sliding_windows)]} == {0}
    assert_rows_equal(find_near_duplicates(make_documents(spark, texts)), expected)


def test_clusters_frequent_duplicates_but_not_texts_sharing_a_repeated_word(spark):
    variants = [
        apply_random_edits(prose(1, 150), 2 * bool(seed), seed) for seed in range(30)
    ]
    repetitive_texts = [f"{'the ' * 3_000}{prose(seed)}" for seed in (2, 3)]
    texts = [
        *variants,
        *repetitive_texts,
        *(prose(seed, 6) for seed in range(4, 1_000)),
    ]
    duplicates_df = find_near_duplicates(make_documents(spark, texts)).filter(
        "NOT kept"
    )
    assert_rows_equal(duplicates_df, [(n, 0, False) for n in range(1, 30)])


def test_finds_duplicate_pair_when_its_only_bucket_has_dissimilar_pivot(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "band_keys", lambda *_: np.zeros(1, np.int64))
    texts = [prose(0), prose(0).upper(), f"{prose(1)} one", f"{prose(1)} other"]
    expected = [(0, 0, True), (1, 0, False), (2, 2, True), (3, 2, False)]
    assert_rows_equal(find_near_duplicates(make_documents(spark, texts)), expected)


def test_document_frequency_is_exact_for_shingle_in_every_text(spark):
    docs = make_documents(
        spark, [f"a b c d e word{n % 300}" for n in range(400)]
    ).repartition(6)
    vectors_df = shingle_weights.build_weighted_vectors(
        shard_texts(docs, 7),
        7,
        5,
        lambda _, frequencies: frequencies * 1.0,
        min_shared=0,
    )
    assert_rows_equal(
        vectors_df.select("weights"), [(np.float32([1, 300]).tobytes(),)] * 300
    )


def test_edge_case_rows(spark):
    result_df = find_near_duplicates(make_edge_case_documents(spark))
    assert result_df.count() == len(EDGE_CASE_ROWS)
    assert_rows_equal(
        result_df.filter("NOT kept"), [(1, 1, False), (6, 5, False), (7, 5, False)]
    )
    assert_unchanged_rows(
        drop_near_duplicates(make_edge_case_documents(spark)),
        EDGE_CASE_ROWS[1:6] + EDGE_CASE_ROWS[8:],
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_empty_documents(spark)).isEmpty()


def test_query_matches_all_pairs_reference(spark, small_shop):
    texts = dict(
        run_query(small_shop, "SELECT doc_id, coalesce(text, '') FROM documents")
    )
    assert_rows_equal(queries.near_copies(spark, small_shop), expected_clusters(texts))
