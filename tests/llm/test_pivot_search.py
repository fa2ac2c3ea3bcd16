"""Tests for the pivot-distance index against brute-force search."""

import math

import numpy as np
import pytest

from shelfmate.llm import annuli, pivot_search, queries, queries_sql
from shelfmate.llm.pivot_search import PivotIndex, quantize
from tests.comparing import assert_rows_equal, make_df, make_sql_parity_check

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, query_rows, k):
    def score(query, vector):
        return max(1 - 2**63, min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1))

    def rank_candidates(query_id, query):
        candidates = (row for row in rows if row[0] != query_id)
        return sorted((-score(query, vector), vec_id) for vec_id, vector in candidates)

    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in query_rows
        for rank, (neg_score, vec_id) in enumerate(
            rank_candidates(query_id, query)[:k], 1
        )
    ]


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-60, 60, (6, 5))
    return centres[rng.integers(6, size=count)] + rng.integers(-3, 4, (count, 5))


def test_upper_bounds_hold_and_prune_distant_annuli():
    vectors = make_clustered_vectors(40) // 20 + 50
    query_vectors = make_clustered_vectors(200, seed=1)
    pivot = vectors.mean(axis=0)
    distances = np.linalg.norm(vectors - pivot, axis=1)
    annulus_stats = (
        distances.min(),
        distances.max(),
        np.linalg.norm(vectors, axis=1).max(),
    )
    bounds = annuli.score_upper_bounds(query_vectors, pivot, *annulus_stats)
    assert (query_vectors @ vectors.T <= bounds).all() and (bounds < 0).any()


@pytest.mark.parametrize("pivots", [1, 12])
def test_search_handles_ties_and_many_duplicate_vectors(
    spark, as_if_large, monkeypatch, pivots
):
    monkeypatch.setattr(annuli, "ANNULUS_ROWS", 16)
    monkeypatch.setattr(pivot_search, "BLOCK_ROWS", 40)
    monkeypatch.setattr(pivot_search, "RANGE_BYTES", 5_000)
    rows = list(
        enumerate(
            [
                *make_clustered_vectors(600).tolist(),
                *[[40, 0, -40, 0, 40]] * 300,
                [0] * 5,
            ]
        )
    )
    index = PivotIndex.of(make_df(spark, VECTOR_SCHEMA, rows), pivots, sample_rows=100)
    result_df = index.search(make_df(spark, VECTOR_SCHEMA, rows[::10]), 7)
    assert_rows_equal(result_df, brute_force_top_k(rows, rows[::10], 7))


def test_small_index_with_duplicate_ragged_and_large_magnitude_vectors(spark):
    large_magnitude_rows = [(7, [2**29 + 1, 3]), (8, [2**29 + 3, -5])]
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (-4, [-1, -1, 9]),
        *large_magnitude_rows,
    ]
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows).selectExpr(
        "*", "0 AS pivot", "0 AS score", "0 AS query"
    )
    assert_rows_equal(
        PivotIndex.of(vectors_df).search(vectors_df, 20),
        brute_force_top_k(rows, rows[1:], 20),
    )


def test_search_handles_components_at_integer_width_boundaries(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "BLOCK_ROWS", 3)
    limits = [sign * 2**bits for bits in (7, 15, 31, 62) for sign in (1, -1)]
    boundary_values = [value for limit in limits for value in (limit - 1, limit)]
    cancelling_vectors = [[2**62, 2**62], [2**62 + 1, -(2**62)]]
    rows = list(
        enumerate(
            [
                [1, 0],
                [-1, 1],
                *([value, 1] for value in boundary_values),
                *cancelling_vectors,
            ]
        )
    )
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    assert_rows_equal(
        PivotIndex.of(vectors_df, 4).search(vectors_df, 18),
        brute_force_top_k(rows, rows, 18),
    )


def test_quantize_keeps_large_finite_vectors(spark):
    embeddings_df = make_df(
        spark, "vec_id bigint, embedding array<double>", [(1, [2.0**40, -1e308])]
    )
    assert_rows_equal(quantize(embeddings_df, 64), [(1, [2**46, 1024 - 2**63])])


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf]]
    rows = [*enumerate([[0.5, -0.001, 0.0], [], *invalid_vectors]), (None, [1.0])]
    embeddings_df = make_df(spark, "vec_id bigint, embedding array<float>", rows)
    assert_rows_equal(quantize(embeddings_df, 64), [(0, [32, -1, 0]), (1, [])])


def test_empty_index(spark):
    index = PivotIndex.of(make_df(spark, VECTOR_SCHEMA, []))
    assert index.search(make_df(spark, VECTOR_SCHEMA, [(1, [1])]), 3).isEmpty()


def test_matches_reference_sql(spark, small_shop):
    make_sql_parity_check(
        queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS_SQL
    )(spark, small_shop)
