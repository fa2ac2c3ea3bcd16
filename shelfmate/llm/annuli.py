"""Exact top-k inner product search over vectors sorted by their distance from a pivot."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ANNULUS_ROWS = 256

# Sentinel threshold for a query that has fewer than k candidates so far.
NO_THRESHOLD = np.iinfo(np.int64).min

# Scores that would overflow int64 are clamped to [-MAX_SCORE, MAX_SCORE].
MAX_SCORE = np.iinfo(np.int64).max

# Relative slack added to upper bounds, well above any floating-point rounding error.
ROUNDING_TOLERANCE = 1e-9


class Hits(NamedTuple):
    """Search candidates as parallel arrays of query index, vector id and score."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def score_upper_bounds(
    queries: np.ndarray,
    pivot: np.ndarray,
    inner: np.ndarray,
    outer: np.ndarray,
    max_norms: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on q.x for each query q and annulus, over all its vectors x.

    An annulus has an inner and outer radius around the pivot p and a maximum norm. By the triangle
    inequality |q - x| >= ||q - p| - |x - p||, which bounds q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2.
    By Cauchy-Schwarz, q.x is also at most q.p + |q| |x - p|.
    """
    query_norms = np.linalg.norm(queries, axis=1)[:, None]
    pivot_distances = np.linalg.norm(queries - pivot, axis=1)[:, None]
    min_distances = np.maximum(
        0, np.maximum(pivot_distances - outer, inner - pivot_distances)
    )
    triangle_bound = (query_norms**2 + max_norms**2 - min_distances**2) / 2
    projection_bound = (queries @ pivot)[:, None] + query_norms * outer
    slack = ROUNDING_TOLERANCE * (query_norms + max_norms + outer) ** 2
    return np.maximum(np.minimum(triangle_bound, projection_bound) + slack, -MAX_SCORE)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products using the fastest dtype that can represent them."""
    left = queries.astype(float)
    right = vectors.astype(float)
    query_norms = np.linalg.norm(left, axis=1)
    vector_norms = np.linalg.norm(right, axis=1)
    if query_norms.max() * vector_norms.max() < 2**52:
        return (left @ right.T).astype(np.int64)
    scores = queries.astype(np.int64) @ vectors.astype(np.int64).T
    for row, column in np.argwhere(np.outer(query_norms, vector_norms) >= 2**62):
        exact_score = queries[row].astype(object) @ vectors[column].astype(object)
        scores[row, column] = max(-MAX_SCORE, min(exact_score, MAX_SCORE))
    return scores


def search_annuli(
    query_ids: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    pivot: np.ndarray,
    k: int,
) -> Hits:
    """Return each query's top k vectors that score at or above its threshold.

    Vectors with the query's own id are excluded, and ties go to the lower id. Annuli are scanned
    in descending order of mean upper bound, tightening the thresholds along the way. A query skips
    any annulus whose upper bound is below its threshold.
    """
    starts = np.arange(0, len(ids), ANNULUS_ROWS)
    distances = np.linalg.norm(vectors - pivot, axis=1)
    inner = np.minimum.reduceat(distances, starts)
    outer = np.maximum.reduceat(distances, starts)
    max_norms = np.maximum.reduceat(np.linalg.norm(vectors, axis=1), starts)
    bounds = score_upper_bounds(queries, pivot, inner, outer, max_norms)

    thresholds = thresholds.copy()
    top_hits = Hits(*np.empty((3, 0), np.int64))
    for annulus in np.argsort(-bounds.mean(axis=0)):
        active = np.flatnonzero(bounds[:, annulus] >= thresholds)
        if not len(active):
            continue
        span = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
        not_self = query_ids[active, None] != ids[span]
        scores = np.where(
            not_self, inner_products(queries[active], vectors[span]), NO_THRESHOLD
        )
        if scores.shape[1] > k and (thresholds[active] == NO_THRESHOLD).any():
            thresholds[active] = np.maximum(
                thresholds[active], np.partition(scores, -k)[:, -k]
            )
        rows, columns = np.nonzero(not_self & (scores >= thresholds[active, None]))
        new_hits = Hits(active[rows], ids[span][columns], scores[rows, columns])
        top_hits = _keep_top_k(
            Hits(*map(np.concatenate, zip(top_hits, new_hits))), thresholds, k
        )
    return top_hits


def _keep_top_k(hits: Hits, thresholds: np.ndarray, k: int) -> Hits:
    """Return each query's top k hits, raising its threshold in place to the k-th score, if any."""
    order = np.lexsort((hits.ids, -hits.scores, hits.queries))
    queries = hits.queries[order]
    ranks = np.arange(len(order)) - np.searchsorted(queries, queries)
    kth_indices = order[ranks == k - 1]
    np.maximum.at(thresholds, hits.queries[kth_indices], hits.scores[kth_indices])
    return Hits(*(column[order[ranks < k]] for column in hits))
