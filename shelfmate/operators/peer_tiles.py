"""Tiled Jaccard similarity of users who share an item. Each task emits only its top-k pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmate.operators.joins import SaltingPlan

# An item's users are split into tiles of about this many per side. Rare items share a tile.
TILE_USERS = 16_000
MIN_TILE_USERS = 120

# Batch sizes for one matrix multiplication: approximate total probe items, and number of peers.
PROBE_ITEM_BATCH_SIZE = 1_024
PEER_BATCH_SIZE = 2_048

EdgeArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_top_k_peers_per_tile(probes: DataFrame, peers: DataFrame, k: int) -> DataFrame:
    """Return (user_id, peer_id, jaccard): the top k pairs per tile for each user on either side.

    Both sides have item_id, user_id, the user's full history as `items`, its suffix length from
    that item on as `rest`, and the user's minimum useful similarity as `floor`. A probe is paired
    with a peer of the same item only if their Jaccard upper bound, based on the shorter suffix,
    exceeds the probe's `bar` threshold.
    """
    bucket = F.pmod(F.xxhash64("item_id"), probes.count() // MIN_TILE_USERS + 1)
    probes, peers = (side.withColumn("bucket", bucket) for side in (probes, peers))
    plan = SaltingPlan.for_pairs(probes, peers, ["bucket"], TILE_USERS)
    left = plan.spread(plan.left(probes)).groupBy(*plan.keys)
    right = plan.spread(plan.right(peers)).groupBy(*plan.keys)
    output_template = probes.select(
        "user_id", F.col("user_id").alias("peer_id"), F.lit(0.0).alias("jaccard")
    )
    arrow_schema = to_arrow_schema(output_template.schema)

    def process_tile(tile_probes: pa.Table, tile_peers: pa.Table) -> pa.Table:
        if not (tile_probes.num_rows and tile_peers.num_rows):
            return arrow_schema.empty_table()
        sorted_probes = tile_probes.sort_by(
            [("n_items", "ascending"), ("bar", "ascending")]
        )
        return pa.table(
            _find_top_k_peers(sorted_probes, tile_peers, k), schema=arrow_schema
        )

    return left.cogroup(right).applyInArrow(process_tile, output_template.schema)


def _find_top_k_peers(probes: pa.Table, peers: pa.Table, k: int) -> list[np.ndarray]:
    def concat_column(name: str) -> pa.Array:
        return pa.concat_arrays([*probes[name].chunks, *peers[name].chunks])

    user_ids, users = np.unique(
        concat_column("user_id").to_numpy(zero_copy_only=False), return_inverse=True
    )
    histories = concat_column("items")
    suffix_lengths = concat_column("rest").to_numpy()
    thresholds = probes["bar"].to_numpy()
    sizes = histories.value_lengths().to_numpy().astype(float)
    items = concat_column("item_id").dictionary_encode().indices.to_numpy()
    min_scores = np.empty(len(user_ids))
    min_scores[users] = concat_column("floor").to_numpy()

    def can_exceed_threshold(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(suffix_lengths[a], suffix_lengths[b])
        return max_overlap / (sizes[a] + sizes[b] - max_overlap) > thresholds[a]

    def find_candidate_peers(probe_idx: np.ndarray) -> np.ndarray:
        """Return the peers whose Jaccard upper bound exceeds these probes' lowest threshold."""
        peer_idx = np.arange(len(thresholds), len(users))
        max_overlap = np.minimum(
            suffix_lengths[probe_idx].max(), suffix_lengths[peer_idx]
        )
        union_sizes = (
            np.maximum(sizes[probe_idx].min(), max_overlap)
            + sizes[peer_idx]
            - max_overlap
        )
        return peer_idx[max_overlap / union_sizes > thresholds[probe_idx].min()]

    def generate_edges(
        probe_idx: np.ndarray, peer_idx: np.ndarray
    ) -> Iterator[EdgeArrays]:
        overlap = _count_shared_items(
            histories.take(probe_idx), histories.take(peer_idx)
        )
        jaccards = overlap / (sizes[probe_idx, None] + sizes[peer_idx] - overlap)
        meets_min_score = (jaccards >= min_scores[users[probe_idx], None]) | (
            jaccards >= min_scores[users[peer_idx]]
        )
        rows, columns = np.nonzero(meets_min_score)
        a = probe_idx[rows]
        b = peer_idx[columns]
        scores = jaccards[rows, columns]
        is_candidate = (
            (items[a] == items[b]) & (users[a] != users[b]) & can_exceed_threshold(a, b)
        )
        for user, peer in ((users[a], users[b]), (users[b], users[a])):
            mask = is_candidate & (scores >= min_scores[user])
            yield user[mask], peer[mask], scores[mask]

    top_edges = users[:0], users[:0], min_scores[:0]
    batch_ids = np.cumsum(sizes[: len(thresholds)]) // PROBE_ITEM_BATCH_SIZE
    for probe_start, probe_end in pairwise(
        [*np.unique(batch_ids, return_index=True)[1], len(thresholds)]
    ):
        probe_idx = np.arange(probe_start, probe_end)
        edges = [top_edges]
        candidate_idx = find_candidate_peers(probe_idx)
        for peer_start in range(0, len(candidate_idx), PEER_BATCH_SIZE):
            edges += generate_edges(
                probe_idx, candidate_idx[peer_start : peer_start + PEER_BATCH_SIZE]
            )
        top_edges, is_kth = _select_top_k_edges(*map(np.concatenate, zip(*edges)), k)
        min_scores[top_edges[0][is_kth]] = top_edges[2][is_kth]
    return [user_ids[top_edges[0]], user_ids[top_edges[1]], top_edges[2]]


def _count_shared_items(
    probe_histories: pa.ListArray, peer_histories: pa.ListArray
) -> np.ndarray:
    """Return the matrix of shared item counts between each probe history and each peer history."""
    items = probe_histories.flatten().unique()
    items = items.filter(pc.is_in(items, peer_histories.flatten()))

    def to_indicator_matrix(histories: pa.ListArray) -> np.ndarray:
        rows = np.repeat(
            np.arange(len(histories)), histories.value_lengths().to_numpy()
        )
        matrix = np.zeros((len(histories), len(items) + 1), np.float32)
        matrix[
            rows, pc.index_in(histories.flatten(), items).fill_null(-1).to_numpy()
        ] = 1
        return matrix[:, :-1]

    return to_indicator_matrix(probe_histories) @ to_indicator_matrix(peer_histories).T


def _select_top_k_edges(
    users: np.ndarray, peers: np.ndarray, scores: np.ndarray, k: int
) -> tuple[EdgeArrays, np.ndarray]:
    """Return each user's top k distinct edges, and a mask of those ranked k-th."""
    order = np.lexsort((peers, -scores, users))
    order = order[
        (np.diff(users[order], prepend=-1) | np.diff(peers[order], prepend=-1)) != 0
    ]
    ranks = np.arange(len(order)) - np.searchsorted(users[order], users[order])
    top_idx = order[ranks < k]
    return (users[top_idx], peers[top_idx], scores[top_idx]), ranks[ranks < k] == k - 1
