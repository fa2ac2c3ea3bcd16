"""Exact maximum inner product search for each user's top-k unseen items, without a cross join.

Items are partitioned into blocks by vector norm. Scoring a user against the highest-norm items
gives a lower bound on their top-k scores, and the user is routed only to blocks whose upper bound
reaches that threshold. Within a block, the same bound prunes small k-d tree leaves of similar
items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.numeric import dot, integer_divide
from shelfmate.operators.ordering import with_global_row_number
from shelfmate.operators.ranking import select_top_k_per_user
from shelfmate.operators.ratings import USER_ITEM_KEY, count_items_per_user
from shelfmate.sources import scratch

Batches = Iterator[pa.RecordBatch]

# Caps the item vectors shipped to every task. Affects how much is pruned, never the results.
THRESHOLD_ITEMS = 2_048

# Maximum number of items per leaf, and of leaves per block.
PACKET_ROWS = 256

# A block's users are salted into buckets ("lanes") of about LANE_USERS, then searched in batches
# of USERS_AT_ONCE.
LANE_USERS = 65_536
USERS_AT_ONCE = 4_096

# Buffered hits are pruned to each user's top items after this many new hits accumulate.
MAX_HITS = 1_000_000

# Floating-point rounding can give the same pair different scores in two matrix products.
SCORE_TOLERANCE = 1e-9


def top_k_by_factors(
    users: DataFrame, items: DataFrame, interactions: DataFrame, k: int
) -> DataFrame:
    """Return each user's top k items as (user_id, rank, item_id, score), excluding `interactions`.

    `users` and `items` must be materialized tables with a `factors` column.
    """
    if not (first_item := items.first()):
        return select_top_k_per_user(
            interactions.limit(0).withColumn("score", F.lit(0.0)), k
        )
    rank = len(first_item.factors)
    with_norms = items.withColumn("length", F.sqrt(dot("factors", "factors", rank)))
    block = integer_divide(F.col("position") - 1, PACKET_ROWS**2)
    items = with_global_row_number(
        with_norms, [F.desc("length"), "item_id"]
    ).withColumn("block", block)
    corners = (
        F.array(*(agg(F.col("factors")[i]) for i in range(rank)))
        for agg in (F.min, F.max)
    )
    boxes = items.groupBy("block").agg(*corners, F.max("length")).toArrow()

    # Over-fetch so that a user's top `depth` items include at least k unseen ones.
    depths = count_items_per_user(interactions).select(
        "user_id", (F.col("n_items") + k).alias("depth")
    )
    longest = items.filter(F.col("position") <= THRESHOLD_ITEMS).toArrow()["factors"]
    user_blocks = _visits(
        users.join(depths, "user_id"), np.array(longest.to_pylist()), boxes
    )

    n_salts = F.ceil(F.count("*") / LANE_USERS).alias("lanes")
    salt_counts = F.broadcast(scratch.save(user_blocks.groupBy("block").agg(n_salts)))
    user_salt = F.pmod(F.xxhash64("user_id"), "lanes") + 1
    all_salts = F.sequence(F.lit(1), "lanes")
    salted_users = user_blocks.join(salt_counts, "block").withColumn("lane", user_salt)
    replicated_items = items.join(salt_counts, "block").select(
        F.col("block").alias("visited"),
        F.explode(all_salts).alias("lane"),
        "item_id",
        "factors",
    )
    cogrouped = salted_users.groupBy("block", "lane").cogroup(
        replicated_items.groupBy("visited", "lane")
    )
    schema = interactions.select(
        *USER_ITEM_KEY, F.lit(0.0).alias("score")
    ).schema.simpleString()
    return select_top_k_per_user(
        cogrouped.applyInArrow(_make_block_search(rank), schema).join(
            interactions, USER_ITEM_KEY, "anti"
        ),
        k,
    )


def _visits(users: DataFrame, longest: np.ndarray, boxes: pa.Table) -> DataFrame:
    """Return one row per user and candidate `block`, with the user's score `threshold`.

    `longest` holds the highest-norm item vectors, and `boxes` holds each block's bounding box and
    maximum norm.
    """
    blocks, mins, maxs, max_norms = (
        np.array(column.to_pylist()) for column in boxes.columns
    )

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        factors = batch["factors"].flatten().to_numpy().reshape(batch.num_rows, -1)
        depths = batch["depth"].to_numpy()
        scores = np.sort(factors @ longest.T)
        cutoff_scores = scores[
            np.arange(len(depths)), -np.minimum(depths, len(longest))
        ]
        thresholds = np.where(
            depths <= len(longest), cutoff_scores - SCORE_TOLERANCE, -np.inf
        )
        box_bounds = factors.clip(min=0) @ maxs.T + factors.clip(max=0) @ mins.T
        bounds = np.minimum(
            box_bounds, np.outer(np.linalg.norm(factors, axis=1), max_norms)
        )
        user_idx, block_idx = np.nonzero(bounds >= thresholds[:, None])
        offsets = np.searchsorted(user_idx, np.arange(len(depths) + 1))
        routed = batch.append_column("threshold", pa.array(thresholds))
        return routed.append_column(
            "blocks", pa.ListArray.from_arrays(offsets, blocks[block_idx])
        )

    def route_partition(batches: Batches, batch_size: int = PACKET_ROWS) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                yield route_batch(batch.slice(start, batch_size))

    schema = users.selectExpr(
        "*", "0D AS threshold", "array(0L) AS blocks"
    ).schema.simpleString()
    routes = scratch.save(users.mapInArrow(route_partition, schema))
    return routes.withColumn("block", F.explode("blocks")).drop("blocks")


def _make_block_search(rank: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-block search for each user's top `depth` items that meet their threshold."""

    def to_matrix(table: pa.Table) -> np.ndarray:
        return table["factors"].combine_chunks().flatten().to_numpy().reshape(-1, rank)

    def split_into_leaves(points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the indices of each k-d tree leaf, bisecting along the highest-variance axis."""
        stack = [np.arange(len(points))]
        while stack:
            if len(indices := stack.pop()) <= PACKET_ROWS:
                yield indices
            else:
                axis = points[indices].var(axis=0).argmax()
                stack += np.array_split(indices[np.argsort(points[indices, axis])], 2)

    def select_top_hits(hits: list[tuple], depths: np.ndarray) -> tuple:
        user_idx, item_idx, scores = map(np.concatenate, zip(*hits))
        order = np.lexsort((item_idx, -scores, user_idx))
        sorted_users = user_idx[order]
        top = order[
            np.arange(len(sorted_users)) - np.searchsorted(sorted_users, sorted_users)
            < depths[sorted_users]
        ]
        return user_idx[top], item_idx[top], scores[top]

    def search(users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item_id")
        item_factors = to_matrix(items)
        leaf_indices = list(split_into_leaves(item_factors))
        leaves = [item_factors[item_idx] for item_idx in leaf_indices]
        mins, maxs = (
            np.array([agg(leaf, axis=0) for leaf in leaves]) for agg in (np.min, np.max)
        )
        max_norms = np.array([np.linalg.norm(leaf, axis=1).max() for leaf in leaves])

        def search_batch(batch: pa.Table) -> pa.Table:
            factors = to_matrix(batch)
            depths = batch["depth"].to_numpy()
            thresholds = batch["threshold"].to_numpy()
            box_bounds = maxs @ factors.clip(min=0).T + mins @ factors.clip(max=0).T
            bounds = np.minimum(
                box_bounds, np.outer(max_norms, np.linalg.norm(factors, axis=1))
            )
            hits, n_hits = [], 0
            for item_idx, leaf, bound in zip(leaf_indices, leaves, bounds):
                user_idx = np.flatnonzero(bound >= thresholds)
                scores = factors[user_idx] @ leaf.T
                row, column = divmod(
                    np.flatnonzero(scores >= thresholds[user_idx, None]), len(leaf)
                )
                hits.append((user_idx[row], item_idx[column], scores[row, column]))
                if (n_hits := n_hits + len(row)) > MAX_HITS:
                    hits, n_hits = [select_top_hits(hits, depths)], 0
            user_idx, item_idx, scores = select_top_hits(hits, depths)
            ids = batch["user_id"].take(user_idx), items["item_id"].take(item_idx)
            return pa.table([*ids, scores], ["user_id", "item_id", "score"])

        starts = range(0, max(users.num_rows, 1), USERS_AT_ONCE)
        return pa.concat_tables(
            search_batch(users.slice(start, USERS_AT_ONCE)) for start in starts
        )

    return search
