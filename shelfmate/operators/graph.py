"""Iterative algorithms on the item graph. Each checkpoints its state to truncate lineage."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.joins import (
    LookupJoiner,
    count_rows_per_key,
    lookup_join,
    lookup_both_sides,
    repeated_lookup,
)
from shelfmate.operators.model import count_common_users, symmetrize
from shelfmate.operators.ratings import USER_ITEM_KEY
from shelfmate.session import fits_broadcast
from shelfmate.sources import scratch


def pagerank(model: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Return (item_id, centrality) by running PageRank on a materialized model.

    The model's weights are used as transition probabilities.
    """
    items = model.filter(F.col("item_a") == F.col("item_b")).select("item_a")
    uniform_prob = 1.0 / max(items.count(), 1)
    incoming_rank = F.sum(F.col("centrality") * F.col("weight"))
    updated_rank = ((1 - damping) * uniform_prob + damping * incoming_rank).alias(
        "centrality"
    )
    with repeated_lookup(
        model.select("item_a", "item_b", "weight"), ["item_a"]
    ) as join_edges:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            return (
                join_edges(ranks)
                .groupBy(F.col("item_b").alias("item_a"))
                .agg(updated_rank)
            )

        initial_ranks = items.withColumn("centrality", F.lit(uniform_prob))
        return scratch.iterate(initial_ranks, update_ranks, iterations).toDF(
            "item_id", "centrality"
        )


def detect_communities(interactions: DataFrame, iterations: int) -> DataFrame:
    """Return (item_id, community_id, n_items) using synchronous label propagation.

    Edges are weighted by their number of common users. Each item also gets a self-loop with its
    maximum edge weight, which prevents labels from oscillating between two items.
    """
    edges = symmetrize(scratch.save(count_common_users(interactions)))
    default_weights = interactions.select(
        F.col("item_id").alias("item_a"), F.lit(1).alias("n_both")
    )
    self_loops = scratch.save(
        edges.select("item_a", "n_both")
        .union(default_weights)
        .groupBy("item_a")
        .agg(F.max("n_both").alias("n_both"))
        .withColumn("item_b", F.col("item_a"))
    )
    label_sort_key = F.struct((-F.col("votes")).alias("negated"), "label")
    with repeated_lookup(edges.unionByName(self_loops), ["item_b"]) as join_edges:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            return (
                join_edges(labels)
                .groupBy("item_a", "label")
                .agg(F.sum("n_both").alias("votes"))
                .groupBy(F.col("item_a").alias("item_b"))
                .agg(F.min(label_sort_key)["label"].alias("label"))
            )

        initial_labels = self_loops.select("item_b", F.col("item_b").alias("label"))
        labels = scratch.iterate(initial_labels, propagate_labels, iterations).toDF(
            "item_id", "community_id"
        )
    sizes = labels.groupBy("community_id").agg(F.count("*").alias("n_items"))
    return lookup_join(labels, sizes, ["community_id"]).select(
        "item_id", "community_id", "n_items"
    )


def find_item_components(interactions: DataFrame) -> DataFrame:
    """Return (item_id, component_id, n_items) for the connected components of the co-occurrence graph.

    Linking each item to its user's minimum item id gives the same components as linking all pairs.
    """
    min_item_ids = interactions.groupBy("user_id").agg(
        F.min("item_id").alias("lowest_id")
    )
    edges = scratch.save(
        lookup_join(interactions, min_item_ids, ["user_id"])
        .select("item_id", "lowest_id")
        .distinct()
    )
    item_roots = connected_components(edges).toDF("item_id", "root")
    components = item_roots.groupBy("root").agg(
        F.min("item_id").alias("component_id"), F.count("*").alias("n_items")
    )
    return lookup_join(item_roots, components, ["root"]).drop("root")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Materialize (node, root) for each node in `pairs`, which should already be materialized.

    All nodes in a component share one of its nodes as their root. Each iteration contracts every
    node into a leader, which shrinks any graph by a constant factor on average, so even a long path
    takes O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges = _distinct_edges(pairs, *pairs.columns)
    nodes = pairs.select(F.explode(F.array(*pairs.columns)).alias("node")).distinct()
    node_roots = nodes.withColumn("root", F.col("node"))
    seeds = itertools.count()
    while not edges.isEmpty():
        leaders = _leaders(edges, next(seeds))
        edges = _distinct_edges(
            lookup_both_sides(edges, leaders, "item"), "leader_a", "leader_b"
        )
        with_leaders = lookup_join(
            node_roots, leaders.toDF("root", "leader"), ["root"], "left"
        )
        node_roots = with_leaders.select(
            "node", F.coalesce("leader", "root").alias("root")
        )
        # Skip the checkpoint once leaders fit in a broadcast, so the remaining joins share one scan.
        if not fits_broadcast(leaders):
            node_roots = scratch.save(node_roots)
    return scratch.save(node_roots)


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Materialize (item_id, leader), choosing the minimum hash among each item and its neighbours.

    The first iteration (seed 0) uses the ids instead of hashes, which collapses a star centred on
    its minimum id in one step.
    """
    node_hash, neighbour_hash = (
        F.xxhash64(F.lit(seed), side) if seed else F.col(side)
        for side in ("item_a", "item_b")
    )
    min_neighbour = F.when(
        F.min(neighbour_hash) < node_hash, F.min_by("item_b", neighbour_hash)
    )
    leaders = (
        symmetrize(edges).groupBy("item_a").agg(F.coalesce(min_neighbour, "item_a"))
    )
    return scratch.save(leaders.toDF("item_id", "leader"))


def _distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.least(src_col, dst_col).alias("item_a"), F.greatest(
        src_col, dst_col
    ).alias("item_b")
    return scratch.save(
        df.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()
    )


def k_core(interactions: DataFrame, min_degree: int) -> DataFrame:
    """Return the largest subset of interactions where every user and item has degree >= `min_degree`.

    Low-degree users and items are removed alternately until convergence, with no iteration limit.
    The interactions are never rewritten: an iteration only decrements the degrees of the removed
    nodes' neighbours.
    """
    joiners = {key: LookupJoiner.of(interactions, [key]) for key in USER_ITEM_KEY}
    checkpointers = {
        key: scratch.IterationCheckpointer() for key in [*USER_ITEM_KEY, "frontier"]
    }
    degrees = {
        key: checkpointers[key].save(count_rows_per_key(interactions, [key]))
        for key in USER_ITEM_KEY
    }
    is_low_degree = F.col("key_rows") < min_degree
    for iteration, (key, other_key) in enumerate(
        itertools.cycle([USER_ITEM_KEY, USER_ITEM_KEY[::-1]])
    ):
        frontier = checkpointers["frontier"].save(
            degrees[key].filter(is_low_degree).select(key)
        )
        if iteration and frontier.isEmpty():
            break
        removed_counts = (
            joiners[key].join(interactions, frontier, "semi").groupBy(other_key).count()
        )
        remaining_degree = (F.col("key_rows") - F.zeroifnull("count")).alias("key_rows")
        updated_degrees = (
            degrees[other_key]
            .join(removed_counts, other_key, "left")
            .select(other_key, remaining_degree)
        )
        degrees = {
            key: degrees[key].filter(~is_low_degree),
            other_key: checkpointers[other_key].save(updated_degrees),
        }
    with_user_degrees = joiners["user_id"].join(
        interactions, degrees["user_id"].toDF("user_id", "user_items")
    )
    core = joiners["item_id"].join(
        with_user_degrees, degrees["item_id"].toDF("item_id", "item_users")
    )
    return core.select(*USER_ITEM_KEY, "user_items", "item_users")
