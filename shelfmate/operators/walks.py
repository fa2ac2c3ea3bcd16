"""Random walks with restart (personalized PageRank) over the model, with bounded error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.gathering import (
    join_aggregate,
    assign_blocks,
    owner_grouping_keys,
)
from shelfmate.operators.joins import LookupJoiner, lookup_join
from shelfmate.operators.ratings import count_items_per_user
from shelfmate.sources import scratch

# Fractions of the error tolerance allocated to truncating long walks and to early stopping.
# The remainder is allocated to pruning small entries.
TRUNCATION_ERROR_SHARE = 0.1
CONVERGENCE_ERROR_SHARE = 0.4


def compute_item_random_walks(
    model: DataFrame, seeds: DataFrame, restart_prob: float, tolerance: float
) -> DataFrame:
    """Return (seed_id, item_id, probability), the stationary distribution of each seed's walk.

    Each probability is underestimated by less than `tolerance`. Missing rows represent 0.

    Expected arrivals from an item are its direct transitions plus the arrivals from their targets.
    Pruning an entry from this recurrence changes any result by at most (1 - restart_prob) times
    its value (Andersen et al., "Local computation of PageRank contributions", 2007). Each iteration
    therefore keeps only large entries for items reachable from the seeds, and the tolerance bounds
    the number of entries per item.
    """
    damping = 1 - restart_prob
    max_depth = math.ceil(math.log(TRUNCATION_ERROR_SHARE * tolerance, damping)) - 2
    edges = _get_reachable_cells(model, seeds, max_depth).select(
        F.col("item_a").alias("seed_id"),
        F.col("item_b").alias("via_id"),
        (F.col("weight") * damping).alias("step"),
    )
    diagonal = scratch.save(
        edges.select("via_id", F.col("via_id").alias("item_id")).distinct()
    )
    # Zero-weight self-loops expose each item's previous visit counts for the convergence check.
    self_loops = diagonal.select(
        F.col("item_id").alias("seed_id"), "via_id", F.lit(0.0).alias("step")
    )
    neighbours = edges.select("seed_id", "via_id").toDF("via_id", "item_id")
    blocked_edges = assign_blocks(
        edges.union(self_loops), neighbours, ["via_id"], "seed_id"
    )

    def propagate_visits(
        transitions: DataFrame, current_visits: DataFrame
    ) -> DataFrame:
        return join_aggregate(
            transitions,
            current_visits.drop("growing"),
            ["via_id"],
            "seed_id",
            _aggregate_path_probabilities,
        )

    prune_threshold = (
        (1 - TRUNCATION_ERROR_SHARE - CONVERGENCE_ERROR_SHARE) * tolerance / damping
    )
    initial_visit = (F.col("seed_id") == F.col("item_id")).cast("double")
    # Visit counts include the initial visit to the seed as well as later arrivals.
    pruned_visits = (
        F.when(F.col("arrived") >= prune_threshold, F.col("arrived")).otherwise(0.0)
        + initial_visit
    )
    is_unconverged = (
        pruned_visits - F.col("before")
        >= prune_threshold + CONVERGENCE_ERROR_SHARE * tolerance / damping
    )
    checkpointer = scratch.IterationCheckpointer()
    visits = diagonal.withColumns({"visits": F.lit(1.0), "growing": F.lit(True)})
    while not visits.filter("growing").isEmpty():
        next_visits = (
            propagate_visits(blocked_edges, visits)
            .filter(pruned_visits > 0)
            .select("seed_id", "item_id", pruned_visits, is_unconverged)
        )
        visits = checkpointer.save(next_visits.toDF(*visits.columns))
    seed_edges = lookup_join(
        blocked_edges.filter("step > 0"), seeds.toDF("seed_id"), ["seed_id"], "semi"
    )
    probability = ((F.col("arrived") + initial_visit) * restart_prob).alias(
        "probability"
    )
    return propagate_visits(scratch.save(seed_edges), visits).select(
        "seed_id", "item_id", probability
    )


def _get_reachable_cells(
    model: DataFrame, seeds: DataFrame, max_depth: int
) -> DataFrame:
    """Materialize the cells whose source item is within `max_depth` hops of a seed.

    `seeds` must already be deduplicated and materialized.
    """
    source_joiner = LookupJoiner.of(model, ["item_a"])
    visited = frontier = seeds.toDF("item_a")
    for _ in range(max_depth):
        neighbours = source_joiner.join(model, frontier, "semi").select(
            F.col("item_b").alias("item_a")
        )
        frontier = scratch.save(neighbours.distinct().join(visited, "item_a", "anti"))
        if frontier.isEmpty():
            break
        visited = visited.union(frontier)
    return scratch.save(
        source_joiner.join(model.select("item_a", "item_b", "weight"), visited, "semi")
    )


def _aggregate_path_probabilities(paths: DataFrame) -> DataFrame:
    expected_arrivals = F.sum(F.col("step") * F.col("visits")).alias("arrived")
    previous_visits = F.when(
        F.col("via_id") == F.col("seed_id"), F.col("visits")
    ).otherwise(0.0)
    grouped_paths = paths.groupBy(*owner_grouping_keys(paths, "seed_id"), "item_id")
    return grouped_paths.agg(expected_arrivals, F.max(previous_visits).alias("before"))


def compute_user_random_walks(
    model: DataFrame, user_items: DataFrame, restart_prob: float, tolerance: float
) -> DataFrame:
    """Return (user_id, item_id, probability) for walks seeded with each user's items in the model.

    A user's distribution is the mean of the per-seed distributions, so it has the same error
    bound. The user's seed items are excluded from the result.
    """
    model_items = model.filter(F.col("item_a") == F.col("item_b")).select(
        F.col("item_a").alias("item_id")
    )
    seeds = scratch.save(lookup_join(user_items, model_items, ["item_id"], "semi"))
    seed_weights = lookup_join(seeds, count_items_per_user(seeds), ["user_id"]).select(
        "user_id",
        F.col("item_id").alias("seed_id"),
        (1 / F.col("n_items")).alias("share"),
    )

    def average_over_seeds(contributions: DataFrame) -> DataFrame:
        return contributions.groupBy(
            *owner_grouping_keys(contributions, "user_id"), "item_id"
        ).agg(
            F.sum(F.col("share") * F.col("probability")).alias("probability"),
            F.bool_or(F.col("item_id") == F.col("seed_id")).alias("is_seed"),
        )

    distinct_seeds = scratch.save(seeds.select("item_id").distinct())
    item_walks = scratch.save(
        compute_item_random_walks(model, distinct_seeds, restart_prob, tolerance)
    )
    user_walks = join_aggregate(
        scratch.save(seed_weights),
        item_walks,
        ["seed_id"],
        "user_id",
        average_over_seeds,
    )
    return user_walks.filter(~F.col("is_seed")).drop("is_seed")
