"""Compute scores as the sparse matrix product of the model and users' ratings.

    score(u,a) = sum of C(a,b) * rating over u's rows (b, rating), divided by T(a)

A score exists only where a candidate co-occurs with an item the user rated. It is a ranking
signal, not a predicted rating. Dividing last keeps the sum exact for half-star ratings, so equal
scores tie exactly regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.gathering import (
    BLOCK_COLUMN,
    join_aggregate,
    owner_grouping_keys,
)
from shelfmate.operators.joins import LookupJoiner, grouped_lookup_join, pair_join
from shelfmate.operators.model import key_by_rated_item, fit_for_items, fit_tallies
from shelfmate.operators.ratings import aggregate_ratings, filter_usable_ratings
from shelfmate.session import fits_broadcast, get_parallelism
from shelfmate.sources import scratch

# If the tallies to score are below this fraction of the history, fit only the cells they need.
SELECTIVE_SCORING_FRACTION = 0.01


def recommend(ratings: DataFrame, for_ratings: DataFrame | None = None) -> DataFrame:
    """Fit on `ratings` and return (user_id, item_id, score) for `for_ratings` (default: `ratings`)."""
    history = aggregate_ratings(ratings)
    target_tallies = history if for_ratings is None else aggregate_ratings(for_ratings)
    if (
        target_tallies is not history
        and target_tallies.count() < SELECTIVE_SCORING_FRACTION * history.count()
    ):
        model = fit_for_items(history, target_tallies.select("item_id").distinct())
    else:
        model = fit_tallies(history)
    return score_tallies(model, target_tallies).drop("rated")


def score(model: DataFrame, ratings: DataFrame) -> DataFrame:
    """Score ratings with a model. Items missing from the model contribute nothing.

    Each candidate must have a single row total. For unvalidated files, use `score_with_raw_model`.
    """
    return score_tallies(model, aggregate_ratings(ratings)).drop("rated")


def score_with_raw_model(raw_model: DataFrame, ratings: DataFrame) -> DataFrame:
    """Score using every weight of a model that may have duplicate cells or inconsistent totals."""
    cell_counts = raw_model.groupBy("item_a", "item_b", "weight").count()
    cells = key_by_rated_item(
        cell_counts.withColumn("weight", F.col("weight") * F.col("count"))
    )

    def sum_terms(terms: DataFrame) -> DataFrame:
        grouped = terms.groupBy(
            *owner_grouping_keys(terms, "user_id"),
            F.col("candidate_id").alias("item_id"),
        )
        return grouped.agg(F.sum(F.col("weight") * F.col("rating_sum")).alias("score"))

    return join_aggregate(
        aggregate_ratings(ratings),
        scratch.save(cells.drop("count")),
        ["item_id"],
        "user_id",
        sum_terms,
    )


def score_tallies(
    model: DataFrame,
    tallies: DataFrame,
    per: Sequence[str] = (),
    carry: Sequence[str] = (),
    choose: Callable[[DataFrame], DataFrame] = lambda scores: scores,
    source: DataFrame | None = None,
) -> DataFrame:
    """Return (user_id, item_id, score, rated) from a model and materialized tallies.

    `rated` is true if the candidate's diagonal cell contributed to the score. In an unpruned model
    that means the user has rated it, which avoids a join. `per` lists extra join keys that match
    users to their model, and `carry` lists candidate columns to pass through from the model.
    `choose` filters each user's scores in the task that sums them, so discarded rows are never
    shuffled. A joined or filtered model need not be materialized if its `source` model is given
    for size estimation.
    """
    join_keys = [*per, "item_id"]
    cells = key_by_rated_item(model).select(
        *join_keys, "candidate_id", "co_count", "row_total", *carry
    )
    user_ratings = tallies.select(*join_keys, "user_id", "rating_sum")

    def sum_terms(terms: DataFrame) -> DataFrame:
        user_keys = owner_grouping_keys(terms, "user_id")
        sums = terms.groupBy(*user_keys, "candidate_id", "row_total", *per, *carry).agg(
            F.sum(F.col("co_count") * F.col("rating_sum")).alias("weighted_sum"),
            F.bool_or(F.col("candidate_id") == F.col("item_id")).alias("rated"),
        )
        score_col = (F.col("weighted_sum") / F.col("row_total")).alias("score")
        item_col = F.col("candidate_id").alias("item_id")
        return choose(
            sums.select(*user_keys, item_col, score_col, "rated", *per, *carry)
        )

    # Spark cannot estimate size through the join that adds totals, so use counts as placeholders.
    placeholder_cols = (
        F.col("co_count").alias(name) for name in ["co_count", "row_total", *carry]
    )
    base_cells = cells if source is None else key_by_rated_item(source)
    size_proxy = base_cells.select(*join_keys, "candidate_id", *placeholder_cols)
    return join_aggregate(
        user_ratings, cells, join_keys, "user_id", sum_terms, size_proxy
    )


def get_score_terms(
    model: DataFrame, tallies: DataFrame, target_pairs: DataFrame
) -> DataFrame:
    """Return the score terms for materialized, distinct (user_id, item_id) pairs.

    Each pair yields one row per co-occurring item in the user's history, as `source_id`, with that
    item's tally and the cell's co_count and row_total. A pair's terms are co-located, so grouping
    by `owner_grouping_keys` and the item needs no further shuffle.
    """
    history = tallies.withColumnRenamed("item_id", "source_id")
    renamed = model.withColumnsRenamed({"item_a": "item_id", "item_b": "source_id"})
    cells = scratch.save(
        renamed.select("item_id", "source_id", "co_count", "row_total")
    )
    # Terms have the same item skew as the target pairs, so there is no need to count the terms.
    terms = pair_join(target_pairs, history, ["user_id"])
    item_joiner = LookupJoiner.of(target_pairs, ["item_id"])
    return grouped_lookup_join(
        terms, cells, ["item_id", "source_id"], item_joiner, "user_id", BLOCK_COLUMN
    )


def score_pairs(model: DataFrame, tallies: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score only the given user-item pairs, omitting those that have no score."""
    target_pairs = scratch.save(pairs.select("user_id", "item_id").dropna().distinct())
    weighted_sum = F.sum(F.col("co_count") * F.col("rating_sum"))
    return (
        get_score_terms(model, tallies, target_pairs)
        .groupBy("user_id", "item_id")
        .agg((weighted_sum / F.max("row_total")).alias("score"))
    )


def contributions(model: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return unaggregated (user_id, item_id, contribution): weight * rating per rating and cell."""
    grouped_weights = key_by_rated_item(model).groupBy(
        "item_id", "candidate_id", "weight"
    )
    cells = scratch.save(grouped_weights.agg(F.count("*").alias("n_cells")))
    user_ratings = filter_usable_ratings(ratings).select("user_id", "item_id", "rating")

    def explode_terms(terms: DataFrame) -> DataFrame:
        copy_index = F.explode(F.sequence(F.lit(1), F.col("n_rows") * F.col("n_cells")))
        return terms.withColumn("copy", copy_index).select(
            "user_id",
            F.col("candidate_id").alias("item_id"),
            (F.col("weight") * F.col("rating")).alias("contribution"),
        )

    if fits_broadcast(cells):
        repartitioned = user_ratings.withColumn("n_rows", F.lit(1)).repartition(
            get_parallelism(user_ratings.sparkSession)
        )
        return explode_terms(repartitioned.join(F.broadcast(cells), "item_id"))
    # A single task produces all of a user's terms, so they can be summed before any shuffle. Equal
    # ratings of an item give equal terms, so sorting within the task improves compression.
    rating_counts = scratch.save(
        user_ratings.groupBy(*user_ratings.columns).agg(F.count("*").alias("n_rows"))
    )
    return join_aggregate(
        rating_counts,
        cells,
        ["item_id"],
        "user_id",
        explode_terms,
        order=["item_id", "rating"],
    )


def sum_contributions(terms: DataFrame) -> DataFrame:
    """Sum contributions into (user_id, item_id, score)."""
    return terms.groupBy("user_id", "item_id").agg(F.sum("contribution").alias("score"))
