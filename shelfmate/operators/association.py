"""Item-to-item association metrics that complement the model's weight."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.numeric import clamp, to_wide_decimal
from shelfmate.operators.joins import (
    lookup_join,
    lookup_both_sides,
    self_join,
    shuffles_sized_for,
)
from shelfmate.operators.model import count_common_users, symmetrize
from shelfmate.operators.ordering import top_k
from shelfmate.operators.ratings import (
    count_users,
    count_items_per_user,
    count_users_per_item,
)
from shelfmate.sources import scratch

# Correlations within this tolerance of zero are treated as floating-point error.
CORRELATION_EPSILON = 1e-9


def top_k_by_confidence(interactions: DataFrame, k: int) -> DataFrame:
    """Return each item's top k co-occurring items, with the confidence P(neighbour | item)."""
    pairs = symmetrize(count_common_users(interactions)).toDF(
        "item_id", "neighbour_id", "n_both"
    )
    n_pairs = (
        count_items_per_user(interactions).agg(F.sum(F.pow("n_items", 2))).first()[0]
    )
    with shuffles_sized_for(interactions.sparkSession, n_pairs or 0):
        top_pairs = scratch.save(
            top_k(pairs, ["item_id"], [F.desc("n_both"), "neighbour_id"], k)
        )
    confidence = (F.col("n_both") / F.col("n_users")).alias("confidence")
    return top_pairs.join(count_users_per_item(interactions), "item_id").select(
        "item_id", "rank", "neighbour_id", "n_both", confidence
    )


def overlap_similarity(interactions: DataFrame) -> DataFrame:
    """Compute Jaccard similarity, cosine similarity and lift for item pairs with a common user."""
    n_both = F.col("n_both").cast("double")
    n_a = F.col("n_users_a").cast("double")
    n_b = F.col("n_users_b").cast("double")
    return _pair_overlap_counts(interactions).select(
        "item_a",
        "item_b",
        "n_both",
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        (n_both / F.sqrt(n_a * n_b)).alias("cosine"),
        (n_both * count_users(interactions) / (n_a * n_b)).alias("lift"),
    )


def significant_pairs(interactions: DataFrame, min_llr: float) -> DataFrame:
    """Return pairs that co-occur more than expected by chance, using Dunning's log-likelihood ratio."""
    n_total = F.lit(count_users(interactions))
    n_both = F.col("n_both")
    n_a = F.col("n_users_a")
    n_b = F.col("n_users_b")

    def llr_term(observed: Column, row_sum: Column, column_sum: Column) -> Column:
        expected = row_sum.cast("double") * column_sum / n_total
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    llr = 2 * (
        llr_term(n_both, n_a, n_b)
        + llr_term(n_a - n_both, n_a, n_total - n_b)
        + llr_term(n_b - n_both, n_total - n_a, n_b)
        + llr_term(n_total - n_a - n_b + n_both, n_total - n_a, n_total - n_b)
    )
    return (
        _pair_overlap_counts(interactions)
        .filter(
            to_wide_decimal(n_both) * to_wide_decimal(n_total)
            > to_wide_decimal(n_a) * to_wide_decimal(n_b)
        )
        .select("item_a", "item_b", "n_both", llr.alias("llr"))
        .filter(F.col("llr") >= min_llr)
    )


def rating_correlation(rating_stats: DataFrame, min_users: int) -> DataFrame:
    """Compute the Pearson correlation of each item pair's mean ratings over users who rated both.

    Pairs in which either item has zero variance are excluded, as their correlation is undefined.
    """
    mean_ratings = rating_stats.withColumn(
        "mean", F.col("rating_sum") / F.col("n_rows")
    )
    upper_triangle = F.col("item_a") < F.col("item_b")
    stddev_product = F.stddev_pop("mean_a") * F.stddev_pop("mean_b")
    has_variance = (F.min("mean_a") < F.max("mean_a")) & (
        F.min("mean_b") < F.max("mean_b")
    )
    raw_corr = F.col("correlation")
    clamped_corr = F.when(F.abs(raw_corr) <= CORRELATION_EPSILON, 0.0).otherwise(
        clamp(raw_corr, -1.0, 1.0)
    )
    return (
        self_join(
            mean_ratings, ["user_id"], upper_triangle, item="item_id", mean="mean"
        )
        .groupBy("item_a", "item_b")
        .agg(
            F.count("*").alias("n_both"),
            F.try_divide(F.covar_pop("mean_a", "mean_b"), stddev_product).alias(
                "correlation"
            ),
            has_variance.alias("varies"),
        )
        .filter((F.col("n_both") >= min_users) & F.col("varies"))
        .select("item_a", "item_b", "n_both", clamped_corr.alias("correlation"))
    )


def heavy_hitter_pairs(interactions: DataFrame, inverse_share: int) -> DataFrame:
    """Return the item pairs that account for at least 1 / `inverse_share` of all co-occurrences.

    The total is derived from basket sizes, and a pair's support cannot exceed that of its rarer
    item. Only the few items that meet the threshold are therefore paired, and counts are exact.
    """
    n_items = to_wide_decimal("n_items")
    n_ordered_pairs = (
        count_items_per_user(interactions)
        .agg(F.sum(n_items * (n_items - 1)))
        .first()[0]
    )
    is_frequent = F.col("n_users") >= math.ceil(
        (n_ordered_pairs or 0) / (2 * inverse_share)
    )
    frequent_items = scratch.save(
        count_users_per_item(interactions).filter(is_frequent)
    )
    filtered_interactions = scratch.save(
        lookup_join(interactions, frequent_items, ["item_id"], "semi")
    )
    return (
        count_common_users(filtered_interactions)
        .toDF("item_a", "item_b", "n_users")
        .filter(is_frequent)
    )


def _pair_overlap_counts(interactions: DataFrame) -> DataFrame:
    """Return (item_a, item_b, n_both, n_users_a, n_users_b) with item_a < item_b."""
    return lookup_both_sides(
        scratch.save(count_common_users(interactions)),
        count_users_per_item(interactions),
        "item",
    )
