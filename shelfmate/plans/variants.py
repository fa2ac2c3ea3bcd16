"""Batch jobs that fit or apply the model on transformed ratings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import catalog, variants
from shelfmate.operators.model import (
    cooccurrence,
    cooccurrence_with_users,
    fit_tallies,
    normalize,
)
from shelfmate.operators.ratings import to_unit_tallies, aggregate_ratings
from shelfmate.operators.scoring import recommend, score_tallies
from shelfmate.sources.tables import resolve_output_folder, read_table, write_table


def pruned_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None, max_cells: int = 20
) -> DataFrame:
    """Write a model pruned to the top `max_cells` entries per candidate and score all users."""
    rating_stats = aggregate_ratings(read_table(spark, data_dir, "ratings"))
    pruned_model = variants.prune_model(cooccurrence(rating_stats), max_cells)
    saved_model = write_table(
        pruned_model, resolve_output_folder(spark, output, "pruned-model")
    )
    return score_tallies(saved_model, rating_stats).drop("rated")


def capped_basket_model(
    spark: SparkSession, data_dir: str, max_items: int = 20
) -> DataFrame:
    """Fit on each user's latest items only, so shared accounts and heavy users do not dominate."""
    recent_items = variants.build_recent_user_items(
        read_table(spark, data_dir, "ratings"), max_items
    )
    return fit_tallies(to_unit_tallies(recent_items))


def time_decayed_scores(
    spark: SparkSession, data_dir: str, half_life_days: int = 90
) -> DataFrame:
    """Score all users with time-decayed ratings. Co-occurrence counts are not decayed."""
    ratings = read_table(spark, data_dir, "ratings")
    return recommend(variants.apply_time_decay(ratings, timedelta(days=half_life_days)))


def session_cooccurrence(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Fit the model on sessionized ratings to find products rated in the same session."""
    ratings = read_table(spark, data_dir, "ratings")
    session_items = variants.build_session_items(
        ratings, timedelta(minutes=gap_minutes)
    )
    return fit_tallies(to_unit_tallies(session_items))


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between products rated consecutively by the same user."""
    return variants.count_transitions(read_table(spark, data_dir, "ratings"))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a category-level model for cross-selling and for sparsely rated categories."""
    rating_stats = aggregate_ratings(read_table(spark, data_dir, "ratings"))
    category_stats = catalog.rating_stats_by_category(
        rating_stats, read_table(spark, data_dir, "products")
    )
    model = normalize(cooccurrence_with_users(category_stats)).drop("row_total")
    return model.withColumnsRenamed({"item_a": "category_a", "item_b": "category_b"})


def fold_replaced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model with ratings of superseded products remapped to their successors."""
    rating_stats = aggregate_ratings(read_table(spark, data_dir, "ratings"))
    return fit_tallies(
        catalog.rating_stats_by_successor(
            rating_stats, read_table(spark, data_dir, "products")
        )
    )
