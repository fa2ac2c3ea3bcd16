"""Table jobs that train models and apply the predictive ones to holdout data."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.learning import clicks, segments
from shelfmate.learning.biases import fit_biases
from shelfmate.learning.factors import RatingFactors, fit_implicit_als
from shelfmate.learning.retrieval import top_k_by_factors
from shelfmate.learning.vectors import embed_items
from shelfmate.operators.ratings import (
    deduplicate_ratings,
    filter_finite_ratings,
    build_user_items,
    split_at_cutoff,
    aggregate_ratings,
)
from shelfmate.plans.periods import HOLDOUT_START
from shelfmate.sources import scratch
from shelfmate.sources.tables import resolve_output_folder, read_table, write_table


def rating_bias_model(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Fit user and item biases and return the baselines for rating prediction."""
    aggregated_ratings = aggregate_ratings(
        deduplicate_ratings(
            filter_finite_ratings(read_table(spark, data_dir, "ratings"))
        )
    )
    return fit_biases(aggregated_ratings, iterations).baselines()


def factor_rating_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train and save a latent factor model on ratings before `cutoff`, then predict the holdout."""
    output_dir = resolve_output_folder(spark, output, "rating-factors")
    train_ratings, holdout_ratings = split_at_cutoff(
        filter_finite_ratings(read_table(spark, data_dir, "ratings")), cutoff
    )
    with scratch.scope(spark):
        RatingFactors.fit(deduplicate_ratings(train_ratings)).save(output_dir)
    predictions = RatingFactors.load(spark, output_dir).predict(
        scratch.save(deduplicate_ratings(holdout_ratings))
    )
    return predictions.select("rating_id", "rating", "prediction")


def implicit_factor_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = HOLDOUT_START,
    k: int = 10,
    rank: int = 12,
) -> DataFrame:
    """Train and save implicit ALS factors, then recommend the top `k` unseen products per user."""
    output_dir = resolve_output_folder(spark, output, "implicit-factors")
    user_items = build_user_items(
        split_at_cutoff(read_table(spark, data_dir, "ratings"), cutoff)[0]
    )
    with scratch.scope(spark):
        user_factors, item_factors = fit_implicit_als(user_items, rank)
        user_factors, item_factors = write_table(
            user_factors, f"{output_dir}/users"
        ), write_table(item_factors, f"{output_dir}/items")
    return top_k_by_factors(user_factors, item_factors, user_items, k)


def item_vectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 32,
    min_users: int = 5,
) -> DataFrame:
    """Write embeddings of products with at least `min_users` users, for nearest-neighbour serving."""
    with scratch.scope(spark):
        embeddings = embed_items(
            build_user_items(read_table(spark, data_dir, "ratings")), size
        )
        eligible_embeddings = embeddings.filter(F.col("n_users") >= min_users)
        return write_table(
            eligible_embeddings, resolve_output_folder(spark, output, "item-vectors")
        )


def shopper_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, n_segments: int = 8
) -> DataFrame:
    """Cluster users by the departments of their rated products and write the segment centroids."""
    user_items = build_user_items(read_table(spark, data_dir, "ratings"))
    profiles = segments.build_department_profiles(
        user_items, read_table(spark, data_dir, "products")
    )
    user_segments = scratch.save(segments.segment(profiles, n_segments))
    write_table(
        segments.segment_centroids(user_segments),
        resolve_output_folder(spark, output, "segment-centres"),
    )
    return user_segments.select("user_id", "n_items", "segment")


def click_probability_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train and save a click model on impressions before `cutoff`, then score the holdout."""
    output_dir = resolve_output_folder(spark, output, "click-model")
    tables = (
        read_table(spark, data_dir, name)
        for name in ("impressions", "ratings", "products")
    )
    features = clicks.build_click_features(*tables)
    is_train = F.col("shown_at") < F.lit(cutoff)
    clicks.fit_click_model(features.filter(is_train)).write().overwrite().save(
        output_dir
    )
    return clicks.predict_clicks(
        PipelineModel.load(output_dir), features.filter(~is_train)
    )
