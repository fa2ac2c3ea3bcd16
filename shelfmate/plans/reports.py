"""Table jobs that evaluate recommendations and profile the underlying data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.operators import evaluation, profiles, replay
from shelfmate.operators.model import fit_tallies
from shelfmate.operators.ranking import recommend_top_unseen
from shelfmate.operators.ratings import (
    deduplicate_ratings,
    filter_finite_ratings,
    split_at_cutoff,
    aggregate_ratings,
)
from shelfmate.operators.scoring import recommend
from shelfmate.plans.periods import HOLDOUT_START, MIDYEAR
from shelfmate.sources.tables import read_table

LIST_LENGTHS = (1, 5, 10, 20)
NEIGHBOURHOOD_SIZES = (5, 10, 20, 50)
SCORE_BAND_EDGES = (0.25, 0.5, 1.0, 2.0)
SCORE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def holdout_ranking_quality(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Compute holdout ranking metrics for a model trained on ratings before `cutoff`."""
    train_ratings, holdout_ratings = split_at_cutoff(
        read_table(spark, data_dir, "ratings"), cutoff
    )
    return evaluation.compute_ranking_metrics(
        train_ratings, holdout_ratings, LIST_LENGTHS
    )


def neighbourhood_size_sweep(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START, k: int = 10
) -> DataFrame:
    """Compare model size and holdout hits across neighbourhood sizes to tune pruning."""
    train_ratings, holdout_ratings = split_at_cutoff(
        read_table(spark, data_dir, "ratings"), cutoff
    )
    return evaluation.pruning_sweep(
        train_ratings, holdout_ratings, NEIGHBOURHOOD_SIZES, k
    )


def neighbour_rating_predictions(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return co-occurrence-based rating predictions alongside the actual holdout ratings."""
    train_ratings, holdout_ratings = split_at_cutoff(
        filter_finite_ratings(read_table(spark, data_dir, "ratings")), cutoff
    )
    predictions = evaluation.predict_from_neighbours(
        deduplicate_ratings(train_ratings), deduplicate_ratings(holdout_ratings)
    )
    return predictions.select("rating_id", "rating", "prediction", "basis")


def click_rate_by_score(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Compute holdout click-through rate per score band to check whether it rises with score."""
    train_ratings, _ = split_at_cutoff(read_table(spark, data_dir, "ratings"), cutoff)
    history = aggregate_ratings(train_ratings)
    holdout_impressions = read_table(spark, data_dir, "impressions").filter(
        F.col("shown_at") >= F.lit(cutoff)
    )
    return evaluation.click_rates_by_score_band(
        holdout_impressions, fit_tallies(history), history, SCORE_BAND_EDGES
    )


def replay_live_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a continuously updated model with a point-in-time score for each impression."""
    impressions = read_table(spark, data_dir, "impressions")
    return replay.compute_point_in_time_scores(
        read_table(spark, data_dir, "ratings"), impressions
    )


def catalog_exposure(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Measure the recommendations' catalog coverage and exposure inequality per department."""
    history = aggregate_ratings(read_table(spark, data_dir, "ratings"))
    recommendations = recommend_top_unseen(fit_tallies(history), history, k)
    return evaluation.compute_exposure(
        recommendations, read_table(spark, data_dir, "products")
    )


def model_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = MIDYEAR
) -> DataFrame:
    """Measure each item's neighbourhood drift between the periods before and after `cutoff`."""
    return profiles.compute_model_drift(
        *split_at_cutoff(read_table(spark, data_dir, "ratings"), cutoff)
    )


def item_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each item's rating volume, mean, median and data quality issues that distort scores."""
    products = read_table(spark, data_dir, "products")
    return profiles.profile_items(read_table(spark, data_dir, "ratings"), products)


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile basket size skew to show how much the most active users contribute to the model."""
    return profiles.profile_basket_sizes(read_table(spark, data_dir, "ratings"))


def approx_department_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users with ratings per department and month."""
    products = read_table(spark, data_dir, "products")
    return profiles.estimate_department_reach(
        read_table(spark, data_dir, "ratings"), products
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per product for setting recommendation thresholds."""
    scores = recommend(read_table(spark, data_dir, "ratings"))
    return profiles.estimate_score_quantiles(scores, SCORE_QUANTILES)
