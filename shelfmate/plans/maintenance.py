"""Table jobs that persist data and update it incrementally.

Rerunning a job with the same `output` performs only the outstanding work.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.operators.model import fit_tallies
from shelfmate.operators.ordering import split_value_ranges
from shelfmate.operators.ranking import recommend_top_unseen
from shelfmate.operators.ratings import split_at_cutoff, aggregate_ratings
from shelfmate.plans.periods import REFRESH_START
from shelfmate.sources import scratch
from shelfmate.sources.tables import resolve_output_folder, read_table
from shelfmate.stores.current_ratings import CurrentRatings
from shelfmate.stores.model_store import CELL_KEY, ModelStore
from shelfmate.stores.monthly_models import MonthlyModels
from shelfmate.stores.served_lists import ServedLists


def merge_rating_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Initialize the current ratings table and merge the change feed in batches, in arrival order."""
    table = CurrentRatings(
        spark, resolve_output_folder(spark, output, "current-ratings")
    )
    table.start_from(read_table(spark, data_dir, "ratings"))
    changes = read_table(spark, data_dir, "rating_changes")
    for first_id, last_id in split_value_ranges(changes, F.col("change_id"), batches):
        table.merge(
            f"{first_id}-to-{last_id}",
            changes.filter(F.col("change_id").between(first_id, last_id)),
        )
    return table.read()


def update_model_incrementally(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = REFRESH_START,
) -> DataFrame:
    """Store the model as of `cutoff`, merge later ratings, and return it with the count deltas."""
    store = ModelStore(spark, resolve_output_folder(spark, output, "model-store"))
    all_ratings = read_table(spark, data_dir, "ratings")
    initial_ratings, _ = split_at_cutoff(all_ratings, cutoff)
    store.catch_up(initial_ratings)
    store.catch_up(all_ratings)
    return (
        store.model()
        .join(store.added_since(cutoff), CELL_KEY, "left")
        .fillna(0, ["added"])
    )


def erase_shoppers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the ratings and their model, apply erasure requests, and return the changed cells."""
    store = ModelStore(spark, resolve_output_folder(spark, output, "model-store"))
    store.catch_up(read_table(spark, data_dir, "ratings"))
    erasure_requests = read_table(spark, data_dir, "shoppers").filter(
        F.isnotnull("erase_requested_at")
    )
    return store.effect_of_last(store.erase(erasure_requests))


def publish_recommendation_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = REFRESH_START,
    k: int = 10,
) -> DataFrame:
    """Publish recommendations as of `cutoff`, then retrain on all ratings and publish the diff."""
    store = ServedLists(spark, resolve_output_folder(spark, output, "served-lists"))

    def publish(release: str, ratings: DataFrame) -> DataFrame:
        with scratch.scope(spark):
            history = aggregate_ratings(ratings)
            return store.publish(
                release, recommend_top_unseen(fit_tallies(history), history, k)
            )

    all_ratings = read_table(spark, data_dir, "ratings")
    if not store.releases():
        initial_ratings, _ = split_at_cutoff(all_ratings, cutoff)
        publish("initial", initial_ratings)
    return publish("refresh", all_ratings)


def backfill_monthly_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill one model per month, each trained on a rolling three-month window of ratings."""
    models = MonthlyModels(
        spark, resolve_output_folder(spark, output, "monthly-models")
    )
    models.backfill(read_table(spark, data_dir, "ratings"))
    return models.read()
