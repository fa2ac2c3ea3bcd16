"""Incremental updates to a matrix factorization model between training runs."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmate.functions.columns import evaluate_once
from shelfmate.learning.biases import union_users_and_items
from shelfmate.learning.factors import MODEL_TABLES, RatingFactors
from shelfmate.operators.ratings import (
    USER_ITEM_KEY,
    filter_finite_ratings,
    merged_tallies,
    aggregate_ratings,
)
from shelfmate.sources import scratch
from shelfmate.stores.batches import BatchTables, TableSpec, merge_by_latest
from shelfmate.streaming.inbox import first_deliveries
from shelfmate.streaming.job import StreamingJob

_PARAMETER_SCHEMA = (
    "n_ratings bigint, offset double, factors array<double>, sums array<double>"
)
TABLES = {
    "users": TableSpec(
        f"user_id bigint, {_PARAMETER_SCHEMA}",
        merge_by_latest(["user_id"]),
        key="user_id",
    ),
    "items": TableSpec(
        f"item_id bigint, {_PARAMETER_SCHEMA}",
        merge_by_latest(["item_id"]),
        key="item_id",
    ),
    "tallies": TableSpec(
        "user_id bigint, item_id bigint, n_rows bigint, rating_sum double",
        merged_tallies,
    ),
}


class IncrementalFactorsJob(StreamingJob):
    """Refits every user and item in each micro-batch, whether new or heavily rated.

    Each user and item stores the running sums of its normal equations. A batch adds its ratings
    to those sums and re-solves, so no history is read and the cost per rating stays constant.
    """

    def __init__(
        self, spark: SparkSession, path: str, trained_model: RatingFactors
    ) -> None:
        super().__init__(spark, path)
        self.trained = trained_model
        self._tables = BatchTables(spark, path, TABLES)

    def start(self, ratings: DataFrame, **trigger: Any) -> StreamingQuery:
        """Consume ratings that arrived after training. Each training run needs its own path."""
        self._tables.apply("trained", self._trained_tables)
        deduplicated = first_deliveries(
            filter_finite_ratings(ratings).select(
                "rating_id", *USER_ITEM_KEY, "rating"
            ),
            "rating_id",
        )
        return self._run(deduplicated, "append", trigger)

    def store(self, label: str, batch_df: DataFrame) -> None:
        self._tables.apply(label, lambda: self._changes(aggregate_ratings(batch_df)))

    def model(self) -> RatingFactors:
        """Return the current model, ready for prediction."""
        tables = {name: self._tables.read(name).drop("sums") for name in MODEL_TABLES}
        return replace(self.trained, **tables)

    def read(self) -> DataFrame:
        """Return the user and item parameters: (kind, entity_id, n_ratings, offset, factors)."""
        return union_users_and_items(
            self._tables.read("users"), self._tables.read("items")
        ).drop("sums")

    def _trained_tables(self) -> dict[str, DataFrame]:
        model = self.trained
        rating_stats = self.trained.tallies
        return {
            "users": model.users.join(
                model.evidence(rating_stats, "user_id", model.items), "user_id"
            ),
            "items": model.items.join(
                model.evidence(rating_stats, "item_id", model.users), "item_id"
            ),
            "tallies": rating_stats,
        }

    def _changes(self, batch_stats: DataFrame) -> dict[str, DataFrame]:
        """Refit items before users, since items are more likely to be in the model already."""

        def read_affected_rows(table: str, key: str) -> DataFrame:
            return self._tables.read(table, only=batch_stats.select(key).distinct())

        def refit(
            key: str, stored_params: DataFrame, fixed_params: DataFrame
        ) -> DataFrame:
            previous_sums = stored_params.select(key, F.col("sums").alias("earlier"))
            joined = self.trained.evidence(
                batch_stats, key, fixed_params.drop("sums")
            ).join(previous_sums, key, "left")
            sums = F.coalesce(
                F.zip_with("sums", "earlier", lambda new, old: new + old), "sums"
            )
            updated_sums = joined.select(key, evaluate_once(sums).alias("sums"))
            return self.trained.fitted_to(updated_sums)

        users = scratch.save(read_affected_rows("users", "user_id"))
        items = scratch.save(
            refit("item_id", read_affected_rows("items", "item_id"), users)
        )
        return {
            "users": refit("user_id", users, items),
            "items": items,
            "tallies": batch_stats,
        }
