"""User and item bias terms for baseline rating prediction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.joins import repeated_lookup
from shelfmate.sources import scratch

# Shrinks biases towards zero, as if each user and item had this many extra zero-residual ratings.
PRIOR_RATING_COUNT = 5


@dataclass(frozen=True)
class Biases:
    """The global mean rating and materialized (user_id or item_id, n_ratings, offset) tables."""

    mean: float | None
    users: DataFrame
    items: DataFrame

    def baselines(self) -> DataFrame:
        """Return each user's and item's baseline as (kind, entity_id, n_ratings, baseline)."""
        baseline = (F.lit(self.mean) + F.col("offset")).alias("baseline")
        return union_users_and_items(self.users, self.items).select(
            "kind", "entity_id", "n_ratings", baseline
        )


def union_users_and_items(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a user table and an item table, keyed by `kind` and `entity_id`."""

    def with_entity_key(df: DataFrame, kind: str) -> DataFrame:
        return df.withColumnRenamed(f"{kind}_id", "entity_id").select(
            F.lit(kind).alias("kind"), "*"
        )

    return with_entity_key(users, "user").unionByName(with_entity_key(items, "item"))


def fit_biases(rating_totals: DataFrame, iterations: int) -> Biases:
    """Alternately fit item and user biases to aggregated finite ratings."""
    mean = rating_totals.agg(F.sum("rating_sum") / F.sum("n_rows")).first()[0]
    residual_sum = F.sum(
        F.col("rating_sum") - F.col("n_rows") * (F.lit(mean) + F.col("offset"))
    )
    bias_aggs = (
        F.sum("n_rows").alias("n_ratings"),
        (residual_sum / (F.sum("n_rows") + PRIOR_RATING_COUNT)).alias("offset"),
    )
    with (
        repeated_lookup(rating_totals, ["user_id"]) as join_users,
        repeated_lookup(rating_totals, ["item_id"]) as join_items,
    ):

        def fit_items(users: DataFrame) -> DataFrame:
            return join_users(users).groupBy("item_id").agg(*bias_aggs)

        def fit_users(items: DataFrame) -> DataFrame:
            return join_items(items).groupBy("user_id").agg(*bias_aggs)

        initial_users = rating_totals.select(
            "user_id", F.lit(0.0).alias("offset")
        ).distinct()
        users = scratch.iterate(
            initial_users,
            lambda df: fit_users(fit_items(df)),
            iterations - 1,
            save_every=3,
        )
        items = scratch.save(fit_items(users))
        return Biases(mean, scratch.save(fit_users(items)), items)
