"""Latent-factor models, fitted by alternating least squares (ALS)."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.functions.columns import evaluate_once
from shelfmate.functions.numeric import clamp, dot
from shelfmate.learning.biases import PRIOR_RATING_COUNT, fit_biases
from shelfmate.learning.least_squares import (
    hashed_vector,
    outer_product_sum,
    ridge_fit,
    solve_ridge,
    total_outer_product_sum,
)
from shelfmate.operators.joins import LookupJoiner, lookup_join
from shelfmate.operators.ratings import MAX_RATING, MIN_RATING, aggregate_ratings
from shelfmate.sources import scratch
from shelfmate.sources.tables import write_table

BIAS_ITERATIONS = 3

# L2 regularization strength for the rating factors, scaled by the number of ratings.
REG_PER_RATING = 0.2

MODEL_TABLES = ("users", "items", "tallies")


@dataclass(frozen=True)
class RatingFactors:
    """Biased matrix factorization model for explicit ratings.

    A rating is estimated as mean + user offset + item offset + dot(user factors, item factors).
    `users` and `items` hold an id, n_ratings, offset and `rank` factors. `tallies` holds the
    aggregated training ratings.
    """

    mean: float
    rank: int
    users: DataFrame
    items: DataFrame
    tallies: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, rank: int = 8, iterations: int = 3
    ) -> RatingFactors:
        """Fit biases to finite ratings, then fit factors to the residuals."""
        rating_totals = aggregate_ratings(ratings)
        biases = fit_biases(rating_totals, BIAS_ITERATIONS)
        mean = (MIN_RATING + MAX_RATING) / 2 if biases.mean is None else biases.mean
        baseline = mean + F.col("user_offset") + F.col("item_offset")
        residual = (F.col("rating_sum") / F.col("n_rows") - baseline).alias("residual")
        with_biases = join_user_item_columns(rating_totals, biases.users, biases.items)
        factors_agg = ridge_fit(
            "factors", "residual", rank, REG_PER_RATING * F.count("*")
        )
        users, items = _run_als(
            scratch.save(with_biases.select("user_id", "item_id", residual)),
            rank,
            iterations,
            lambda _: factors_agg,
        )
        users = biases.users.join(users, "user_id")
        items = biases.items.join(items, "item_id")
        return cls(mean, rank, users, items, rating_totals)

    def save(self, path: str) -> None:
        """Write the model to `path`, overwriting any existing model."""
        for name in MODEL_TABLES:
            write_table(getattr(self, name), f"{path}/{name}")
        settings = F.lit(self.mean).alias("mean"), F.lit(self.rank).alias("rank")
        one_row = self.users.sparkSession.range(1, numPartitions=1)
        write_table(one_row.select(*settings), f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingFactors:
        """Load a saved model."""
        mean, rank = spark.read.parquet(f"{path}/settings").first()
        return cls(
            mean, rank, *(spark.read.parquet(f"{path}/{name}") for name in MODEL_TABLES)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` on the rating scale. Unknown users and items count as average."""
        terms = (
            "user_offset",
            "item_offset",
            dot("user_factors", "item_factors", self.rank),
        )
        estimate = sum(map(F.zeroifnull, terms), F.lit(self.mean))
        prediction = clamp(estimate, MIN_RATING, MAX_RATING).alias("prediction")
        return join_user_item_columns(df, self.users, self.items).select(
            *df.columns, prediction
        )

    def evidence(
        self, rating_totals: DataFrame, key: str, other_factors: DataFrame
    ) -> DataFrame:
        """Compute sufficient statistics per `key` (user_id or item_id), with the other side fixed.

        `rating_totals` must be materialized. `sums` is the sum of the outer products of (other
        side's factors, residual, 1). It is additive across batches of ratings and is the only
        input that `fitted_to` needs.
        """
        other_key = "item_id" if key == "user_id" else "user_id"
        residual = (
            F.col("rating_sum") / F.col("n_rows") - self.mean - F.zeroifnull("offset")
        )
        factors = [F.zeroifnull(F.col("factors")[i]) for i in range(self.rank)]
        terms = F.array(
            *(term * F.sqrt("n_rows") for term in [*factors, F.col("gap"), F.lit(1)])
        )
        joined = lookup_join(rating_totals, other_factors, [other_key], "left").select(
            key, other_key, "n_rows", "factors", residual.alias("gap")
        )
        partitioned = _repartition_by_key(
            joined, LookupJoiner.of(rating_totals, [key]), other_key
        )
        terms_df = partitioned.select(key, evaluate_once(terms).alias("terms"))
        return terms_df.groupBy(key).agg(
            outer_product_sum("terms", self.rank + 2).alias("sums")
        )

    def fitted_to(self, stats: DataFrame) -> DataFrame:
        """Add n_ratings, offset and factors, solved from the sufficient statistics in `sums`.

        As in training, the offset is fitted first and the factors are fitted to the residual.
        """
        rank, size = self.rank, self.rank + 2

        def entry(row: int, column: int) -> str:
            return f"sums[{row * size - row * (row + 1) // 2 + column}]"

        def to_array(entries: Iterable[str]) -> Column:
            return F.expr(f"array({', '.join(entries)})")

        residual_idx, bias_idx = rank, rank + 1
        count = F.expr(entry(bias_idx, bias_idx))
        gram = to_array(entry(i, j) for i in range(rank) for j in range(i, rank))
        rhs = to_array(
            f"{entry(i, residual_idx)} - offset * {entry(i, bias_idx)}"
            for i in range(rank)
        )
        return (
            stats.withColumn("n_ratings", F.round(count).cast("long"))
            .withColumn(
                "offset",
                F.expr(entry(residual_idx, bias_idx)) / (count + PRIOR_RATING_COUNT),
            )
            .withColumn("factors", solve_ridge(gram, rhs, rank, REG_PER_RATING * count))
        )


def fit_implicit_als(
    interactions: DataFrame,
    rank: int,
    iterations: int = 3,
    confidence: float = 40.0,
    penalty: float = 0.1,
) -> tuple[DataFrame, DataFrame]:
    """Fit user and item factors whose dot product is near 1 for observed pairs and 0 otherwise.

    Observed pairs have weight 1 + `confidence` and unobserved pairs have weight 1. Unobserved pairs
    are never materialized: they contribute through one small Gram matrix (Hu, Koren and Volinsky,
    "Collaborative filtering for implicit feedback", 2008).
    """

    def build_agg(other_factors: DataFrame) -> Column:
        shared_gram = (
            total_outer_product_sum(other_factors, "factors", rank) / confidence
        )
        target = f"{1 + 1 / confidence}D"
        return ridge_fit(
            "factors", target, rank, F.count("*") * penalty / confidence, shared_gram
        )

    return _run_als(interactions, rank, iterations, build_agg)


def join_user_item_columns(
    df: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Left join the user and item columns as `user_*` and `item_*`, null where unmatched."""
    joined = df
    for side, table in (("user", users), ("item", items)):
        on = [f"{side}_id"]
        prefixed = table.toDF(
            *(name if name in on else f"{side}_{name}" for name in table.columns)
        )
        joined = LookupJoiner.of(df, on).join(joined, prefixed, "left")
    return joined


def _repartition_by_key(
    df: DataFrame, joiner: LookupJoiner, other_key: str
) -> DataFrame:
    """Repartition by salted key before aggregating.

    Most keys have few rows, which are far cheaper to shuffle than their partial aggregates.
    """
    return joiner.salting.spread(
        joiner.salting.left(df, by=[other_key]).drop(other_key)
    )


def _run_als(
    df: DataFrame, rank: int, iterations: int, build_agg: Callable[[DataFrame], Column]
) -> tuple[DataFrame, DataFrame]:
    """Alternately fit user and item factors.

    `build_agg` takes the fixed side's factors and returns the aggregate that solves for the other.
    """
    user_joiner = LookupJoiner.of(df, ["user_id"])
    item_joiner = LookupJoiner.of(df, ["item_id"])

    def refit(
        joiner: LookupJoiner, other_joiner: LookupJoiner, other_factors: DataFrame
    ) -> DataFrame:
        partitioned = _repartition_by_key(
            other_joiner.join(df, other_factors), joiner, *other_joiner.on
        )
        return partitioned.groupBy(*joiner.on).agg(
            build_agg(other_factors).alias("factors")
        )

    user_checkpointer = scratch.IterationCheckpointer()
    item_checkpointer = scratch.IterationCheckpointer()
    initial_factors = hashed_vector("item_id", rank, (3 / rank) ** 0.5)
    items = item_checkpointer.save(
        df.select("item_id").distinct().withColumn("factors", initial_factors)
    )
    users = user_checkpointer.save(refit(user_joiner, item_joiner, items))
    for _ in range(iterations):
        items = item_checkpointer.save(refit(item_joiner, user_joiner, users))
        users = user_checkpointer.save(refit(user_joiner, item_joiner, items))
    return users, items
