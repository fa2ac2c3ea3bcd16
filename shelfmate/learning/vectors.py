"""Low-dimensional item embeddings whose dot products reflect user overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.columns import evaluate_once
from shelfmate.functions.numeric import dot
from shelfmate.learning.least_squares import hashed_vector, vector_sum
from shelfmate.operators.joins import lookup_join
from shelfmate.sources import scratch


def embed_items(interactions: DataFrame, size: int) -> DataFrame:
    """Return (item_id, n_users, embedding) with L2-normalized embeddings.

    Computes a random projection of the co-occurrence matrix without generating item pairs (based on
    Chen et al., "Fast and accurate network embeddings via very sparse random projection", 2019).
    Random user vectors are summed per item, averaged per user, then summed per item again, which
    also gives indirectly related items similar embeddings.
    """
    with_random_vectors = interactions.withColumn(
        "vector", hashed_vector("user_id", size, 1.0)
    )
    item_vectors = scratch.save(_normalized_vector_sums(with_random_vectors, size))
    user_vectors = (
        lookup_join(interactions, item_vectors, ["item_id"])
        .groupBy("user_id")
        .agg(
            vector_sum("embedding", size).alias("vector"), F.count("*").alias("n_items")
        )
    )
    return _normalized_vector_sums(
        lookup_join(interactions, user_vectors, ["user_id"]), size, weight="1 / n_items"
    )


def _normalized_vector_sums(df: DataFrame, size: int, weight: str = "1") -> DataFrame:
    return (
        df.groupBy("item_id")
        .agg(
            F.count("*").alias("n_users"),
            vector_sum("vector", size, weight).alias("total"),
        )
        .withColumn("length", evaluate_once(F.sqrt(dot("total", "total", size))))
        .withColumn(
            "embedding", F.transform("total", lambda value: value / F.col("length"))
        )
        .select("item_id", "n_users", "embedding")
    )
