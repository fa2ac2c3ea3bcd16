"""K-means segmentation of users by the departments in which they rate items."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.joins import lookup_join
from shelfmate.sources import scratch

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITS = 3
MAX_ITERATIONS = 2_000

# Centroid movement below this is floating-point noise from a different summation order.
CONVERGENCE_TOLERANCE = 1e-12

# The largest vocabSize that CountVectorizer accepts.
UNLIMITED = 2**31 - 1


def build_department_profiles(
    interactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Materialize (user_id, n_items, shares), with each department's share of the user's items.

    Items without a department are excluded.
    """
    departments = products.select("item_id", "department").dropna()
    counts = (
        lookup_join(interactions, departments, ["item_id"])
        .groupBy("user_id", "department")
        .count()
    )
    per_user = counts.groupBy("user_id").agg(
        F.sum("count").alias("n_items"),
        F.map_from_entries(F.collect_list(F.struct("department", "count"))).alias(
            "counts"
        ),
    )
    shares = F.transform_values("counts", lambda _, count: count / F.col("n_items"))
    return scratch.save(per_user.select("user_id", "n_items", shares.alias("shares")))


def segment(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Assign each profile a zero-based `segment` by running k-means to convergence."""
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    tokens = F.expr(
        "transform_values(shares, (d, s) -> array_repeat(d, int(rint(s * n_items))))"
    )
    tokenized = profiles.withColumn("names", F.flatten(F.map_values(tokens)))
    vectorizer = CountVectorizer(
        inputCol="names", outputCol="counts", vocabSize=UNLIMITED
    )
    normalizer = Normalizer(p=1, inputCol="counts", outputCol="features")
    vectorized = normalizer.transform(vectorizer.fit(tokenized).transform(tokenized))
    features = scratch.save(vectorized.drop("names", "counts"))
    kmeans = KMeans(
        k=n_segments,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="segment",
    )
    models = [kmeans.setSeed(seed).fit(features) for seed in range(NUM_INITS)]
    converged = [model for model in models if model.summary.numIter < MAX_ITERATIONS]
    if not converged:
        raise RuntimeError(
            f"The segments still move after {MAX_ITERATIONS} iterations."
        )
    best_model = min(converged, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's mean profile as (segment, department, share), omitting zero shares."""
    sizes = segmented.groupBy("segment").agg(F.count("*").alias("n_users"))
    return (
        segmented.select("segment", F.explode("shares").alias("department", "share"))
        .groupBy("segment", "department")
        .agg(F.sum("share").alias("share_sum"))
        .join(sizes, "segment")
        .select(
            "segment",
            "department",
            (F.col("share_sum") / F.col("n_users")).alias("share"),
        )
    )
