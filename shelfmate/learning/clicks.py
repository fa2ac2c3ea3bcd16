"""Click-through rate (CTR) prediction for product impressions.

Rating features are point-in-time correct: they use only ratings received before the impression,
so the model is trained on what would have been known at serving time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmate.functions.dates import utc_date
from shelfmate.functions.numeric import clamp
from shelfmate.learning.biases import PRIOR_RATING_COUNT
from shelfmate.operators.joins import lookup_join, nullable_lookup_join
from shelfmate.operators.ratings import MAX_RATING, MIN_RATING, filter_finite_ratings
from shelfmate.sources import scratch

FEATURES = [
    "slot",
    "in_stock",
    "anonymous",
    "item_volume",
    "item_appeal",
    "knows_department",
    "knows_category",
]

# Predicted probabilities are clamped so that they are never exactly 0 or 1.
MIN_PROBABILITY = 1e-6


def build_click_features(
    impressions: DataFrame, ratings: DataFrame, products: DataFrame
) -> DataFrame:
    """Materialize (impression_id, shown_at, clicked) and the FEATURES, one row per impression."""
    catalog = products.select("item_id", "department", "category_id", "available")
    enriched = nullable_lookup_join(
        scratch.save(impressions.distinct()), catalog, ["item_id"]
    )
    enriched = scratch.save(enriched.withColumn("day", utc_date("shown_at")))
    valid_ratings = scratch.save(
        filter_finite_ratings(ratings).drop("rated_at").distinct()
    )
    first_ratings = scratch.save(
        lookup_join(valid_ratings, catalog, ["item_id"])
        .groupBy("user_id", "department", "category_id")
        .agg(F.min("received_at").alias("since"))
    )
    joined = nullable_lookup_join(
        enriched, _item_rating_history(enriched, valid_ratings), ["item_id", "day"]
    )
    for group_col, name in (
        ("department", "department_since"),
        ("category_id", "category_since"),
    ):
        first_seen = first_ratings.groupBy("user_id", group_col).agg(
            F.min("since").alias(name)
        )
        joined = nullable_lookup_join(
            scratch.save(joined), first_seen, ["user_id", group_col]
        )
    exprs = {
        "slot": F.col("slot"),
        "in_stock": F.col("available"),
        "anonymous": F.isnull("user_id"),
        "item_volume": F.log1p("n_ratings"),
        "item_appeal": F.col("stars_above_middle")
        / (F.col("n_ratings") + PRIOR_RATING_COUNT),
        "knows_department": F.col("department_since") < F.col("shown_at"),
        "knows_category": F.col("category_since") < F.col("shown_at"),
    }
    feature_cols = [
        F.zeroifnull(exprs[name].cast("double")).alias(name) for name in FEATURES
    ]
    return scratch.save(
        joined.select("impression_id", "shown_at", "clicked", *feature_cols)
    )


def _item_rating_history(impressions: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each item and impression day, aggregate the ratings received on earlier days."""
    midpoint = (MIN_RATING + MAX_RATING) / 2
    centered = clamp(F.col("rating"), MIN_RATING, MAX_RATING) - midpoint
    events = ratings.select(
        "item_id", utc_date("received_at").alias("day"), centered.alias("stars")
    )
    impression_days = impressions.select(
        "item_id", "day", F.lit(True).alias("shown")
    ).dropna()
    item_window = Window.partitionBy("item_id").orderBy("day")
    prior_days_window = item_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        events.unionByName(impression_days, allowMissingColumns=True)
        .groupBy("item_id", "day")
        .agg(F.count("stars"), F.sum("stars"), F.max("shown"))
        .toDF("item_id", "day", "n", "stars", "shown")
        .withColumn("n_ratings", F.sum("n").over(prior_days_window))
        .withColumn("stars_above_middle", F.sum("stars").over(prior_days_window))
        .filter("shown")
        .select("item_id", "day", "n_ratings", "stars_above_middle")
    )


def fit_click_model(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the labelled impressions.

    One positive and one negative example with all-zero features are added, as in Laplace
    smoothing, so that the model is defined even if the data contains only one class.
    """
    labelled = features.select(
        F.col("clicked").cast("double").alias("label"), *FEATURES
    ).dropna()
    synthetic = features.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label")
    )
    examples = labelled.unionByName(synthetic, allowMissingColumns=True).fillna(0.0)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=1e-3, tol=1e-4)]
    ).fit(examples)


def predict_clicks(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict click probabilities, returning (impression_id, clicked, probability)."""
    prob = clamp(
        vector_to_array("probability")[1], MIN_PROBABILITY, 1 - MIN_PROBABILITY
    )
    return model.transform(features).select(
        "impression_id", "clicked", prob.alias("probability")
    )
