"""Profiling reports on ratings, models and scores, to catch data quality issues and skew early."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.dates import utc_month
from shelfmate.functions.numeric import floor_power_of_two, is_finite, to_wide_decimal
from shelfmate.operators.catalog import UNKNOWN
from shelfmate.operators.joins import LookupJoiner, lookup_join
from shelfmate.operators.model import fit
from shelfmate.operators.ordering import running_total
from shelfmate.operators.ratings import (
    MAX_RATING,
    MIN_RATING,
    select_interactions,
    filter_usable_ratings,
)
from shelfmate.sources import scratch

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

ROLLUP_ALL = "*"


def count_lines_by_verdict(classified_lines: DataFrame) -> DataFrame:
    """Count total and distinct lines per file and verdict."""
    return classified_lines.groupBy("file_name", "verdict").agg(
        F.count("*").alias("n_lines"), F.count_distinct("line").alias("n_distinct")
    )


def audit_model(model_lines: DataFrame) -> DataFrame:
    """Validate each candidate's lines in a saved model.

    They are `sound` if there are no duplicate cells, every total equals the sum of the counts, and
    every count has a symmetric entry with the two items swapped.
    """
    cell_keys = ["item_a", "item_b", "co_count"]
    min_max_totals = F.min("min_total").alias("min_total"), F.max("max_total").alias(
        "max_total"
    )
    cells = scratch.save(
        model_lines.dropna(subset=["co_count", "row_total"])
        .withColumns({"min_total": F.col("row_total"), "max_total": F.col("row_total")})
        .groupBy(*cell_keys)
        .agg(F.count("*").alias("copies"), *min_max_totals)
    )
    transposed_cells = cells.select("item_b", "item_a", "co_count", F.lit(True)).toDF(
        *cell_keys, "mirrored"
    )
    copies = F.col("copies")
    count_sum = F.col("count_sum")
    is_valid = (
        (F.col("n_lines") == F.col("n_cells"))
        & (F.col("min_total") == count_sum)
        & (F.col("max_total") == count_sum)
        & (F.col("n_unmirrored") == 0)
    )
    return (
        cells.join(transposed_cells, cell_keys, "left")
        .groupBy(F.col("item_a").alias("item_id"))
        .agg(
            F.sum(copies).alias("n_lines"),
            F.count_distinct("item_b").alias("n_cells"),
            F.sum(copies * F.col("co_count")).alias("count_sum"),
            *min_max_totals,
            F.sum(F.when(F.isnull("mirrored"), copies).otherwise(0)).alias(
                "n_unmirrored"
            ),
        )
        .withColumn("sound", is_valid)
    )


def summarize_items(ratings: DataFrame) -> DataFrame:
    """Return each item's rating count, distinct user count and mean of its finite ratings."""
    return ratings.groupBy("item_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(F.when(is_finite("rating"), F.col("rating"))).alias("mean_rating"),
    )


def profile_items(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Return the volume, invalid count, mean and median of each item's ratings.

    Only `n_rows` includes duplicate deliveries. A rating is invalid if it has no user or is outside
    the rating scale. Invalid ratings are excluded from the mean and median.
    """
    is_valid = F.isnotnull("user_id") & F.col("rating").between(MIN_RATING, MAX_RATING)
    deduplicated_df = scratch.save(
        ratings.dropna(subset="item_id")
        .groupBy(
            "rating_id",
            "item_id",
            "user_id",
            F.when(is_valid, F.col("rating")).alias("value"),
        )
        .agg(F.count("*").alias("copies"))
    )
    item_stats = deduplicated_df.groupBy("item_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if(F.isnull("value")).alias("n_faulty"),
        F.avg("value").alias("mean_rating"),
    )
    catalog_items = products.select("item_id", F.lit(True).alias("in_catalog"))
    return (
        item_stats.join(
            _compute_medians(deduplicated_df.dropna(subset="value")), "item_id", "left"
        )
        .join(catalog_items, "item_id", "left")
        .fillna(False, ["in_catalog"])
    )


def _compute_medians(rating_values: DataFrame) -> DataFrame:
    """Compute exact medians per item from histograms rather than by sorting the ratings."""
    histogram = scratch.save(
        rating_values.groupBy("item_id", "value").agg(F.count("*").alias("n"))
    )
    totals = histogram.groupBy("item_id").agg(F.sum("n").alias("total"))
    cumulative_counts = running_total(
        histogram, ["item_id"], ["value"], F.col("n"), "through"
    )
    lower_median = F.min(F.when(2 * F.col("through") >= F.col("total"), F.col("value")))
    upper_median = F.min(F.when(2 * F.col("through") > F.col("total"), F.col("value")))
    return (
        LookupJoiner.of(histogram, ["item_id"])
        .join(cumulative_counts, totals)
        .groupBy("item_id")
        .agg(((lower_median + upper_median) / 2).alias("median_rating"))
    )


def profile_basket_sizes(ratings: DataFrame) -> DataFrame:
    """Count users, rows and pairs by basket size, in buckets that start at powers of two."""
    size, n_items = F.col("size"), F.col("n_items")
    size_buckets = scratch.save(
        select_interactions(ratings)
        .groupBy("user_id")
        .agg(F.count("*").alias("size"), F.count_distinct("item_id").alias("n_items"))
        .groupBy(floor_power_of_two(size).alias("size_from"))
        .agg(
            F.count("*").alias("n_users"),
            F.sum(size).alias("n_rows"),
            F.sum(size * size).alias("n_pairs"),
            F.sum(n_items * n_items).alias("n_distinct_pairs"),
        )
    )
    total_pairs = size_buckets.agg(
        F.sum(to_wide_decimal("n_pairs")).cast("double")
    ).scalar()
    return size_buckets.withColumn("pair_share", F.col("n_pairs") / total_pairs)


def compute_model_drift(
    earlier_ratings: DataFrame, later_ratings: DataFrame
) -> DataFrame:
    """Compare two periods' models per item, returning cell counts and total variation distance."""
    combined_ratings = earlier_ratings.withColumn("is_later", F.lit(False)).unionByName(
        later_ratings.withColumn("is_later", F.lit(True))
    )

    def get_period_weight(in_period: Column) -> Column:
        return F.max(F.when(in_period, F.col("weight")))

    total_variation = F.sum(F.abs(F.zeroifnull("before") - F.zeroifnull("after"))) / 2
    in_both_models = (F.count("before") > 0) & (F.count("after") > 0)
    return (
        fit(combined_ratings, per=["is_later"])
        .groupBy("item_a", "item_b")
        .agg(
            get_period_weight(~F.col("is_later")).alias("before"),
            get_period_weight(F.col("is_later")).alias("after"),
        )
        .groupBy(F.col("item_a").alias("item_id"))
        .agg(
            F.count("before").alias("n_before"),
            F.count("after").alias("n_after"),
            F.count_if(F.isnotnull("before") & F.isnotnull("after")).alias("n_shared"),
            F.when(in_both_models, total_variation).alias("distance"),
        )
    )


def estimate_department_reach(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users per department and month received; '*' marks totals.

    HyperLogLog sketches are built once per department and month, then merged for the totals.
    """
    usable_ratings = filter_usable_ratings(ratings).select(
        "user_id", "item_id", "received_at"
    )
    period = F.date_format(utc_month("received_at"), "yyyy-MM").alias("period")
    return (
        lookup_join(
            usable_ratings,
            products.select("item_id", "department"),
            ["item_id"],
            "left",
        )
        .fillna(UNKNOWN, ["department"])
        .groupBy("department", period)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", DISTINCT_SKETCH_BITS).alias("users"),
        )
        .cube("department", "period")
        .agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("users").alias("users"))
        .fillna(ROLLUP_ALL, ["department", "period"])
        .select(
            "department",
            "period",
            "n_rows",
            F.hll_sketch_estimate("users").alias("n_users"),
        )
    )


def estimate_score_quantiles(
    scores: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Count each item's finite scores and estimate the named quantiles with a mergeable sketch."""
    approx_quantiles = F.percentile_approx(
        "score", list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [F.col("found")[i].alias(name) for i, name in enumerate(quantiles)]
    return (
        scores.filter(is_finite("score"))
        .groupBy("item_id")
        .agg(F.count("*").alias("n_scores"), approx_quantiles.alias("found"))
        .select("item_id", "n_scores", *quantile_cols)
    )
