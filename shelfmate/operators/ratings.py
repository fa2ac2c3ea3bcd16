"""Ratings and the two aggregated forms that downstream operators use.

    ratings      user_id, item_id, rating                a multiset: duplicates count
    tallies      user_id, item_id, n_rows, rating_sum    one row per user and item
    user_items   user_id, item_id                        one row per user and item

Id columns keep their input data types.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.numeric import is_finite
from shelfmate.operators.joins import lookup_join, with_unique_row_id
from shelfmate.session import is_estimated_broadcastable
from shelfmate.sources import scratch
from shelfmate.sources.rating_files import BadRatingPolicy

USER_ITEM_KEY = ["user_id", "item_id"]

# Bounds of the star rating scale.
MIN_RATING = 0.5
MAX_RATING = 5.0

UNITS_PER_HALF_STAR = 5


def as_ratings(
    df: DataFrame,
    user_col: str,
    item_col: str,
    rating_col: str,
    on_bad_rating: BadRatingPolicy = "error",
) -> DataFrame:
    """Map three columns of a DataFrame to the ratings schema, dropping rows with a null.

    A non-numeric rating fails the job, or is dropped with `on_bad_rating="drop"`.
    """
    if on_bad_rating not in ("error", "drop"):
        raise ValueError(
            f"on_bad_rating must be 'error' or 'drop', not {on_bad_rating!r}"
        )
    rating = F.col(rating_col).try_cast("double")
    if on_bad_rating == "error":
        cast_error = F.raise_error(
            F.format_string("The rating is not a number: %s", rating_col)
        )
        rating = F.when(F.isnotnull(rating_col), F.coalesce(rating, cast_error))
    return filter_usable_ratings(
        df.select(user_col, item_col, rating).toDF("user_id", "item_id", "rating")
    )


def filter_usable_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null user, item and rating. NaN ratings are kept."""
    return ratings.filter(
        F.isnotnull("user_id") & F.isnotnull("item_id") & F.isnotnull("rating")
    )


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Keep usable rows whose rating is finite and therefore safe to average."""
    return filter_usable_ratings(ratings).filter(is_finite("rating"))


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return distinct (rating_id, user_id, item_id, rating) rows, removing redelivered duplicates."""
    return ratings.select("rating_id", "user_id", "item_id", "rating").distinct()


def split_at_cutoff(
    ratings: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into those received before the cutoff and those received at or after it."""
    is_before_cutoff = F.col("received_at") < F.lit(cutoff)
    return ratings.filter(is_before_cutoff), ratings.filter(~is_before_cutoff)


def select_interactions(ratings: DataFrame) -> DataFrame:
    """Return (user_id, item_id) with duplicates preserved. The model is fitted on these alone."""
    return filter_usable_ratings(ratings).select("user_id", "item_id")


def aggregate_ratings(ratings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate ratings into materialized tallies by `group_cols`, user and item.

    Pre-aggregating reduces a shared account with a billion rows on forty items to forty rows
    before any join can fan them out. Large tallies are clustered by user on write, so later
    per-user sums shuffle one row each, regardless of the number of files.
    """
    grouped = filter_usable_ratings(ratings).groupBy(*group_cols, *USER_ITEM_KEY)
    tallies = grouped.agg(
        F.count("*").alias("n_rows"), F.sum("rating").alias("rating_sum")
    )
    if not is_estimated_broadcastable(ratings):
        tallies = tallies.hint("rebalance", F.col("user_id")).sortWithinPartitions(
            *group_cols, *USER_ITEM_KEY
        )
    return scratch.save(tallies)


def merged_tallies(tallies: DataFrame) -> DataFrame:
    """Sum tallies that may have duplicate keys into one row per user and item."""
    return tallies.groupBy(*USER_ITEM_KEY).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("rating_sum").alias("rating_sum")
    )


def build_user_items(ratings: DataFrame) -> DataFrame:
    """Materialize the distinct user-item pairs in the ratings."""
    return scratch.save(select_interactions(ratings).distinct())


def to_unit_tallies(user_items: DataFrame) -> DataFrame:
    """Convert user-item pairs to tallies with `n_rows` set to 1, for model fitting."""
    return user_items.withColumn("n_rows", F.lit(1).cast("long"))


def count_users_per_item(user_items: DataFrame) -> DataFrame:
    """Return (item_id, n_users) from distinct user-item pairs or tallies."""
    return user_items.groupBy("item_id").agg(F.count("*").alias("n_users"))


def count_items_per_user(user_items: DataFrame) -> DataFrame:
    """Return (user_id, n_items) from distinct user-item pairs or tallies."""
    return user_items.groupBy("user_id").agg(F.count("*").alias("n_items"))


def count_users(user_items: DataFrame) -> int:
    """Return the number of distinct users."""
    return user_items.select("user_id").distinct().count()


def derive_ratings_from_purchases(
    orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Derive one rating per order line: half a star for every five units bought, rounded up."""
    valid_lines = order_lines.filter(is_finite("l_quantity")).select(
        F.col("l_orderkey").alias("o_orderkey"), "l_partkey", "l_quantity"
    )
    purchases = lookup_join(
        with_unique_row_id(valid_lines),
        orders.select("o_orderkey", "o_custkey"),
        ["o_orderkey"],
    )
    stars = F.ceil(F.col("l_quantity") / UNITS_PER_HALF_STAR) / 2
    return as_ratings(
        purchases.withColumn("stars", stars), "o_custkey", "l_partkey", "stars"
    )
