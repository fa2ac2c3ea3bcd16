"""Model variants: pruning, recency filtering, time decay, sessionization and item transitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmate.functions.dates import to_microseconds, period_index
from shelfmate.operators.joins import lookup_join
from shelfmate.operators.model import normalize
from shelfmate.operators.ordering import top_k, explode_lag_values
from shelfmate.operators.ratings import filter_usable_ratings
from shelfmate.sources import scratch


def select_top_cells(counts: DataFrame, max_cells: int) -> DataFrame:
    """Return each candidate's top cells by count, with `rank`. The diagonal is ranked like any cell."""
    return top_k(counts, ["item_a"], [F.desc("co_count"), "item_b"], max_cells)


def prune_model(counts: DataFrame, max_cells: int) -> DataFrame:
    """Keep the top `max_cells` cells per candidate and normalize over the retained counts."""
    return normalize(select_top_cells(counts, max_cells).drop("rank"))


def build_recent_user_items(ratings: DataFrame, max_items: int) -> DataFrame:
    """Materialize each user's most recently rated items, treating null timestamps as oldest."""
    last_rated = (
        filter_usable_ratings(ratings)
        .groupBy("user_id", "item_id")
        .agg(F.max("rated_at").alias("latest"))
    )
    recent_items = top_k(
        last_rated, ["user_id"], [F.desc_nulls_last("latest"), "item_id"], max_items
    )
    return scratch.save(recent_items.select("user_id", "item_id"))


def apply_time_decay(ratings: DataFrame, half_life: timedelta) -> DataFrame:
    """Decay ratings exponentially with the given half-life, measuring age from the latest rating."""
    usable_ratings = filter_usable_ratings(ratings)
    event_micros = F.unix_micros(F.coalesce("rated_at", "received_at"))
    age_micros = usable_ratings.agg(F.max(event_micros)).scalar() - event_micros
    decay_factor = F.pow(F.lit(0.5), age_micros / to_microseconds(half_life))
    return usable_ratings.withColumn("rating", F.col("rating") * decay_factor)


def build_session_items(ratings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Materialize distinct session-item pairs, with the session key in the `user_id` column.

    A gap longer than `max_gap` starts a new session. Such a gap cannot occur within a time bucket
    of width `max_gap`, so only gaps between buckets are checked. Each user's window partition then
    holds one row per bucket, regardless of how many ratings the bucket contains.
    """
    timestamped_ratings = filter_usable_ratings(ratings).dropna(subset="rated_at")
    event_micros = F.unix_micros("rated_at")
    period_items = scratch.save(
        timestamped_ratings.groupBy(
            "user_id", period_index("rated_at", max_gap).alias("period"), "item_id"
        ).agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    gap_micros = F.col("first") - F.lag("last").over(user_window)
    sessions = (
        period_items.groupBy("user_id", "period")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("starts", gap_micros > to_microseconds(max_gap))
        .select(
            "user_id", "period", F.count_if("starts").over(user_window).alias("session")
        )
    )
    session_items = lookup_join(period_items, sessions, ["user_id", "period"])
    session_key = F.struct("user_id", "session").alias("user_id")
    return scratch.save(session_items.select(session_key, "item_id").distinct())


def count_transitions(ratings: DataFrame) -> DataFrame:
    """Count transitions and distinct users for each pair of different, consecutively rated items."""
    order_cols = ["rated_at", "rating_id"]
    timestamped_ratings = filter_usable_ratings(ratings).dropna(subset="rated_at")
    events = scratch.save(
        timestamped_ratings.select("user_id", *order_cols, "item_id").distinct()
    )
    counts = (
        explode_lag_values(events, ["user_id"], order_cols, "item_id")
        .filter(F.col("previous") != F.col("item_id"))
        .groupBy(F.col("previous").alias("item_a"), F.col("item_id").alias("item_b"))
        .agg(
            F.count("*").alias("co_count"), F.count_distinct("user_id").alias("n_users")
        )
    )
    return (
        normalize(counts)
        .select("item_a", "item_b", "co_count", "n_users", "weight")
        .toDF("from_item", "to_item", "n_transitions", "n_users", "probability")
    )
