"""Streaming jobs that incrementally maintain ratings, baskets and co-occurrence counts."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmate.operators.model import baskets_from_rating_stats
from shelfmate.operators.ratings import (
    USER_ITEM_KEY,
    select_interactions,
    filter_usable_ratings,
)
from shelfmate.sources import rating_files
from shelfmate.stores.batches import BatchTables, TableSpec, merge_by_latest
from shelfmate.stores.model_store import ModelStore
from shelfmate.streaming.inbox import first_deliveries
from shelfmate.streaming.job import StreamingJob


class RatingIngestionJob(StreamingJob):
    """Ingests rating text files into a typed table and quarantines rejected lines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        table_specs = {
            "ratings": TableSpec(
                "file_name string, user_id string, item_id string, rating double"
            ),
            "quarantine": TableSpec("file_name string, line string, reason string"),
        }
        self._tables = BatchTables(spark, path, table_specs)

    def start(self, lines: DataFrame, **trigger: Any) -> StreamingQuery:
        """Consume a stream of (file_name, line) rows."""
        return self._run(rating_files.judge_lines(lines), "append", trigger)

    def store(self, label: str, batch_df: DataFrame) -> None:
        rows_by_table = {
            "ratings": rating_files.accepted_rows(batch_df),
            "quarantine": rating_files.rejected_lines(batch_df),
        }
        self._tables.apply(label, lambda: rows_by_table)

    def read(self) -> DataFrame:
        """Return the accepted ratings: (file_name, user_id, item_id, rating)."""
        return self._tables.read("ratings")

    def quarantined(self) -> DataFrame:
        """Return the rejected lines: (file_name, line, reason)."""
        return self._tables.read("quarantine")


class LatestRatingsJob(StreamingJob):
    """Maintains the latest rating per user and item, handling duplicate and late rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        table_spec = TableSpec(
            "user_id bigint, item_id bigint, rating_id bigint, rating double, n_versions bigint",
            merge_by_latest(USER_ITEM_KEY),
        )
        self._tables = BatchTables(spark, path, {"latest": table_spec})

    def start(self, ratings: DataFrame, **trigger: Any) -> StreamingQuery:
        """Consume the rating log, upserting only the user-item pairs updated by each batch."""
        latest = F.max(F.struct("rated_at", "rating_id", "rating"))
        updates = (
            first_deliveries(
                filter_usable_ratings(ratings).drop("received_at"), "rating_id"
            )
            .groupBy(*USER_ITEM_KEY)
            .agg(latest.alias("latest"), F.count("*").alias("n_versions"))
            .select(*USER_ITEM_KEY, "latest.rating_id", "latest.rating", "n_versions")
        )
        return self._run(updates, "update", trigger)

    def store(self, label: str, batch_df: DataFrame) -> None:
        self._tables.apply(label, lambda: {"latest": batch_df})

    def read(self) -> DataFrame:
        """Return the latest ratings: (user_id, item_id, rating_id, rating, n_versions)."""
        return self._tables.read("latest")


class UserBasketsJob(StreamingJob):
    """Incrementally maintains each user's basket.

    The state store and the table hold one count per user and item, so the cost of a new rating
    is independent of basket size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        table_spec = TableSpec(
            "user_id bigint, item_id bigint, n_rows bigint",
            merge_by_latest(USER_ITEM_KEY),
        )
        self._tables = BatchTables(spark, path, {"entries": table_spec})

    def start(self, ratings: DataFrame, **trigger: Any) -> StreamingQuery:
        """Consume a stream of ratings. Duplicates are counted."""
        updates = (
            select_interactions(ratings)
            .groupBy(*USER_ITEM_KEY)
            .agg(F.count("*").alias("n_rows"))
        )
        return self._run(updates, "update", trigger)

    def store(self, label: str, batch_df: DataFrame) -> None:
        self._tables.apply(label, lambda: {"entries": batch_df})

    def read(self) -> DataFrame:
        """Return the baskets: (user_id, items, n_items, n_distinct)."""
        return baskets_from_rating_stats(self._tables.read("entries"))


class CooccurrenceCountsJob(StreamingJob):
    """Updates a stored model by joining each new rating with its user's full history."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.model_store = ModelStore(spark, path)

    def start(self, ratings: DataFrame, **trigger: Any) -> StreamingQuery:
        """Consume a stream of ratings. Duplicates are counted."""
        return self._run(
            filter_usable_ratings(ratings).select(*USER_ITEM_KEY, "rating"),
            "append",
            trigger,
        )

    def store(self, label: str, batch_df: DataFrame) -> None:
        self.model_store.add(label, batch_df)

    def read(self) -> DataFrame:
        """Return the co-occurrence counts: (item_a, item_b, co_count)."""
        return self.model_store.counts()
