"""Streaming jobs that maintain served recommendations and trending items."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmate.functions.dates import utc_date
from shelfmate.operators.catalog import with_department
from shelfmate.operators.ordering import top_k
from shelfmate.operators.ranking import recommend_top_unseen
from shelfmate.operators.ratings import USER_ITEM_KEY, filter_usable_ratings
from shelfmate.sources import scratch
from shelfmate.stores.batches import BatchTables, TableSpec, merge_by_latest
from shelfmate.streaming.inbox import first_deliveries
from shelfmate.streaming.job import StreamingJob

TREND_KEY = ["window_start", "department"]


class VisitorRecommendationsJob(StreamingJob):
    """Refreshes each visitor's top-k unseen items from a static, saved model as ratings arrive."""

    def __init__(
        self, spark: SparkSession, path: str, model: DataFrame, k: int = 5
    ) -> None:
        super().__init__(spark, path)
        self.model = model
        self.k = k
        entries_type = "array<struct<rank: int, item_id: bigint, score: double>>"
        stats_schema = "user_id bigint, item_id bigint, rating_sum double"
        table_specs = {
            "tallies": TableSpec(
                stats_schema, merge_by_latest(USER_ITEM_KEY), key="user_id"
            ),
            "lists": TableSpec(
                f"user_id bigint, entries {entries_type}", merge_by_latest(["user_id"])
            ),
        }
        self._tables = BatchTables(spark, path, table_specs)

    def start(self, ratings: DataFrame, **trigger: Any) -> StreamingQuery:
        """Consume visitor ratings, rescoring only the visitors in each batch."""
        updates = (
            filter_usable_ratings(ratings)
            .groupBy(*USER_ITEM_KEY)
            .agg(F.sum("rating").alias("rating_sum"))
        )
        return self._run(updates, "update", trigger)

    def store(self, label: str, batch_df: DataFrame) -> None:
        self._tables.apply(
            label, lambda: {"tallies": batch_df, "lists": self._new_lists(batch_df)}
        )

    def read(self) -> DataFrame:
        """Return the recommendations: (user_id, rank, item_id, score)."""
        return self._tables.read("lists").select("user_id", F.inline("entries"))

    def _new_lists(self, updates: DataFrame) -> DataFrame:
        """Build one row per visitor in the batch, so empty results also overwrite stale lists."""
        visitors = updates.select("user_id").distinct()
        stored_stats = self._tables.read("tallies", only=visitors)
        rating_stats = scratch.save(
            stored_stats.join(updates, USER_ITEM_KEY, "anti").unionByName(updates)
        )
        entries = F.sort_array(F.collect_list(F.struct("rank", "item_id", "score")))
        recommendations_by_user = recommend_top_unseen(
            self.model, rating_stats, self.k
        ).groupBy("user_id")
        return visitors.join(
            recommendations_by_user.agg(entries.alias("entries")), "user_id", "left"
        )


class TrendingItemsJob(StreamingJob):
    """Maintains each department's most rated items in windows sliding daily at UTC midnight."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        products: DataFrame,
        k: int = 5,
        days: int = 7,
    ) -> None:
        super().__init__(spark, path)
        self.products = products
        self.k = k
        self.days = days
        schema = "window_start date, department string, rank int, item_id bigint, n_ratings bigint"
        self._tables = BatchTables(
            spark, path, {"charts": TableSpec(schema, self._leaders)}
        )

    def start(self, ratings: DataFrame, **trigger: Any) -> StreamingQuery:
        """Consume the rating log. There is no watermark, so late rows still update their windows.

        Each state row holds the counts for a block of `days` consecutive windows. A rating updates
        at most two state rows, whereas Spark's sliding window would update one per day.
        """
        day = F.col("day")
        block_start = F.col("block") * self.days
        blocks = F.sequence(
            F.floor((day + 1) / self.days) - 1, F.floor(day / self.days)
        )
        window_counts = [
            F.count_if((day - block_start).between(offset, offset + self.days - 1))
            for offset in range(self.days)
        ]
        window_start = F.date_from_unix_date((block_start + F.col("place")).cast("int"))
        valid_ratings = (
            filter_usable_ratings(ratings)
            .select("rating_id", "item_id", "rated_at")
            .dropna()
        )
        updates = (
            first_deliveries(valid_ratings, "rating_id")
            .withColumn("day", F.unix_date(utc_date("rated_at")))
            .withColumn("block", F.explode(blocks))
            .groupBy("item_id", "block")
            .agg(F.array(*window_counts).alias("counts"))
            .select(
                "item_id", "block", F.posexplode("counts").alias("place", "n_ratings")
            )
            .filter(F.col("n_ratings") > 0)
            .select(window_start.alias("window_start"), "item_id", "n_ratings")
        )
        return self._run(updates, "update", trigger)

    def store(self, label: str, batch_df: DataFrame) -> None:
        batch_top_k = self._ranked(with_department(batch_df, self.products))
        self._tables.apply(label, lambda: {"charts": batch_top_k})

    def read(self) -> DataFrame:
        """Return the trending items: (window_start, department, rank, item_id, n_ratings)."""
        return self._tables.read("charts")

    def _leaders(self, counts: DataFrame) -> DataFrame:
        """Return the top k across all batches, ranked by each item's maximum count.

        Counts only increase, so any overall top-k item was also in the top k of the last batch
        that updated it. Each batch therefore needs to store only its own top k.
        """
        max_counts = counts.groupBy(*TREND_KEY, "item_id").agg(
            F.max("n_ratings").alias("n_ratings")
        )
        return self._ranked(max_counts)

    def _ranked(self, counts: DataFrame) -> DataFrame:
        return top_k(counts, TREND_KEY, [F.desc("n_ratings"), "item_id"], self.k)
