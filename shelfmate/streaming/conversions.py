"""Conversion attribution using a stream-stream join of impressions and ratings."""

from __future__ import annotations

import math
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmate.functions.dates import to_microseconds, period_index
from shelfmate.functions.numeric import integer_divide
from shelfmate.operators.ratings import filter_usable_ratings
from shelfmate.sources import folders
from shelfmate.stores.batches import BatchTables, TableSpec
from shelfmate.streaming.inbox import first_deliveries
from shelfmate.streaming.job import StreamingJob

SCHEMA = "impression_id bigint, rating_id bigint, user_id bigint, item_id bigint, delay_seconds bigint"


class ConversionAttributionJob(StreamingJob):
    """Matches ratings to prior impressions of the same user and item in the attribution window.

    Each (user, item, period) join key is salted over a grid of `num_salts` state keys. Impressions
    are replicated across one grid row and ratings across one grid column, so each pair joins
    exactly once. The grid dimensions are persisted on the first start and reused for that path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        attribution_window: timedelta = timedelta(days=7),
        num_salts: int = 4,
    ) -> None:
        super().__init__(spark, path)
        self.within = attribution_window
        self.salts = num_salts
        self._tables = BatchTables(spark, path, {"matches": TableSpec(SCHEMA)})

    def start(
        self, impressions: DataFrame, ratings: DataFrame, **trigger: Any
    ) -> StreamingQuery:
        """Start the stream-stream join. There is no watermark, so late rows still match.

        A matching rating falls in the impression's period or the next. Adding the period to the
        join key reduces skew from shared accounts and avoids scanning an account's full history
        for each new row.
        """
        grid_rows, grid_cols = self._grid()
        row_start = F.pmod(F.hash("impression_id"), grid_rows) * grid_cols
        col_start = F.pmod(F.hash("rating_id"), grid_cols)
        col_end = col_start + (grid_rows - 1) * grid_cols
        impression_period = period_index("shown_at", self.within)
        salted_impressions = (
            impressions.select("impression_id", "user_id", "item_id", "shown_at")
            .dropna()
            .transform(first_deliveries, "impression_id")
            .withColumn(
                "period", F.explode(F.array(impression_period, impression_period + 1))
            )
            .withColumn(
                "salt", F.explode(F.sequence(row_start, row_start + grid_cols - 1))
            )
        )
        salted_ratings = (
            filter_usable_ratings(ratings)
            .select("rating_id", "user_id", "item_id", "rated_at")
            .dropna()
            .transform(first_deliveries, "rating_id")
            .withColumn("period", period_index("rated_at", self.within))
            .withColumn(
                "salt", F.explode(F.sequence(col_start, col_end, F.lit(grid_cols)))
            )
        )
        delay_micros = F.unix_micros("rated_at") - F.unix_micros("shown_at")
        matches = (
            salted_impressions.join(
                salted_ratings, ["user_id", "item_id", "period", "salt"]
            )
            .filter(delay_micros.between(0, to_microseconds(self.within)))
            .withColumn(
                "delay_seconds",
                integer_divide(delay_micros, to_microseconds(timedelta(seconds=1))),
            )
        )
        return self._run(matches, "append", trigger)

    def store(self, label: str, batch_df: DataFrame) -> None:
        self._tables.apply(label, lambda: {"matches": batch_df})

    def read(self) -> DataFrame:
        """Return the matches: (impression_id, rating_id, user_id, item_id, delay_seconds)."""
        return self._tables.read("matches")

    def _grid(self) -> tuple[int, int]:
        """Return the salt grid's (rows, columns), persisting the layout on first use.

        A new grid is as close to square as possible. A path that has recorded only its salt count
        uses a single column.
        """
        balanced_cols = max(
            n for n in range(1, math.isqrt(self.salts) + 1) if self.salts % n == 0
        )
        default_cols = (
            1 if folders.exists(self.spark, f"{self.path}/_salts") else balanced_cols
        )
        grid_cols = folders.get_or_record_number(
            self.spark, f"{self.path}/_salt_columns", default_cols
        )
        num_salts = folders.get_or_record_number(
            self.spark, f"{self.path}/_salts", self.salts
        )
        return math.ceil(num_salts / grid_cols), grid_cols
