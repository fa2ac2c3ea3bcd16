"""Monthly model snapshots, stored as one table partition per month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.functions.dates import utc_month
from shelfmate.operators.model import MODEL_COLUMNS, fit
from shelfmate.operators.ratings import filter_usable_ratings
from shelfmate.sources import folders, scratch

SCHEMA = (
    "model_month date, item_a bigint, item_b bigint, co_count bigint, row_total bigint,"
    " weight double"
)


class MonthlyModels:
    """Stores one model per month, fitted on the `months_covered` months ending with that month."""

    def __init__(self, spark: SparkSession, path: str, months_covered: int = 3) -> None:
        self.spark = spark
        self.path = path
        self.months_covered = months_covered

    def backfill(self, ratings: DataFrame, months_per_batch: int = 3) -> list[date]:
        """Build models for months that have ratings but no completed model. Return those months.

        Months in a batch share one scan of the ratings; an interruption loses at most one batch.
        """
        months = (
            filter_usable_ratings(ratings)
            .select(utc_month("rated_at").alias("month"))
            .dropna()
            .distinct()
        )
        missing_months = sorted(
            {month for (month,) in months.collect()} - set(self.finished())
        )
        for offset in range(0, len(missing_months), months_per_batch):
            self.build(ratings, missing_months[offset : offset + months_per_batch])
        return missing_months

    def build(self, ratings: DataFrame, months: Sequence[date]) -> None:
        """Fit models for `months` (first-of-month dates) and overwrite only their partitions."""
        month_offset = F.explode(F.sequence(F.lit(0), F.lit(self.months_covered - 1)))
        start = _month_start(min(months), 1 - self.months_covered)
        end = _month_start(max(months), 1)
        windowed_ratings = (
            ratings.filter(
                (F.col("rated_at") >= F.lit(start)) & (F.col("rated_at") < F.lit(end))
            )
            .withColumn("months_later", month_offset)
            .withColumn(
                "model_month", F.add_months(utc_month("rated_at"), "months_later")
            )
            .filter(F.col("model_month").isin(*months))
        )
        with scratch.scope(self.spark):
            writer = fit(windowed_ratings, per=["model_month"]).write.partitionBy(
                "model_month"
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, "overwrite"
            )
        for month in months:
            folders.write_marker(
                self.spark, f"{self.path}/_finished/{month.isoformat()}"
            )

    def finished(self) -> list[date]:
        """Return the months that have a completion marker."""
        markers = folders.list_names(self.spark, f"{self.path}/_finished")
        return [date.fromisoformat(marker) for marker in markers]

    def read(self) -> DataFrame:
        """Return the completed models, including the `model_month` partition column."""
        months = self.finished()
        if not months:
            return self.spark.createDataFrame([], SCHEMA)
        models = self.spark.read.schema(SCHEMA).parquet(self.path)
        return models.filter(F.col("model_month").isin(*months)).select(
            "model_month", *MODEL_COLUMNS
        )


def _month_start(month: date, month_offset: int) -> datetime:
    year_offset, month_index = divmod(month.month - 1 + month_offset, 12)
    return datetime(month.year + year_offset, month_index + 1, 1, tzinfo=timezone.utc)
