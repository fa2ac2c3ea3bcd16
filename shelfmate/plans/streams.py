"""Streaming jobs that read new files from `inbox` and incrementally update tables under `output`.

Each job resumes from its checkpoint and runs until stopped. With `once`, it processes all
available input and exits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.learning.factors import RatingFactors
from shelfmate.sources.tables import read_table
from shelfmate.streaming.conversions import ConversionAttributionJob
from shelfmate.streaming.factors import IncrementalFactorsJob
from shelfmate.streaming.inbox import read_line_stream, read_table_stream
from shelfmate.streaming.job import StreamingJob
from shelfmate.streaming.ratings import (
    LatestRatingsJob,
    UserBasketsJob,
    CooccurrenceCountsJob,
    RatingIngestionJob,
)
from shelfmate.streaming.serving import TrendingItemsJob, VisitorRecommendationsJob


def follow_rating_files(
    spark: SparkSession, inbox: str, output: str, once: bool = False
) -> DataFrame:
    """Ingest rating text files into a typed table, processing each file exactly once."""
    return _run_streaming_job(
        RatingIngestionJob(spark, output), once, read_line_stream(spark, inbox)
    )


def follow_current_ratings(
    spark: SparkSession, inbox: str, output: str, once: bool = False
) -> DataFrame:
    """Maintain the latest rating per user and item from the ratings stream."""
    return _run_streaming_job(
        LatestRatingsJob(spark, output),
        once,
        read_table_stream(spark, inbox, "ratings"),
    )


def follow_baskets(
    spark: SparkSession, inbox: str, output: str, once: bool = False
) -> DataFrame:
    """Incrementally update each user's basket from the ratings stream."""
    return _run_streaming_job(
        UserBasketsJob(spark, output), once, read_table_stream(spark, inbox, "ratings")
    )


def follow_counts(
    spark: SparkSession, inbox: str, output: str, once: bool = False
) -> DataFrame:
    """Incrementally update co-occurrence counts from the ratings stream."""
    return _run_streaming_job(
        CooccurrenceCountsJob(spark, output),
        once,
        read_table_stream(spark, inbox, "ratings"),
    )


def follow_visitors(
    spark: SparkSession, model: str, inbox: str, output: str, once: bool = False
) -> DataFrame:
    """Refresh visitors' recommendations from a stored model table as their ratings arrive."""
    job = VisitorRecommendationsJob(spark, output, spark.read.parquet(model))
    return _run_streaming_job(
        job, once, read_table_stream(spark, inbox, "visitor_ratings")
    )


def follow_trends(
    spark: SparkSession, data_dir: str, inbox: str, output: str, once: bool = False
) -> DataFrame:
    """Track each department's most rated products over one-week sliding windows."""
    job = TrendingItemsJob(spark, output, read_table(spark, data_dir, "products"))
    return _run_streaming_job(job, once, read_table_stream(spark, inbox, "ratings"))


def follow_conversions(
    spark: SparkSession,
    impression_inbox: str,
    rating_inbox: str,
    output: str,
    once: bool = False,
) -> DataFrame:
    """Record which impressions converted to a rating within a week."""
    impressions = read_table_stream(spark, impression_inbox, "impressions")
    ratings = read_table_stream(spark, rating_inbox, "ratings")
    return _run_streaming_job(
        ConversionAttributionJob(spark, output), once, impressions, ratings
    )


def follow_factors(
    spark: SparkSession, factors: str, inbox: str, output: str, once: bool = False
) -> DataFrame:
    """Incrementally update saved latent factors with ratings that arrive after training."""
    job = IncrementalFactorsJob(spark, output, RatingFactors.load(spark, factors))
    return _run_streaming_job(job, once, read_table_stream(spark, inbox, "ratings"))


def _run_streaming_job(job: StreamingJob, once: bool, *streams: DataFrame) -> DataFrame:
    trigger = {"availableNow": True} if once else {}
    job.start(*streams, **trigger).awaitTermination()
    return job.read()
