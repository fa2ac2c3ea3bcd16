"""Spark session setup and helpers for parallelism and broadcast sizing."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)

# Maximum uncompressed size of a broadcast table, as a multiple of the broadcast threshold.
MAX_UNCOMPRESSED_FACTOR = 4

# Scratch tables, identified by path, use only Snappy compression, which cannot exceed this ratio.
SCRATCH_PATH_MARKER = "/shelfmate/scratch-"
SNAPPY_COMPRESSION_RATIO = 22

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Iterative and streaming jobs repeat their plans; cached codegen classes stay JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("shelfmate")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the minimum task count for a heavy stage: one per core, or more if configured."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism)


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold.

    This does not trigger a job, but the estimate is not an upper bound on the actual size.
    """
    estimated_bytes, threshold = _get_size_and_broadcast_threshold(df)
    return estimated_bytes <= threshold


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within both the broadcast threshold and the uncompressed size limit.

    Spark estimates from compressed bytes. If that is inconclusive, a job measures the rows.
    """
    estimated_bytes, threshold = _get_size_and_broadcast_threshold(df)
    if estimated_bytes > threshold:
        return False
    max_bytes = MAX_UNCOMPRESSED_FACTOR * threshold
    if estimated_bytes * SNAPPY_COMPRESSION_RATIO <= max_bytes and all(
        SCRATCH_PATH_MARKER in f for f in df.inputFiles()
    ):
        return True
    return _measure_uncompressed_bytes(df) <= max_bytes


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain scan, this is the file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_size_and_broadcast_threshold(df: DataFrame) -> tuple[int, int]:
    return estimate_size_bytes(df), df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _measure_uncompressed_bytes(df: DataFrame) -> int:
    variable_width_cols = (
        f.name for f in df.schema if not isinstance(f.dataType, FIXED_WIDTH_TYPES)
    )
    lengths = (
        F.zeroifnull(F.octet_length(F.col(f"`{name}`").cast("string")))
        for name in variable_width_cols
    )
    return df.agg(F.sum(sum(lengths, F.lit(8 * len(df.columns))))).first()[0] or 0
