"""Base class for streaming jobs, providing exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmate.session import get_parallelism
from shelfmate.sources import scratch

# No job drops late rows, so state grows with the data and must be kept on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Applies a stream's micro-batches to stored tables, labelled by batch ID.

    Writes are idempotent: Spark replays an interrupted batch with the same ID, and the tables skip
    labels that were already applied.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches applied so far."""

    @abstractmethod
    def store(self, label: str, batch_df: DataFrame) -> None:
        """Apply one materialized micro-batch. No-op if the label was already applied."""

    def _run(
        self, stream: DataFrame, output_mode: str, trigger: Mapping[str, Any]
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize so stateful operators run exactly once, which is required on replay too.
            with scratch.scope(self.spark):
                self.store(
                    f"stream-{batch_id}", scratch.save(batch_df, reader=self.spark)
                )

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        partition_settings = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
        }
        with _temporary_default_settings(
            self.spark, STATE_STORE_SETTINGS | partition_settings
        ):
            return writer.option(
                "checkpointLocation", f"{self.path}/_checkpoint"
            ).start()


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset Spark configs so a query can copy them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
