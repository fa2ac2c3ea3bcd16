"""Streaming file sources and stream deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfmate.sources.rating_files import named_lines
from shelfmate.sources.tables import SCHEMAS

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files from a directory as (file_name, line) rows."""
    return named_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(input_dir)
    )


def first_deliveries(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on a non-null ID column, however late the duplicates arrive.

    Spark's streaming deduplication shuffles all duplicates of an ID to one task, so each Arrow
    batch is deduplicated first to limit skew from mass redelivery.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
