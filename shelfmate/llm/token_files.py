"""Flat token files: little-endian ids with an end-of-document id after each text, and no index.

To count tokens, files are split into blocks that are scanned for that id independently. A prefix
scan over the per-block summaries then reconstructs the documents that span block boundaries.
"""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmate.functions.numeric import integer_divide
from shelfmate.llm import bpe
from shelfmate.llm.tasks import Batches, map_batches
from shelfmate.session import get_parallelism
from shelfmate.sources import scratch

BLOCK_TOKENS = 4 << 20


def write_token_files(
    docs: DataFrame, path: str, tokenizer: bpe.Tokenizer, end_id: int, id_bytes: int = 2
) -> None:
    """Tokenize `text` and write one file per partition to a new directory, preserving row order."""
    if end_id < tokenizer.size:
        raise ValueError(f"The id {end_id} belongs to an ordinary token.")
    # The text writer copies bytes unchanged, and commits files only from tasks that succeed.
    separator = end_id.to_bytes(id_bytes, "little").decode("iso-8859-1")
    encoded = bpe.encode(docs, tokenizer, id_bytes).select(
        F.col("token_ids").cast("string")
    )
    writer = encoded.write.options(encoding="iso-8859-1", maxRecordsPerFile=0)
    writer.text(path, compression="none", lineSep=separator)


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return (file, doc_index, first_token, n_tokens, terminated) for each document in the files.

    Indexes and offsets are zero-based within a file, and `n_tokens` excludes the end id. Two
    consecutive end ids delimit an empty document. Tokens after the last end id form a document with
    `terminated` set to false. Empty files and trailing partial ids are ignored. Blocks are fetched
    with PyArrow range reads, so PyArrow must support the filesystem (e.g. HDFS, S3 or a mount).
    """

    def find_end_offsets(batches: Batches) -> Batches:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            file, start, end, _ = block.to_pylist()[0].values()
            data = _read_range(file, start * id_bytes, end * id_bytes)
            end_offsets = start + np.flatnonzero(
                np.frombuffer(data, f"<u{id_bytes}") == end_id
            )
            yield block.append_column(
                "ends", pa.array([end_offsets], pa.list_(pa.int64()))
            )

    blocks = _plan_blocks(spark, path, id_bytes, block_tokens)
    schema = "file string, start long, end long, file_tokens long, ends array<long>"
    scanned_blocks = map_batches(blocks, find_end_offsets, schema).withColumns(
        {
            "n_ends": F.size("ends").cast("long"),
            "last_end": F.try_element_at("ends", F.lit(-1)),
        }
    )
    return _add_block_offsets(scratch.save(scanned_blocks))


def _read_range(file: str, start: int, end: int) -> bytes:
    fs, path = FileSystem.from_uri(
        quote(file, safe="/:@").replace("s3a://", "s3://", 1)
    )
    with fs.open_input_file(path) as input_file:
        return input_file.read_at(end - start, start)


def _plan_blocks(
    spark: SparkSession, path: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Split the files into token ranges, reading only file names and sizes."""
    files = spark.read.format("binaryFile").load(path)
    file_tokens = F.col("file_tokens")
    return (
        files.select("path", integer_divide(F.col("length"), id_bytes))
        .toDF("file", "file_tokens")
        .filter(file_tokens > 0)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), file_tokens - 1, F.lit(block_tokens))),
        )
        .withColumn("end", F.least(F.col("start") + block_tokens, file_tokens))
        .select("file", "start", "end", "file_tokens")
        .repartition(get_parallelism(spark), "file", "start")
    )


def _add_block_offsets(scanned_blocks: DataFrame) -> DataFrame:
    """Convert scanned blocks to one row per document, with file-level indexes and offsets.

    A prefix scan gives each block the number of documents that ended before it and the start offset
    of the document that continues into it.
    """
    preceding = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned_blocks.drop("ends").withColumns(
        {
            "docs_before": F.zeroifnull(F.sum("n_ends").over(preceding)),
            "open_since": F.zeroifnull(F.max("last_end").over(preceding) + 1),
        }
    )
    doc_starts = F.concat(
        F.array("open_since"), F.transform("ends", lambda end: end + 1)
    )
    spans = F.arrays_zip(F.slice(doc_starts, 1, F.size("ends")).alias("begins"), "ends")
    terminated_docs = (
        scanned_blocks.select("file", "start", "ends")
        .join(block_offsets, ["file", "start"])
        .select("file", "docs_before", F.posexplode(spans).alias("within", "span"))
        .select(
            "file",
            (F.col("docs_before") + F.col("within")).alias("doc_index"),
            F.col("span.begins").alias("first_token"),
            (F.col("span.ends") - F.col("span.begins")).alias("n_tokens"),
            F.lit(True).alias("terminated"),
        )
    )
    tail_start = F.coalesce(F.col("last_end") + 1, "open_since")
    tail_length = F.col("file_tokens") - tail_start
    unterminated_docs = block_offsets.filter(
        (F.col("end") == F.col("file_tokens")) & (tail_length > 0)
    ).select(
        "file",
        F.col("docs_before") + F.col("n_ends"),
        tail_start,
        tail_length,
        F.lit(False),
    )
    return terminated_docs.union(unterminated_docs)
