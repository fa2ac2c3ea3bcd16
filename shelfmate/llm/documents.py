"""Document keys and deduplication helpers that handle null ids and duplicate rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.llm.tasks import Batches, map_batches
from shelfmate.operators.ordering import top_k
from shelfmate.sources import scratch

# Replaces a null doc_id in `row_id`.
NULL_ID_SENTINEL = -(2**63)

# Maximum size, in 64-bit words, of the bitmap that flags ids with rows to drop.
BITMAP_WORDS = 1 << 18


def row_id(column: str = "doc_id") -> Column:
    """Cast an id column to long, replacing nulls with `NULL_ID_SENTINEL`."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_ID_SENTINEL)).alias(
        "row_id"
    )


def content() -> Column:
    """Cast `text` to binary, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("content")


def digest() -> Column:
    """Return the binary SHA-256 digest of `content`."""
    return F.unhex(F.sha2(content(), 256)).alias("digest")


def build_manifest(docs: DataFrame) -> DataFrame:
    """Materialize document metadata as (doc_id, digest, n_bytes, repeats), without the text."""
    grouped = docs.groupBy(
        "doc_id", digest(), F.octet_length(content()).alias("n_bytes")
    )
    return scratch.save(grouped.agg(F.count("*").alias("repeats")))


def distinct_text_stats(manifest: DataFrame) -> tuple[int, int]:
    """Return the number of distinct texts in a manifest and their total size in bytes."""
    distinct_texts = manifest.select("digest", "n_bytes").distinct()
    return tuple(
        distinct_texts.agg(F.count("*"), F.zeroifnull(F.sum("n_bytes"))).first()
    )


def explode_repeats(manifest: DataFrame) -> DataFrame:
    """Explode each row into `repeats` rows, numbered from 1 in `repeat`."""
    return manifest.withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))


def shard_texts(docs: DataFrame, shards: int) -> DataFrame:
    """Assign texts to shards by digest, returning (digest, content, keep_id, copies, shard).

    Duplicates are pre-aggregated within each batch so that a frequent text cannot skew its shard.
    `keep_id` is the largest id among the aggregated copies.
    """

    def pre_aggregate(batches: Batches) -> Batches:
        for batch in batches:
            keys = pa.table(batch.drop_columns("content"))
            keys = keys.append_column("row", pa.array(np.arange(batch.num_rows)))
            groups = keys.group_by("digest", use_threads=False).aggregate(
                [("row", "min"), ("row_id", "max"), ("row", "count")]
            )
            first_rows = batch.take(groups["row_min"].to_numpy())
            aggregates = [
                groups[name].combine_chunks() for name in ("row_id_max", "row_count")
            ]
            yield pa.record_batch(
                [first_rows["digest"], first_rows["content"], *aggregates],
                ["digest", "content", "keep_id", "copies"],
            )

    hashed_df = docs.select(row_id(), digest(), content())
    schema = "digest binary, content binary, keep_id long, copies long"
    digest_prefix = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long")
    return map_batches(hashed_df, pre_aggregate, schema).withColumn(
        "shard", (digest_prefix % shards).cast("int")
    )


def select_surviving_rows(
    docs: DataFrame, manifest: DataFrame, keep_keys: DataFrame
) -> DataFrame:
    """Return one full row of `docs` for each (row_id, digest) in `keep_keys`.

    `manifest` is the result of `build_manifest(docs)`. Most ids have no rows to drop, so a
    broadcast bitmap lets their rows skip the sort and shuffle. A hash collision in the bitmap is
    harmless: it only sends the id through the slower deduplication path.
    """
    counts_df = manifest.groupBy(row_id(), "digest").agg(
        F.sum("repeats").alias("repeats")
    )
    flagged_df = counts_df.join(
        keep_keys.withColumn("staying", F.lit(1)), ["row_id", "digest"], "left"
    )
    drop_keys = flagged_df.filter(F.col("repeats") > F.zeroifnull("staying"))
    word_index = F.pmod(F.shiftright(F.xxhash64("row_id"), 6), BITMAP_WORDS)
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(row_id) & 63))")
    bitmap = scratch.save(
        drop_keys.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )

    keyed_df = docs.select(row_id(), F.struct("*").alias("document")).withColumn(
        "word", word_index
    )
    joined_df = keyed_df.join(F.broadcast(bitmap), "word", "left")
    can_skip_dedup = F.zeroifnull("bits").bitwiseAND(bit_mask) == 0
    candidates_df = joined_df.filter(~can_skip_dedup).select("document.*")
    return (
        joined_df.filter(can_skip_dedup)
        .select("document.*")
        .union(_deduplicate_rows(candidates_df, keep_keys))
    )


def _deduplicate_rows(docs: DataFrame, keep_keys: DataFrame) -> DataFrame:
    key_cols = ["row_id", "digest"]
    tie_break = F.xxhash64(F.struct("*").dropFields("text").cast("string")).alias(
        "tie_break"
    )
    keyed_df = docs.select(
        row_id(), digest(), tie_break, F.struct("*").alias("document")
    )
    return (
        top_k(keyed_df, key_cols, ["tie_break"], 1)
        .join(keep_keys, key_cols, "semi")
        .select("document.*")
    )
