"""Exact deduplication using a sharded cuckoo-filter index of SHA-256 digests.

Texts are sharded by digest. Each shard stores its texts and a filter of their digests. A filter
miss guarantees that a text is new; a hit is verified against the stored text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.llm.cuckoo import CuckooFilter
from shelfmate.llm.documents import (
    NULL_ID_SENTINEL,
    distinct_text_stats,
    build_manifest,
    select_surviving_rows,
    row_id,
    shard_texts,
    explode_repeats,
)
from shelfmate.llm.tasks import (
    Batches,
    repartition_round_robin,
    estimate_group_count,
    map_groups,
)
from shelfmate.operators.joins import lookup_join
from shelfmate.sources import scratch

# Target shard size, including ENTRY_BYTES of overhead per text. A task loads one shard at a time.
SHARD_BYTES = 32 << 20
ENTRY_BYTES = 400
ROWS_PER_BATCH = 500

# A shard is stored as one row with its serialized `filter`, plus one null-`filter` row per text.
INDEX_SCHEMA = (
    "shard int, digest binary, content binary, keep_id long, copies long, filter binary"
)
INDEX_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "digest": pa.binary(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "copies": pa.int64(),
        "filter": pa.binary(),
    }
)


class Shard:
    """In-memory state of one shard within a task. `entries` maps digests to index rows as dicts."""

    def __init__(self) -> None:
        self.filter = CuckooFilter.of([])
        self.entries: dict[bytes, dict] = {}

    def restore(self, row: dict) -> None:
        """Load a text entry or the serialized filter from a stored index row."""
        if row["filter"] is None:
            self.entries[row["digest"]] = row
        else:
            self.filter = CuckooFilter(row["filter"])

    def insert(self, row: dict) -> None:
        """Upsert a text entry. On overflow, rebuild a larger filter from the stored digests."""
        if entry := self._verified_hit(row):
            entry["keep_id"] = max(entry["keep_id"], row["keep_id"])
            entry["copies"] += row["copies"]
            return
        self.entries[row["digest"]] = row
        if not self.filter.add(row["digest"]):
            self.filter = CuckooFilter.of(self.entries, 2 * self.filter.buckets)

    def delete(self, row: dict) -> None:
        """Delete a text. A false positive must not remove another text's fingerprint."""
        if self._verified_hit(row):
            self.filter.remove(row["digest"])
            del self.entries[row["digest"]]

    def _verified_hit(self, row: dict) -> dict | None:
        if row["digest"] not in self.filter:
            return None
        entry = self.entries.get(row["digest"])
        if entry and entry["content"] != row["content"]:
            raise ValueError(
                f"The index holds another text for digest {row['digest'].hex()}."
            )
        return entry


@dataclass(frozen=True)
class DigestIndex:
    """Immutable index of distinct texts. Updates are lazy and return a new index."""

    rows: DataFrame
    shards: int

    @classmethod
    def of(cls, docs: DataFrame, shards: int | None = None) -> DigestIndex:
        """Build an index from documents. Over-provision `shards` if the index will grow."""
        shards = shards or _estimate_shard_count(build_manifest(docs))
        empty_filters = docs.sparkSession.range(shards, numPartitions=1).select(
            F.col("id").cast("int").alias("shard"),
            F.lit(bytes(CuckooFilter.of([]))).alias("filter"),
        )
        return cls(empty_filters, shards).insert(docs)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index saved by `write`."""
        index_df = spark.read.schema(INDEX_SCHEMA).parquet(path)
        return cls(index_df, index_df.filter(F.col("filter").isNotNull()).count())

    def write(self, path: str) -> DigestIndex:
        """Write the index as Parquet to a new directory and return the reloaded index."""
        self.rows.write.parquet(path)
        return self.read(self.rows.sparkSession, path)

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Insert documents with `doc_id` and `text` columns."""
        return self._changed(docs, Shard.insert)

    def delete(self, texts: DataFrame) -> DigestIndex:
        """Delete each `text` and all its copies. Texts not in the index are ignored."""
        return self._changed(
            texts.select("text", F.lit(None).alias("doc_id")), Shard.delete
        )

    def groups(self) -> DataFrame:
        """Return (digest, keep_id, group_size) per indexed text; `keep_id` is its largest doc_id."""
        return self.rows.filter(F.col("filter").isNull()).select(
            "digest",
            F.nullif("keep_id", F.lit(NULL_ID_SENTINEL)).alias("keep_id"),
            F.col("copies").alias("group_size"),
        )

    def _changed(
        self, docs: DataFrame, operation: Callable[[Shard, dict], None]
    ) -> DigestIndex:
        def update_shard(shard_id: int, batches: Batches) -> Batches:
            shard = Shard()
            for row in (row for batch in batches for row in batch.to_pylist()):
                (Shard.restore if row["stored"] else operation)(shard, row)
            rows = [
                {"shard": shard_id, "filter": bytes(shard.filter)},
                *shard.entries.values(),
            ]
            for start in range(0, len(rows), ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    rows[start : start + ROWS_PER_BATCH], INDEX_ARROW_SCHEMA
                )

        stored_df = self.rows.withColumn("stored", F.lit(True))
        combined_df = stored_df.unionByName(
            shard_texts(docs, self.shards), allowMissingColumns=True
        )
        partitioned_df = repartition_round_robin(combined_df, "shard", self.shards)
        updated_df = map_groups(
            partitioned_df,
            "shard",
            update_shard,
            INDEX_SCHEMA,
            [F.desc_nulls_last("stored")],
        )
        return DigestIndex(updated_df, self.shards)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every input row.

    Texts are compared byte for byte, with null treated as empty. In each duplicate group the row
    with the largest doc_id is kept, with null ids ranked lowest. Identical rows all count toward
    `group_size`, but at most one of them is kept. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    manifest = build_manifest(docs)
    index = DigestIndex.of(docs, _estimate_shard_count(manifest))
    groups = scratch.save_result(docs.sparkSession, index.groups)
    return explode_repeats(lookup_join(manifest, groups, ["digest"])).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias(
            "kept"
        ),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    manifest = build_manifest(docs)
    index = DigestIndex.of(docs, _estimate_shard_count(manifest))
    groups = scratch.save_result(docs.sparkSession, index.groups)
    return select_surviving_rows(
        docs, manifest, groups.select(row_id("keep_id"), "digest")
    )


def _estimate_shard_count(manifest: DataFrame) -> int:
    text_count, text_bytes = distinct_text_stats(manifest)
    return estimate_group_count(
        manifest.sparkSession, text_bytes + ENTRY_BYTES * text_count, SHARD_BYTES
    )
