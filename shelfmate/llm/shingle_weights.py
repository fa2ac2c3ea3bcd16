"""TF-IDF vectors over word shingles, with document frequencies from a corpus's distinct texts.

A corpus has nearly as many distinct shingles as words, so the frequencies are never broadcast.
Instead, texts are sharded and each shard shuffles its partial counts to hash buckets as packed
arrays. Each bucket sums them and sends back the totals for shingles that occur in multiple texts.
Pre-aggregation limits skew: even the most common shingle produces only one entry per shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from shelfmate.llm.arrays import (
    pack_buckets,
    run_offsets,
    splitmix64,
    split_words,
    unpack_buckets,
)
from shelfmate.llm.tasks import Batches, repartition_round_robin, map_groups
from shelfmate.sources import scratch

# Target text size per shard. A task holds one shard at a time, or a bucket with as many shingles.
SHARD_BYTES = 12 << 20

# Weights are stored as float32, so a ratio within this tolerance of a threshold passes it.
TOLERANCE = 1e-6

COUNTS_DTYPES = {"shingle": "u8", "frequency": "i8"}
COUNTS_SCHEMA = "bucket int, shingle binary, frequency binary"
VECTOR_SCHEMA = "digest binary, shingles binary, weights binary, oddness double"

Shingles = tuple[np.ndarray, np.ndarray]

# Maps the term frequencies and document frequencies of shingles to their weights.
WeightFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shingle_counts(texts: pa.Array, width: int) -> list[Shingles]:
    """Return each text's distinct hashes of `width` consecutive lowercased words, with counts.

    A text with fewer than `width` words yields a single shingle.
    """
    offsets, codes, vocab = split_words(pc.utf8_lower(texts))
    words = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
        codes
    ]
    factors = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    window_hashes = sum(
        np.roll(hashes, -shift) * factor for shift, factor in enumerate(factors)
    )
    return [
        np.unique_counts(
            window_hashes[start : end - width + 1]
            if end - start >= width
            else hashes[None, start:end] @ factors[: end - start]
        )
        for start, end in pairwise(offsets.tolist())
    ]


def build_weighted_vectors(
    texts: DataFrame,
    num_shards: int,
    width: int,
    weight_fn: WeightFn,
    min_shared: float,
) -> DataFrame:
    """Build a `VECTOR_SCHEMA` row for each distinct text in the output of `shard_texts`.

    Texts that share less than `min_shared` of their weight with other texts are dropped.
    Shingles are sorted by ascending document frequency. Those unique to a text are merged into one
    element, which preserves weighted Jaccard similarity. `oddness` is the fraction of shingles that
    are much rarer than the text's median. Edits introduce such shingles, so originals score low.
    """

    def vectorize_shard(_: int, batches: Batches) -> Batches:
        frequency_batches: list[pa.RecordBatch] = []
        shingled = list(
            _iter_distinct_texts(
                _split_off_frequency_rows(batches, frequency_batches), width
            )
        )
        if not frequency_batches:
            return
        shared, totals = unpack_buckets(frequency_batches, **COUNTS_DTYPES)
        order = np.argsort(shared)
        shared, totals = shared[order], totals[order]
        rows = []
        for digest, (shingles, term_freqs) in shingled:
            indices = np.searchsorted(shared, shingles) % len(shared)
            doc_freqs = np.where(shared[indices] == shingles, totals[indices], 1)
            weights = weight_fn(term_freqs, doc_freqs)
            if weights @ (doc_freqs > 1) >= (min_shared - TOLERANCE) * weights.sum():
                rows.append(
                    {"digest": digest} | _build_vector_row(shingles, doc_freqs, weights)
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    spark = texts.sparkSession
    frequency_df = scratch.save_result(
        spark, lambda: _shared_shingle_frequencies(texts, num_shards, width)
    )
    combined_df = texts.unionByName(frequency_df, allowMissingColumns=True)
    return map_groups(
        repartition_round_robin(combined_df, "shard", num_shards),
        "shard",
        vectorize_shard,
        VECTOR_SCHEMA,
    )


def _iter_distinct_texts(
    batches: Batches, width: int
) -> Iterator[tuple[bytes, Shingles]]:
    """Yield the digest and shingles of each text in a shard, deduplicated by digest."""
    seen: set[bytes] = set()
    for batch in batches:
        new_rows = {
            d: row for row, d in enumerate(batch["digest"].to_pylist()) if d not in seen
        }
        seen.update(new_rows)
        if new_rows:
            contents = batch["content"].take(list(new_rows.values())).to_pylist()
            texts = pa.array([content.decode(errors="replace") for content in contents])
            yield from zip(new_rows, shingle_counts(texts, width))


def _split_off_frequency_rows(
    batches: Batches, frequency_batches: list[pa.RecordBatch]
) -> Batches:
    for batch in batches:
        if batch["digest"].null_count:
            frequency_batches.append(batch.filter(batch["digest"].is_null()))
        yield batch.filter(batch["digest"].is_valid())


def _shared_shingle_frequencies(
    texts: DataFrame, num_shards: int, width: int
) -> DataFrame:
    """Return packed document frequencies of each `shard`'s shingles found in multiple texts."""

    def count_shard(shard: int, batches: Batches) -> Batches:
        text_shingles = [
            shingles for _, (shingles, _) in _iter_distinct_texts(batches, width)
        ]
        shingles, doc_freqs = np.unique_counts(np.concatenate(text_shingles))
        buckets = (shingles >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
        packed = pack_buckets(buckets, shingle=shingles, frequency=doc_freqs)
        yield packed.append_column("shard", pa.array([shard] * packed.num_rows))

    def sum_bucket(_: int, batches: Batches) -> Batches:
        packed = pa.concat_batches(list(batches))
        shingles, partial_counts = unpack_buckets([packed], **COUNTS_DTYPES)
        lengths = pc.binary_length(packed["shingle"]).to_numpy() // shingles.itemsize
        source_shards = np.repeat(packed["shard"].to_numpy(), lengths)
        order = np.argsort(shingles)
        offsets = run_offsets(shingles[order])
        totals = np.repeat(
            np.add.reduceat(partial_counts[order], offsets[:-1]), np.diff(offsets)
        )
        shared = order[totals > 1]
        yield pack_buckets(
            source_shards[shared],
            shingle=shingles[shared],
            frequency=totals[totals > 1],
        )

    partial_df = map_groups(
        repartition_round_robin(texts, "shard", num_shards),
        "shard",
        count_shard,
        f"{COUNTS_SCHEMA}, shard long",
    )
    totals_df = map_groups(
        repartition_round_robin(partial_df, "bucket", num_shards),
        "bucket",
        sum_bucket,
        COUNTS_SCHEMA,
    )
    return totals_df.withColumnRenamed("bucket", "shard")


def _build_vector_row(
    shingles: np.ndarray, doc_freqs: np.ndarray, weights: np.ndarray
) -> dict:
    order = np.lexsort((shingles, doc_freqs))
    starts = np.append(0, np.flatnonzero(doc_freqs[order][1:] > 1) + 1)
    return {
        "shingles": shingles[order[starts]].tobytes(),
        "weights": np.add.reduceat(weights[order], starts).astype(np.float32).tobytes(),
        "oddness": np.mean(2 * doc_freqs <= doc_freqs[order[len(order) // 2]]),
    }
