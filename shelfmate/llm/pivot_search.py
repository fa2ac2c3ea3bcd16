"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., 2005).

Vectors are keyed by their nearest pivot and their distance from it, then range-partitioned on that
key. A span is the set of one pivot's vectors within one range partition, so a skewed pivot has many
spans. A query first searches the spans of its nearest pivot. Its k-th best score there is then used
to prune the other spans, and the annuli within them, by the triangle inequality.

Vectors are stored and shuffled in the smallest integer dtype that fits their batch or block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.numeric import clamp
from shelfmate.llm.annuli import NO_THRESHOLD, score_upper_bounds, search_annuli
from shelfmate.llm.arrays import from_binary, run_offsets, to_binary, unpack_buckets
from shelfmate.llm.tasks import (
    Batches,
    estimate_group_count,
    hash_sample,
    map_batches,
    map_groups,
    with_arrow_columns,
)
from shelfmate.operators.ordering import top_k
from shelfmate.sources import scratch

# Maximum number of vectors or queries per block. Scoring runs on one pair of blocks at a time.
BLOCK_ROWS = 4_096
RANGE_BYTES = 16 << 20

# Every task receives the bounds of all spans. This caps the span count at pivots + MAX_RANGES.
MAX_RANGES = 100_000
KMEANS_ITERATIONS = 5

# The largest double that fits in a signed 64-bit integer.
MAX_COMPONENT = math.nextafter(2.0**63, 0)

SPAN_KEYS = ["pivot", "range"]
QUERY_BLOCK_DTYPES = {"query": "i8", "vec_id": "i8", "threshold": "i8"}


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return (vec_id, vector), mapping each component x of `embedding` to floor(scale * x).

    Rows are dropped if the id or the vector is null, or if any component is null or not finite.
    Components outside the 64-bit range are clamped.
    """
    doubles = F.col("embedding").cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & all_finite)
    limits = -MAX_COMPONENT, MAX_COMPONENT
    vector = F.transform(doubles, lambda x: F.floor(clamp(x * scale, *limits)))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


@dataclass(frozen=True)
class PivotIndex:
    """An index of materialized, sorted vector `blocks`, with each span's bounds in `spans`."""

    pivots: np.ndarray
    blocks: DataFrame
    spans: pa.Table
    ranges: int

    @classmethod
    def of(
        cls, vectors: DataFrame, num_pivots: int = 64, sample_rows: int = 8_192
    ) -> PivotIndex:
        """Index the full output of `quantize`. Only the pivots are fitted on a hash sample."""
        row_count, max_length = vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        dimensions = max(max_length or 0, 1)
        sample = hash_sample(vectors, "vec_id", sample_rows, row_count).toArrow()[
            "vector"
        ]
        centroids = _k_means(
            _to_matrix(sample.combine_chunks(), dimensions), num_pivots
        )
        total_bytes = row_count * (8 + 4 * dimensions)
        num_ranges = min(
            estimate_group_count(vectors.sparkSession, total_bytes, RANGE_BYTES),
            MAX_RANGES,
        )
        blocks = scratch.save(
            _build_blocks(_assign_pivots(vectors, centroids), dimensions, num_ranges)
        )
        spans = blocks.groupBy(*SPAN_KEYS).agg(
            F.min("inner"), F.max("outer"), F.max("norm")
        )
        return cls(centroids, blocks, spans.toArrow().sort_by("pivot"), num_ranges)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for up to k highest inner products per query.

        `queries` must be output of `quantize`. Vectors with the query's own id are excluded, and
        ties are broken by the lower vec_id. Shorter vectors are zero-padded. Duplicate queries are
        deduplicated, but duplicate indexed rows each produce a match. The result is empty if either
        input is empty. Scores are exact within the 64-bit range; beyond it they saturate and tie.
        """
        assigned_df = _assign_pivots(
            queries.select("vec_id", "vector").distinct(), self.pivots
        )
        query_df = scratch.save(
            assigned_df.withColumn("query", F.monotonically_increasing_id())
        )
        order = [F.desc("score"), "vec_id"]

        own_pivot_hits = self._visit(
            query_df.withColumn("threshold", F.lit(NO_THRESHOLD)), True, k
        )
        initial_top_k = scratch.save(top_k(own_pivot_hits, ["query"], order, k))
        thresholds = initial_top_k.filter(F.col("rank") == k).select(
            "query", F.col("score").alias("threshold")
        )
        bounded_df = query_df.join(thresholds, "query", "left").fillna(
            {"threshold": NO_THRESHOLD}
        )
        candidates = initial_top_k.drop("rank").unionByName(
            self._visit(bounded_df, False, k)
        )
        return top_k(candidates, ["query"], order, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _visit(self, queries: DataFrame, own_pivot: bool, k: int) -> DataFrame:
        """Search the spans of each query's own pivot, or of all others, pruning by score bounds."""
        pivots = self.pivots

        def search_blocks(batches: Batches) -> Batches:
            for pair in (
                batch.slice(row, 1)
                for batch in batches
                for row in range(batch.num_rows)
            ):
                query_keys, query_ids, thresholds, ids = unpack_buckets(
                    [pair], **QUERY_BLOCK_DTYPES, ids="i8"
                )
                pivot = pivots[pair["pivot"][0].as_py()]
                query_vectors = _unpack_arrays(
                    pair["vector"], len(query_keys), len(pivot)
                )[0]
                vectors = _unpack_arrays(pair["vectors"], len(ids), len(pivot))[0]
                hits = search_annuli(
                    query_ids, query_vectors, thresholds, ids, vectors, pivot, k
                )
                columns = [
                    query_keys[hits.queries],
                    query_ids[hits.queries],
                    hits.ids,
                    hits.scores,
                ]
                yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

        routed_df = _route_queries(queries, pivots, self.spans, own_pivot).repartition(
            self.ranges, *SPAN_KEYS
        )
        blocks = self.blocks.select(*SPAN_KEYS, "ids", "vectors").repartition(
            self.ranges, *SPAN_KEYS
        )
        joined_df = routed_df.join(blocks.hint("merge"), SPAN_KEYS)
        return map_batches(
            joined_df,
            search_blocks,
            "query long, query_id long, vec_id long, score long",
        )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding or truncating each row to `dimensions`.

    Truncation is safe because components beyond the index's would only be multiplied by zeros.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _downcast_integers(matrix: np.ndarray) -> np.ndarray:
    """Cast to the smallest signed integer dtype that fits all values."""
    signed_bound = min(int(matrix.min(initial=0)), -1 - int(matrix.max(initial=0)))
    return matrix.astype(np.min_scalar_type(signed_bound))


def _unpack_arrays(packed: pa.Array, *shape: int) -> np.ndarray:
    """Decode each binary value to an array of `shape`, inferring its dtype from the byte length."""
    item_sizes = pc.binary_length(packed).to_numpy() // math.prod(shape)
    arrays = np.empty((len(packed), *shape), f"i{item_sizes.max()}")
    for item_size in np.unique(item_sizes):
        values, _ = from_binary(packed.filter(item_sizes == item_size), f"i{item_size}")
        arrays[item_sizes == item_size] = values.reshape(-1, *shape)
    return arrays


def _nearest_centroid(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * (matrix @ centroids.T), axis=1)


def _k_means(sample: np.ndarray, k: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:k].astype(float)
    for _ in range(KMEANS_ITERATIONS):
        nearest = _nearest_centroid(sample, centroids)
        centroids = np.array(
            [sample[nearest == c].mean(axis=0) for c in np.unique(nearest)]
        )
    return centroids


def _assign_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Return (vec_id, vector, pivot, distance) using the nearest pivot, with `vector` packed."""

    def assign_batch(vector_lists: pa.Array) -> list:
        matrix = _downcast_integers(_to_matrix(vector_lists, pivots.shape[1]))
        nearest = _nearest_centroid(matrix, pivots)
        packed = to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * pivots.shape[1])
        return [packed, nearest, np.linalg.norm(matrix - pivots[nearest], axis=1)]

    schema = "vector binary, pivot long, distance double"
    return with_arrow_columns(
        vectors.select("vec_id", "vector"), [F.col("vector")], assign_batch, schema
    )


def _build_blocks(
    assigned_df: DataFrame, dimensions: int, num_ranges: int
) -> DataFrame:
    def pack_blocks(pivot: int, batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                vectors = _downcast_integers(
                    _unpack_arrays(block["vector"], dimensions)
                )
                row = {
                    "pivot": pivot,
                    "range": block["range"][0].as_py(),
                    "inner": block["distance"][0].as_py(),
                    "outer": block["distance"][-1].as_py(),
                    "norm": np.linalg.norm(vectors, axis=1).max(),
                    "ids": block["vec_id"].to_numpy().tobytes(),
                    "vectors": vectors.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row])

    partitioned_df = assigned_df.repartitionByRange(
        num_ranges, "pivot", "distance", "vec_id"
    )
    with_range_df = partitioned_df.withColumn("range", F.spark_partition_id())
    extent_fields = "inner double, outer double, norm double"
    schema = f"pivot long, range long, {extent_fields}, ids binary, vectors binary"
    return map_groups(with_range_df, "pivot", pack_blocks, schema, ["distance"])


def _route_queries(
    queries: DataFrame, pivots: np.ndarray, spans: pa.Table, own_pivot: bool
) -> DataFrame:
    """Route queries, in packed blocks, to each span whose score bound meets their threshold."""
    span_pivots, span_ranges, *extents = (column.to_numpy() for column in spans.columns)

    def route_block(block: pa.RecordBatch) -> Batches:
        columns = {
            name: block[name].to_numpy() for name in ("query", "vec_id", "threshold")
        }
        columns["vector"] = _downcast_integers(
            _unpack_arrays(block["vector"], pivots.shape[1])
        )
        query_pivots = block["pivot"].to_numpy()
        for start, end in pairwise(run_offsets(span_pivots)):
            pivot = span_pivots[start]
            eligible = np.flatnonzero((query_pivots == pivot) == own_pivot)
            for span in range(start, end):
                extent = (values[span] for values in extents)
                bounds = score_upper_bounds(
                    columns["vector"][eligible], pivots[pivot], *extent
                )
                selected = eligible[bounds[:, 0] >= columns["threshold"][eligible]]
                if len(selected):
                    row = {
                        name: [values[selected].tobytes()]
                        for name, values in columns.items()
                    }
                    yield pa.record_batch(
                        {"pivot": [pivot], "range": [span_ranges[span]], **row}
                    )

    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                yield from route_block(batch.slice(start, BLOCK_ROWS))

    schema = "pivot long, range long, query binary, vec_id binary, threshold binary, vector binary"
    return map_batches(queries, route_batches, schema)
