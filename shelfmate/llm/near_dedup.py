"""Cluster near-duplicate texts using weighted MinHash LSH over TF-IDF shingles.

Texts that share a band of consistent weighted samples fall into the same LSH bucket, and get an
edge if their weighted Jaccard similarity meets the threshold. Clusters are connected components.

Three optimizations save work without losing an edge. A text is not sampled if its unique shingles
carry too much weight for it to meet the threshold. Bucket members are first compared with a single
pivot, which resolves a group of duplicates in a linear number of comparisons. If a bucket still
spans several clusters, prefix filtering pairs its members only on their rarest shingles, at least
one of which similar texts must share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.llm.arrays import from_binary
from shelfmate.llm.documents import (
    NULL_ID_SENTINEL,
    distinct_text_stats,
    build_manifest,
    select_surviving_rows,
    row_id,
    shard_texts,
    explode_repeats,
)
from shelfmate.llm.shingle_weights import SHARD_BYTES, TOLERANCE, build_weighted_vectors
from shelfmate.llm.tasks import estimate_group_count, with_arrow_columns
from shelfmate.llm.weighted_minhash import (
    band_keys,
    consistent_weighted_samples,
    weighted_jaccard,
)
from shelfmate.operators.graph import connected_components
from shelfmate.operators.joins import (
    LookupJoiner,
    lookup_join,
    lookup_both_sides,
    pair_join,
)
from shelfmate.sources import scratch

# Task memory overhead per text, excluding its shingles, in equivalent bytes of text.
TEXT_OVERHEAD_BYTES = 100

# A node id packs the quantized rarity score (`oddness`) into the bits above the row number.
ROW_NUMBER_BITS = 56
RARITY_LEVELS = 127


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    A shingle's weight is (1 + ln tf) * ln(1 + 1 / (fraction of texts with it + idf_smoothing)).
    Without smoothing, the shingles of a heavily duplicated text would get such low weights that the
    few edits in each copy would dominate. The default bands miss 1 in 2,800 pairs at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_smoothing: float = 0.02
    bands: int = 20
    samples_per_band: int = 5


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, class_id, kept) per row. A cluster keeps its lowest doc_id, the `class_id`.

    Texts are lowercased and split on whitespace, and a text shorter than a shingle counts as one
    shingle, so null, empty and blank texts form one cluster. A null id sorts lowest. Duplicate
    rows share a cluster, which still keeps only one row. Other columns are ignored, and empty input
    gives empty output.
    """

    def assign_clusters() -> DataFrame:
        manifest = build_manifest(docs)
        survivors = scratch.save(_select_survivors(docs, manifest, config))
        rows = explode_repeats(lookup_join(manifest, survivors, ["digest"]))
        is_survivor = F.col("keeper") == F.struct(row_id(), "digest")
        return rows.select(
            "doc_id",
            F.nullif("keeper.row_id", F.lit(NULL_ID_SENTINEL)).alias("class_id"),
            (is_survivor & (F.col("repeat") == 1)).alias("kept"),
        )

    return scratch.save_result(docs.sparkSession, assign_clusters)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all columns unchanged."""
    manifest = build_manifest(docs)

    def get_survivor_keys() -> DataFrame:
        survivors = _select_survivors(docs, manifest, config)
        return survivors.filter("keeper.digest = digest").select("keeper.*")

    return select_surviving_rows(
        docs, manifest, scratch.save_result(docs.sparkSession, get_survivor_keys)
    )


def _select_survivors(
    docs: DataFrame, manifest: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each distinct `digest` to `keeper`, the (row_id, digest) of its cluster's survivor."""
    nodes = scratch.save(
        _build_lsh_nodes(_build_vectors(docs, manifest, config), config)
    )
    texts = manifest.groupBy("digest").agg(F.min(row_id()).alias("row_id"))
    row_key = F.struct("row_id", "digest")
    clustered = scratch.save(
        nodes.join(
            _find_cluster_roots(nodes, config).toDF("node_id", "root"), "node_id"
        )
        .join(texts, "digest")
        .select("root", "row_id", "digest")
    )
    survivors = scratch.save(
        clustered.groupBy("root").agg(F.min(row_key).alias("keeper"))
    )
    with_survivor = lookup_join(clustered, survivors, ["root"])
    all_texts = texts.join(with_survivor.select("digest", "keeper"), "digest", "left")
    return all_texts.select("digest", F.coalesce("keeper", row_key).alias("keeper"))


def _build_vectors(
    docs: DataFrame, manifest: DataFrame, config: SimilarityConfig
) -> DataFrame:
    n_texts, text_bytes = distinct_text_stats(manifest)
    n_shards = estimate_group_count(
        docs.sparkSession, text_bytes + TEXT_OVERHEAD_BYTES * n_texts, SHARD_BYTES
    )
    smoothing = config.idf_smoothing

    def tf_idf(term_freqs: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
        return (1 + np.log(term_freqs)) * np.log1p(
            1 / (doc_freqs / n_texts + smoothing)
        )

    texts = shard_texts(docs, n_shards).select("shard", "digest", "content")
    return build_weighted_vectors(
        texts, n_shards, config.shingle_words, tf_idf, config.threshold
    )


def _split_binary_column(column: pa.Array, dtype: type) -> list[np.ndarray]:
    values, offsets = from_binary(column, dtype)
    return np.split(values, offsets[1:-1])


def _build_lsh_nodes(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add each vector's LSH `buckets`, `total` weight and a `node_id` ordered by rarity score."""
    bands = config.bands
    n_samples = config.bands * config.samples_per_band

    def compute_buckets(shingles: pa.Array, weights: pa.Array) -> list[list]:
        batch_vectors = list(
            zip(
                _split_binary_column(shingles, np.uint64),
                _split_binary_column(weights, np.float32),
            )
        )
        bucket_keys = [
            band_keys(consistent_weighted_samples(*vector, n_samples), bands)
            for vector in batch_vectors
        ]
        return [
            bucket_keys,
            [row_weights.sum(dtype=float) for _, row_weights in batch_vectors],
        ]

    rarity_level = F.floor(F.sqrt("oddness") * RARITY_LEVELS)
    node_id = (
        F.shiftleft(rarity_level, ROW_NUMBER_BITS) + F.monotonically_increasing_id()
    )
    inputs = [F.col("shingles"), F.col("weights")]
    with_buckets = with_arrow_columns(
        vectors, inputs, compute_buckets, "buckets array<long>, total double"
    )
    return with_buckets.withColumn("node_id", node_id)


def _find_cluster_roots(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (node, root) for every node with at least one edge."""
    node_buckets = nodes.select("node_id", F.explode("buckets").alias("bucket"))
    bucket_joiner = LookupJoiner.of(node_buckets, ["bucket"])
    pivots = scratch.save(
        node_buckets.groupBy("bucket")
        .agg(F.min("node_id").alias("node_a"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    with_pivot = bucket_joiner.join(node_buckets, pivots).select(
        "node_a", F.col("node_id").alias("node_b")
    )
    pivot_pairs = scratch.save(
        with_pivot.filter(F.col("node_a") < F.col("node_b")).distinct()
    )
    roots = connected_components(
        _verify_candidate_pairs(pivot_pairs, nodes, config.threshold)
    )

    with_root = nodes.join(roots.toDF("node_id", "root"), "node_id", "left")
    clustered = with_root.withColumn("root", F.coalesce("root", "node_id"))
    members = clustered.select("node_id", "root", F.explode("buckets").alias("bucket"))
    unresolved_members = bucket_joiner.join(
        members, _multi_cluster_keys(members, "bucket"), "semi"
    )
    unresolved_nodes = scratch.save(
        unresolved_members.select("node_id", "root").distinct()
    )
    candidate_pairs = _cross_cluster_candidates(
        nodes.join(unresolved_nodes, "node_id"), config.threshold
    )
    unverified_pairs = scratch.save(
        candidate_pairs.join(pivot_pairs, ["node_a", "node_b"], "anti")
    )
    edges = _verify_candidate_pairs(unverified_pairs, nodes, config.threshold)
    return roots if edges.isEmpty() else connected_components(roots.union(edges))


def _multi_cluster_keys(members: DataFrame, key: str) -> DataFrame:
    """Materialize the keys that span multiple clusters, each with its `largest` cluster's root."""
    cluster_sizes = members.groupBy(key, "root").count().groupBy(key)
    key_stats = cluster_sizes.agg(
        F.max_by("root", "count").alias("largest"), F.count("*").alias("classes")
    )
    return scratch.save(key_stats.filter(F.col("classes") > 1).drop("classes"))


def _cross_cluster_candidates(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that include every similar pair of nodes in different clusters.

    The overlap of two texts is bounded by either one's suffix weight (`rest`) from their rarest
    shared shingle onward, so that weight must be enough to meet the threshold. One side of each
    pair is outside the largest cluster with that shingle, which avoids self-joining a group of
    duplicates.
    """
    min_overlap_ratio = (threshold - TOLERANCE) / (1 + threshold)

    def extract_prefixes(shingles: pa.Array, weights: pa.Array) -> list[list]:
        suffix_sums = [
            row[::-1].cumsum(dtype=float)[::-1]
            for row in _split_binary_column(weights, np.float32)
        ]
        suffix_sums = [
            sums[sums >= (threshold - TOLERANCE) * sums[0]] for sums in suffix_sums
        ]
        return [
            [
                row[: len(sums)]
                for row, sums in zip(
                    _split_binary_column(shingles, np.int64), suffix_sums
                )
            ],
            suffix_sums,
        ]

    inputs = [F.col("shingles"), F.col("weights")]
    prefixes = with_arrow_columns(
        nodes, inputs, extract_prefixes, "shingle array<long>, rest array<double>"
    )
    postings = scratch.save(
        prefixes.select("node_id", "root", "total", "shingle", "rest")
    )
    postings = postings.select(
        "node_id", "root", "total", F.inline(F.arrays_zip("shingle", "rest"))
    )
    shingle_joiner = LookupJoiner.of(postings, ["shingle"])
    min_totals = scratch.save(
        postings.groupBy("shingle").agg(F.min("total").alias("lightest"))
    )
    can_meet_threshold = F.col("rest") >= min_overlap_ratio * (
        F.col("total") + F.col("lightest")
    )
    eligible = scratch.save(
        shingle_joiner.join(postings, min_totals).filter(can_meet_threshold)
    )
    multi_cluster = scratch.save(
        shingle_joiner.join(eligible, _multi_cluster_keys(eligible, "shingle"))
    )

    posting = F.struct("node_id", "root", "total", "rest")
    outside_largest = multi_cluster.filter(F.col("root") != F.col("largest")).select(
        "shingle", posting.alias("a")
    )
    meets_overlap_bound = F.least("a.rest", "b.rest") >= min_overlap_ratio * (
        F.col("a.total") + F.col("b.total")
    )
    node_id_cols = "a.node_id", "b.node_id"
    return (
        pair_join(
            outside_largest,
            multi_cluster.select("shingle", posting.alias("b")),
            ["shingle"],
        )
        .filter((F.col("a.root") != F.col("b.root")) & meets_overlap_bound)
        .select(
            F.least(*node_id_cols).alias("node_a"),
            F.greatest(*node_id_cols).alias("node_b"),
        )
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs whose weighted Jaccard similarity meets the threshold.

    `pairs` should already be materialized, and the result is materialized too.
    """
    if pairs.isEmpty():
        return pairs

    def compute_similarity(*columns: pa.Array) -> list[np.ndarray]:
        decoded_columns = map(
            _split_binary_column, columns, [np.uint64, np.float32] * 2
        )
        return [np.fromiter(map(weighted_jaccard, *decoded_columns), float)]

    with_vectors = lookup_both_sides(
        pairs, nodes.select("node_id", "shingles", "weights"), "node"
    )
    inputs = [
        F.col(f"{name}_{side}") for side in "ab" for name in ("shingles", "weights")
    ]
    scored = with_arrow_columns(
        with_vectors, inputs, compute_similarity, "similarity double"
    )
    matches = scored.filter(F.col("similarity") >= threshold - TOLERANCE)
    return scratch.save(matches.select("node_a", "node_b"))
