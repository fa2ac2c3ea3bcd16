"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is represented as a unit vector over hashed byte n-grams. Document frequencies are
computed over all labelled texts. Each language's centroids are fitted with spherical k-means on a
bounded sample of its texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.llm.arrays import from_binary
from shelfmate.llm.tasks import Batches, map_batches, sanitize_text, with_arrow_columns
from shelfmate.operators.ordering import top_k

UNDETERMINED = "und"
LETTER_PATTERN = regex.compile(r"\p{L}")

# N-grams of 2 to MAX_NGRAM_LENGTH bytes use Fibonacci hashing (multiplier: 2^32 / golden ratio).
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# ASCII digits, punctuation and whitespace carry little language signal, so map them to a space.
NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Caps the model size, since each centroid takes 256 KB in every task.
MAX_CENTROIDS = 1_024
KMEANS_ITERATIONS = 8

# Spark only pushes a per-group limit below the shuffle for up to 1,000 rows, so sample in chunks.
SAMPLE_CHUNK_SIZE = 1_000

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Centroids:
    """Fitted model: one `vectors` column per centroid, with its language and max cosine distance."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def nearest(self, text: str) -> tuple[str, float, bool]:
        """Return (nearest language, cosine similarity, rejected) for a lowercase text."""
        if not self.languages or not LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0, True
        features, weights = _tfidf_vector(text, self.idf)
        similarities = weights @ self.vectors.take(features, axis=0)
        best_index = similarities.argmax()
        similarity = min(float(similarities[best_index]), 1.0)
        return (
            self.languages[best_index],
            similarity,
            bool(1 - similarity > self.radii[best_index]),
        )


def fit_centroids(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 2_000,
    tolerance: float = 0.5,
) -> Centroids:
    """Fit centroids on `text` and `lang`, skipping rows with a null language or no letters.

    At most `texts_per_language` distinct texts per language are sampled by hash and clustered. A
    centroid accepts texts whose cosine similarity is at least `tolerance` times the median
    similarity of its cluster members.
    """
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN.pattern))
    sample_df = _sample_per_language(
        valid_df, texts_per_language, MAX_CENTROIDS // centroids_per_language
    )
    idf = _inverse_document_frequencies(valid_df)

    def fit_language(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        text_vectors = [
            _tfidf_vector(text, idf)
            for batch in batches
            for text in _lower(batch["text"])
        ]
        centroids, median_similarities = _spherical_k_means(
            text_vectors, centroids_per_language
        )
        yield pa.record_batch(
            {
                "lang": [key[0].as_py()] * len(centroids),
                "vector": [centroid.tobytes() for centroid in centroids],
                "radius": 1 - tolerance * median_similarities,
            }
        )

    schema = "lang string, vector binary, radius double"
    centroid_table = (
        sample_df.groupBy("lang").applyInArrow(fit_language, schema).toArrow()
    )
    centroid_table = centroid_table.sort_by(
        [("lang", "ascending"), ("radius", "ascending")]
    )
    vectors, _ = from_binary(centroid_table["vector"].combine_chunks(), np.float32)
    centroid_matrix = np.ascontiguousarray(vectors.reshape(-1, NUM_FEATURES).T)
    return Centroids(
        idf,
        centroid_matrix,
        centroid_table["lang"].to_pylist(),
        centroid_table["radius"].to_numpy(),
    )


def detect_language(docs: DataFrame, centroids: Centroids) -> DataFrame:
    """Classify `text`, adding `nearest_lang`, its cosine `score`, `rejected` and `accepted_lang`.

    A text outside its nearest centroid's radius is rejected, and its `accepted_lang` is `und`. If
    the text is null or has no letters, or the model is empty, both language columns are `und` and
    the score is 0. Ties are broken alphabetically by language. All rows are preserved, including
    duplicates, and existing output columns are overwritten.
    """

    def classify(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(centroids.nearest, _lower(texts))))

    schema = "nearest_lang string, score double, rejected boolean"
    accepted_lang = F.when(F.col("rejected"), UNDETERMINED).otherwise(
        F.col("nearest_lang")
    )
    classified_df = with_arrow_columns(docs, [sanitize_text()], classify, schema)
    return classified_df.withColumn("accepted_lang", accepted_lang)


def _lower(texts: pa.Array) -> list[str]:
    return pc.utf8_lower(texts).to_pylist()


def _ngram_counts(text: str) -> SparseVector:
    data = np.frombuffer(f" {text} ".encode().translate(NON_LETTER_TO_SPACE), np.uint8)
    non_space = data != 32
    data = data[np.append(True, non_space[1:] | non_space[:-1])].astype(np.uint32)
    ngrams = [data]
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        ngrams.append(ngrams[-1][:-1] << 8 | data[length - 1 :])
    hashed = np.concatenate(ngrams[1:]) * HASH_MULTIPLIER >> (32 - FEATURE_BITS)
    return np.unique(hashed, return_counts=True)


def _tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    features, counts = _ngram_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.sqrt(weights @ weights)


def _inverse_document_frequencies(df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights for all features.

    Each task accumulates document frequencies in a fixed-size array whose last element holds the
    total document count.
    """

    def count_doc_freqs(batches: Batches) -> Batches:
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            features = np.concatenate(
                [_ngram_counts(text)[0] for text in _lower(batch["text"])]
            )
            counts += np.append(
                np.bincount(features, minlength=NUM_FEATURES), batch.num_rows
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts_df = map_batches(
        df.select("text"), count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_per_language(
    df: DataFrame, texts_per_language: int, max_languages: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes in each language.

    Hash cutoffs are computed first so that only the sampled texts are shuffled.
    """
    num_chunks = math.ceil(texts_per_language / SAMPLE_CHUNK_SIZE)
    hashed_df = df.withColumn("draw", F.xxhash64("text")).withColumn(
        "part", F.pmod("draw", num_chunks)
    )
    strata_cols = ["lang", "part"]
    lowest_hashes_df = top_k(
        hashed_df.drop("text").distinct(),
        strata_cols,
        ["draw"],
        texts_per_language // num_chunks,
    )
    cutoffs = lowest_hashes_df.groupBy(*strata_cols).agg(F.max("draw").alias("cutoff"))
    cutoffs = cutoffs.limit(max_languages * num_chunks + 1).toArrow()
    if len(cutoffs["lang"].unique()) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages: ask for fewer centroids per language."
        )
    return (
        hashed_df.join(
            F.broadcast(df.sparkSession.createDataFrame(cutoffs)), strata_cols
        )
        .filter(F.col("draw") <= F.col("cutoff"))
        .select("lang", "text")
        .distinct()
    )


def _spherical_k_means(
    vectors: list[SparseVector], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to k unit-length centroids and each cluster's median cosine similarity."""
    vectors = sorted(vectors, key=lambda vector: (len(vector[0]), vector[1].tobytes()))
    labels = np.arange(len(vectors)) * k // len(vectors)
    for _ in range(KMEANS_ITERATIONS):
        centroids = np.zeros((k, NUM_FEATURES), np.float32)
        for (features, weights), cluster in zip(vectors, labels):
            centroids[cluster, features] += weights
        centroids = centroids[np.unique(labels)]
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        similarities = np.array(
            [centroids[:, features] @ weights for features, weights in vectors], float
        )
        labels = similarities.argmax(axis=1)
    non_empty_clusters = np.unique(labels)
    return centroids[non_empty_clusters], np.array(
        [np.median(similarities[labels == c, c]) for c in non_empty_clusters]
    )
