"""Text quality classification using an additive model over document-level features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.llm.additive_model import AdditiveModel, fit_additive_model
from shelfmate.llm.arrays import from_binary, split_words, to_binary
from shelfmate.llm.tasks import hash_sample, sanitize_text, with_arrow_columns
from shelfmate.sources import scratch

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 30_000

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
BYTE_CLASS_TABLE = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)]
)

# Each predicate yields one feature: the fraction of a text's words that match it.
WORD_PREDICATES = {
    "short_words": lambda words: pc.less_equal(pc.utf8_length(words), 3),
    "long_words": lambda words: pc.greater(pc.utf8_length(words), 20),
    "plain_words": lambda words: pc.utf8_is_alpha(words),
    "shouted_words": lambda words: pc.utf8_is_upper(words),
}

FEATURE_NAMES = [
    *BYTE_CLASSES,
    *WORD_PREDICATES,
    "words",
    "bytes_per_word",
    "distinct_words",
    "most_frequent_word",
    "stuttered_words",
    "repeated_triples",
    "repeated_lines",
]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in `FEATURE_NAMES` order. Empty texts yield all zeros."""
    data, byte_offsets = from_binary(texts, np.uint8)
    word_offsets, codes, vocab = split_words(texts)
    word_masks = np.array(
        [predicate(vocab) for predicate in WORD_PREDICATES.values()], bool
    )
    rows = []
    for text, words in zip(
        np.split(data, byte_offsets[1:-1]), np.split(codes, word_offsets[1:-1])
    ):
        n_words = max(len(words), 1)
        word_counts = np.unique_counts(words).counts
        codes64 = words.astype(np.int64)
        trigrams = np.sort(
            (codes64[:-2] * len(vocab) + codes64[1:-1]) * len(vocab) + codes64[2:]
        )
        lines = list(filter(None, text.tobytes().splitlines()))
        rows.append(
            [
                *np.bincount(text, minlength=256)
                @ BYTE_CLASS_TABLE
                / max(len(text), 1),
                *word_masks.take(words, axis=1).sum(axis=1) / n_words,
                len(words),
                len(text) / n_words,
                len(word_counts) / n_words,
                word_counts.max(initial=0) / n_words,
                np.count_nonzero(words[1:] == words[:-1]) / n_words,
                np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
                (len(lines) - len(set(lines))) / max(len(lines), 1),
            ]
        )
    return np.array(rows)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a binary `quality` classifier on a hash sample of at most `max_training_rows` texts.

    Only features and labels are collected to the driver. Null or conflicting labels and labels
    without a matching document are dropped, and duplicate rows count once. If no labels remain,
    the model scores every text 0.5.
    """
    valid_labels = scratch.save(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = hash_sample(
        valid_labels, "doc_id", max_training_rows, valid_labels.count()
    )

    def pack_features(texts: pa.Array) -> list[pa.Array]:
        features = extract_text_features(texts).ravel()
        return [to_binary(features, np.arange(len(texts) + 1) * len(FEATURE_NAMES))]

    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = (
        with_arrow_columns(
            labelled_df, [sanitize_text()], pack_features, "features binary"
        )
        .drop("text")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "features")
        .limit(max_training_rows)
        .toArrow()
    )
    features, _ = from_binary(examples["features"].combine_chunks(), np.float64)
    return fit_additive_model(
        features.reshape(-1, len(FEATURE_NAMES)), examples["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of good quality, and `predicted`, 1 if score >= `threshold`.

    Only `text` is read, and null is treated as an empty string. All rows are preserved, identical
    texts get identical scores, and existing columns with these names are replaced.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.probability(extract_text_features(texts))]

    scored_df = with_arrow_columns(docs, [sanitize_text()], score_batch, "score double")
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows predicted good, unchanged. Keep all if the model never saw both classes."""
    if not model.terms:
        return docs
    scored_df = score_quality(
        docs.select("text", F.struct("*").alias("document")), model, threshold
    )
    return scored_df.filter(F.col("predicted") == 1).select("document.*")
