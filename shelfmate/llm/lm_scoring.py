"""Score texts with a log-bilinear language model trained on the corpus itself.

Texts are split on ASCII whitespace, A-Z is lowercased, and each text gets one end-of-text token.
All training tokens are counted in a table that grows with the corpus. The most frequent tokens
have their own embeddings. The rest share the RARE_TOKEN embedding and split its probability by
smoothed count, so the model is normalised over all counted tokens plus one unknown token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.llm.arrays import from_binary, lengths_to_offsets, split_words, to_binary
from shelfmate.llm.log_bilinear import END_TOKEN_ID, LogBilinear
from shelfmate.llm.tasks import (
    Batches,
    repartition_round_robin,
    map_batches,
    map_groups,
    sanitize_text,
    with_arrow_columns,
)
from shelfmate.sources import scratch

SMOOTHING = 0.1

# Words are never empty and never contain a space, so these special tokens cannot collide with one.
END_TOKEN, RARE_TOKEN = "", " "
RARE_TOKEN_ID = END_TOKEN_ID + 1

# Counts for this many frequent, short tokens are sent to every task. The rest are joined in.
CARRIED_TOKENS = 400_000
MAX_VOCAB_TOKEN_LENGTH = 64

# Each epoch splits the texts at these fractions and averages the per-task models after each split.
# The small first split aligns the embedding dimensions before tasks train independently for longer.
SYNC_POINTS = (0, 0.2, 1)
PARAMETER_BLOCKS = 16


@dataclass(frozen=True)
class Vocabulary:
    """END_TOKEN, RARE_TOKEN and the most frequent tokens. The first `embedded` have embeddings."""

    tokens: pa.Array
    counts: np.ndarray
    embedded: int

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Tokenize texts and return vocabulary ids, text offsets and out-of-vocabulary words."""
        offsets, codes, unique_words = split_words(pc.ascii_lower(texts))
        vocab_ids = (
            pc.index_in(unique_words, self.tokens)
            .fill_null(RARE_TOKEN_ID)
            .to_numpy()[codes]
        )
        ids_with_end = np.insert(vocab_ids, offsets[1:], END_TOKEN_ID)
        return (
            ids_with_end,
            offsets + np.arange(len(offsets)),
            unique_words.take(codes[vocab_ids == RARE_TOKEN_ID]),
        )

    def model_ids(self, vocab_ids: np.ndarray) -> np.ndarray:
        """Map vocabulary ids to network ids, using RARE_TOKEN_ID for tokens with no embedding."""
        return np.where(vocab_ids < self.embedded, vocab_ids, RARE_TOKEN_ID)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the materialized (token, count) table of all its training tokens."""

    network: LogBilinear
    vocabulary: Vocabulary
    counts: DataFrame
    train_tokens: int
    smoothed_total: float


def fit_language_model(
    docs: DataFrame, embedded: int = 9_216, epochs: int = 1
) -> LanguageModel:
    """Count and train on every token in the `text` column, treating null as an empty text.

    Each task trains a replica on its partition, so results vary slightly with the partitioning.
    """
    texts = docs.select(sanitize_text().alias("text"))
    counts = scratch.save_result(docs.sparkSession, lambda: _token_counts(texts))
    train_tokens, n_distinct = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    smoothed_total = train_tokens + SMOOTHING * (n_distinct + 1)
    vocabulary = _build_vocabulary(counts, embedded)

    smoothed_counts = vocabulary.counts[:embedded] + SMOOTHING
    smoothed_counts[RARE_TOKEN_ID] = max(
        smoothed_total - smoothed_counts.sum() + smoothed_counts[RARE_TOKEN_ID],
        SMOOTHING,
    )
    network = LogBilinear(smoothed_counts / smoothed_counts.sum())
    train_vocab = Vocabulary(
        vocabulary.tokens[:embedded], vocabulary.counts[:embedded], embedded
    )
    for epoch in range(epochs):
        hash_fraction = F.pmod(F.xxhash64(F.lit(epoch), "text"), 2**20) / 2**20
        for sync_round, (low, high) in enumerate(pairwise(SYNC_POINTS)):
            round_texts = texts.filter((hash_fraction >= low) & (hash_fraction < high))
            network = _train_and_average(
                network, train_vocab, round_texts, [epoch, sync_round]
            )
    return LanguageModel(network, vocabulary, counts, train_tokens, smoothed_total)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for every row.

    `score` is the log10 probability of the whole text under the model, and `base_score` is the same
    under the smoothed unigram counts alone. A token is known if it occurred in training. A null or
    empty text has only the end-of-text token. Null ids and duplicate rows are scored normally,
    other columns are ignored, and empty input gives empty output.
    """
    partial_scores = scratch.save(_score_partitions(docs, model))
    rare_tokens = partial_scores.select("row", F.explode("rare_tokens").alias("token"))
    # Rare tokens were infrequent in training. If one is a hot key here, AQE splits the skewed join.
    rare_stats = (
        rare_tokens.join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("rare_gain"),
        )
    )
    base_score = F.col("base_score") + F.zeroifnull("rare_gain")
    score = base_score + F.col("context_gain")
    return partial_scores.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _token_counts(texts: DataFrame) -> DataFrame:
    def count_tokens(batches: Batches) -> Batches:
        for batch in batches:
            _, codes, unique_words = split_words(pc.ascii_lower(batch["text"]))
            counts = np.bincount(codes, minlength=len(unique_words))
            yield pa.record_batch({"token": unique_words, "count": counts})
            yield pa.record_batch({"token": [END_TOKEN], "count": [batch.num_rows]})

    partial_counts = map_batches(texts, count_tokens, "token string, count long")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_vocabulary(counts: DataFrame, embedded: int) -> Vocabulary:
    """Select the most frequent tokens, using a histogram cutoff to avoid sorting the full table."""
    end_token_row = counts.filter(F.col("token") == END_TOKEN).first()
    words = counts.filter(F.octet_length("token").between(1, MAX_VOCAB_TOKEN_LENGTH))
    max_words = max(CARRIED_TOKENS, embedded)
    by_count = words.groupBy("count").agg(F.count("*").alias("words"))
    histogram = by_count.orderBy(F.desc("count")).limit(max_words + 1).toArrow()
    excluded_counts = histogram["count"].to_numpy()[
        histogram["words"].to_numpy().cumsum() > max_words
    ]
    frequent = words.filter(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = pa.concat_arrays(
        [pa.array([END_TOKEN, RARE_TOKEN]), *frequent["token"].chunks]
    )
    vocab_counts = np.append(
        [end_token_row["count"] if end_token_row else 0, 0],
        frequent["count"].to_numpy(),
    )
    return Vocabulary(tokens, vocab_counts, embedded)


def _train_and_average(
    start: LogBilinear, vocabulary: Vocabulary, texts: DataFrame, seed: list[int]
) -> LogBilinear:
    """Train a replica of `start` on each partition and average them, weighted by token count."""
    block_offsets = np.linspace(0, len(start.parameters), PARAMETER_BLOCKS + 1).astype(
        int
    )

    def train_partition(batches: Batches) -> Batches:
        network = LogBilinear(start.unigram, start.parameters.copy())
        grad_sq_sums = np.ones_like(network.parameters)
        n_tokens = 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in batches:
            vocab_ids, offsets, _ = vocabulary.read(batch["text"])
            network.train(vocabulary.model_ids(vocab_ids), offsets, grad_sq_sums, rng)
            n_tokens += len(vocab_ids)
        if n_tokens:
            yield pa.record_batch(
                {
                    "block": np.arange(PARAMETER_BLOCKS, dtype=np.int32),
                    "values": to_binary(network.parameters, block_offsets),
                    "tokens": [n_tokens] * PARAMETER_BLOCKS,
                }
            )

    def average_block(block: int, batches: Batches) -> Batches:
        weighted_sum, n_tokens = 0, 0
        for batch in batches:
            values = from_binary(batch["values"], np.float32)[0].reshape(
                batch.num_rows, -1
            )
            weighted_sum += batch["tokens"].to_numpy() @ values
            n_tokens += batch["tokens"].to_numpy().sum()
        mean = (weighted_sum / n_tokens).astype(np.float32)
        yield pa.record_batch({"block": [block], "values": [mean.tobytes()]})

    replicas = map_batches(
        texts, train_partition, "block int, values binary, tokens long"
    )
    partitioned = repartition_round_robin(replicas, "block", PARAMETER_BLOCKS)
    blocks = map_groups(
        partitioned, "block", average_block, "block long, values binary"
    ).toArrow()
    if not blocks.num_rows:
        return start
    parameters, _ = from_binary(
        blocks.sort_by("block")["values"].combine_chunks(), np.float32
    )
    return LogBilinear(start.unigram, parameters)


def _score_partitions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores, treating `rare_tokens` as unseen because tasks lack their counts."""
    network = model.network
    vocabulary = model.vocabulary
    smoothed_total = model.smoothed_total

    def score_batch(texts: pa.Array) -> list:
        vocab_ids, offsets, rare_tokens = vocabulary.read(texts)
        model_ids = vocabulary.model_ids(vocab_ids)
        counts = vocabulary.counts[vocab_ids]
        context_gains = (
            network.log_probabilities(model_ids, offsets)
            - np.log(network.unigram)[model_ids]
        )
        rare_offsets = pa.array(
            lengths_to_offsets(vocab_ids == RARE_TOKEN_ID)[offsets], pa.int32()
        )
        return [
            np.diff(offsets),
            np.diff(lengths_to_offsets(counts > 0)[offsets]),
            np.add.reduceat(
                np.log10((counts + SMOOTHING) / smoothed_total), offsets[:-1]
            ),
            np.add.reduceat(context_gains, offsets[:-1]) / math.log(10),
            pa.ListArray.from_arrays(rare_offsets, rare_tokens),
        ]

    schema = (
        "n_tokens long, n_known long, base_score double, context_gain double,"
        " rare_tokens array<string>"
    )
    scored = with_arrow_columns(
        docs.select("doc_id", "text"), [sanitize_text()], score_batch, schema
    )
    return scored.drop("text").withColumn("row", F.monotonically_increasing_id())
