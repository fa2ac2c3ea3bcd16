"""Each text operator applied, with production settings, to the Parquet tables in a folder.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `embeddings`
(vec_id, embedding) and `pages` (page_id, url, html). Jobs that learn leave a fold of the documents
out, marked `held_out`, on which they can be judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.llm import (
    bpe,
    exact_dedup,
    language,
    lm_scoring,
    mixing,
    near_dedup,
    pivot_search,
    quality,
    style_tree,
)
from shelfmate.llm.additive_model import AdditiveModel


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan `<data_dir>/<name>.parquet`, a file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of doc_id, as text, leaves this remainder. A null id is not held out."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return remainder.eqNullSafe(fold).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's nearest language, and whether the text is too far from it to be trusted."""
    docs = read_table(spark, data_dir, "documents")
    held = held_out(5, 0)
    identified = language.detect_language(
        docs, language.fit_centroids(docs.filter(~held))
    )
    nearest = F.col("nearest_lang").alias("lang_pred")
    return identified.select(
        "doc_id", held, nearest, "score", "rejected", "accepted_lang"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays of those that have the very same text."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trips(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the bytes they decode to."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.Tokenizer.read(rank_file), id_bytes=4).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place, if it has one, in a training order that damps the large sources."""
    docs = read_table(spark, data_dir, "documents")
    slim = docs.select("doc_id", "source", F.xxhash64("text").alias("text"))
    placed = mixing.schedule_mixture(slim, mixing.compute_damped_weights(docs))
    return placed.select("document.doc_id", "document.source", "*").drop("document")


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """The quality classifier, learned from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(4, 2))
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of being good, and whether that is enough to keep it."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality_model(spark, data_dir))
    return scored.select("doc_id", held_out(4, 2), "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its class of near duplicates, of which one stays."""
    return near_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    scale: int = 64,
    query_every: int = 20,
) -> DataFrame:
    """The k highest inner products of quantised embeddings, for ids divisible by `query_every`."""
    vectors = pivot_search.quantize(read_table(spark, data_dir, "embeddings"), scale)
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return pivot_search.PivotIndex.of(vectors).search(queries, k)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return style_tree.extract_main_text(pages)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under a neural language model and under plain counts."""
    docs = read_table(spark, data_dir, "documents")
    held = held_out(10, 0)
    model = lm_scoring.fit_language_model(docs.filter(~held))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        held,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
