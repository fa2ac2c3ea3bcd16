"""Turn raw documents into training tokens: filter, deduplicate, mix and tokenize.

Every stage takes (spark, docs, sf_dir), where `sf_dir` holds the `documents` and `labels` tables.
All stages but the last return a subset of their input rows and preserve the schema, whatever the
column names. Null text is treated as empty, nulls in other columns get no special handling, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.llm import bpe, exact_dedup, mixing, near_dedup, quality, queries
from shelfmate.sources import scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. A no-op unless both classes are labelled."""
    return quality.drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest doc_id, even among identical rows."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest doc_id from each cluster of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources without replacement, downweighting the large ones."""
    return mixing.mix_documents(docs, mixing.compute_damped_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, source, n_tokens, token_ids) and a `lossless` round-trip flag."""
    decoded = bpe.round_trip(docs, bpe.Tokenizer.read())
    lossless = "decoded = CAST(coalesce(text, '') AS BINARY) AS lossless"
    return decoded.selectExpr("doc_id", "source", "n_tokens", "token_ids", lossless)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, checkpointing each stage's output to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpointer = scratch.IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.save(stage(spark, docs, sf_dir))
    return docs
