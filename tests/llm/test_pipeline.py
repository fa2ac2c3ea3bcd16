"""End-to-end and per-stage tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_junk_text,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)

CLEAN_TEXTS = {n: prose(n, 200) for n in range(200)}
JUNK_TEXTS = {n: make_junk_text(n) for n in range(200, 240)}
EXACT_COPY, NEAR_COPY = 300, 301
TEXTS = (
    CLEAN_TEXTS
    | JUNK_TEXTS
    | {EXACT_COPY: CLEAN_TEXTS[0], NEAR_COPY: f"{CLEAN_TEXTS[1]} kamito"}
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A corpus of mostly web documents, plus 24 books and duplicates of two of those books."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, "aa", "web" if 24 <= n < 300 else "books")
        for n, text in TEXTS.items()
    ]
    labels = [(n, int(n not in JUNK_TEXTS)) for n in TEXTS]
    make_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, corpus, expected_ids):
    result_rows = corpus_pipeline.run(spark, corpus).collect()
    assert {row.doc_id for row in result_rows if row.source == "books"} == {
        *range(1, 24),
        EXACT_COPY,
    }
    # Damping reduces "web" from 44 blocks to 33. Mixing stops when the exhausted "books" source
    # is next scheduled.
    assert 33 * 4 <= Counter(row.source for row in result_rows)["web"] < 40 * 4
    assert not JUNK_TEXTS.keys() & {row.doc_id for row in result_rows}
    assert all(
        row.lossless and row.token_ids == expected_ids(TEXTS[row.doc_id])
        for row in result_rows
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_does_not_modify_retained_edge_case_rows(spark, corpus, stage):
    docs = make_edge_case_documents(spark)
    result_df = stage(spark, docs, corpus)
    assert result_df.dtypes == docs.dtypes
    assert Counter() < Counter(result_df.collect()) <= Counter(docs.collect())


def test_edge_case_rows_are_encoded_losslessly(spark, corpus):
    encoded_df = corpus_pipeline.encode_tokens(
        spark, make_edge_case_documents(spark), corpus
    )
    assert (
        encoded_df.filter("lossless").count() == make_edge_case_documents(spark).count()
    )


def test_empty_input(spark, tmp_path):
    make_empty_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
