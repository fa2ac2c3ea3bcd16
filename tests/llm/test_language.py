"""Tests for language identification on synthetic languages and held-out documents."""

import numpy as np
import pytest

from shelfmate.llm import language, queries
from tests.comparing import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)

LABELLED_TEXTS = [
    (prose(seed, 10 + 3 * seed, lang), lang) for lang in SYLLABLES for seed in range(30)
]


@pytest.fixture(scope="module")
def labelled(spark):
    invalid_rows = [(None, "aa"), ("123", "digits"), ("some words", None)]
    return make_df(spark, "text string, lang string", LABELLED_TEXTS + invalid_rows)


@pytest.fixture(scope="module")
def centroids(labelled):
    return language.fit_centroids(labelled)


def test_each_language_has_multiple_unit_norm_centroids(centroids):
    assert set(centroids.languages) == set(SYLLABLES)
    assert all(centroids.languages.count(lang) > 1 for lang in SYLLABLES)
    np.testing.assert_allclose(np.linalg.norm(centroids.vectors, axis=0), 1, 1e-4)


def test_detects_known_languages_and_rejects_unknown_ones(spark, centroids):
    texts = [*(prose(99, 30, lang).upper() for lang in SYLLABLES), "совсем другой язык"]
    predictions = (
        language.detect_language(make_documents(spark, texts), centroids)
        .sort("doc_id")
        .collect()
    )
    assert [row.accepted_lang for row in predictions] == [*SYLLABLES, "und"]
    assert predictions[-1].rejected and predictions[-1].nearest_lang in SYLLABLES


def test_detection_uses_full_text_not_just_prefix(spark, centroids):
    text = f"{prose(1, 150, 'aa')} {prose(2, 30_000, 'bb')}"
    assert (
        language.detect_language(make_documents(spark, [text]), centroids)
        .first()
        .nearest_lang
        == "bb"
    )


def test_sample_limit_applies_to_clustering_but_not_idf(labelled, centroids):
    sampled = language.fit_centroids(labelled.repartition(5), texts_per_language=1)
    assert sampled.languages == sorted(SYLLABLES)
    np.testing.assert_array_equal(sampled.idf, centroids.idf)


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    predictions = language.detect_language(docs, language.fit_centroids(docs)).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in predictions if row.nearest_lang == "und"} == {
        5,
        6,
        7,
        8,
    }
    assert all(0 <= row.score <= 1 and row.rank == "mine" for row in predictions)


def test_empty_training_set_and_empty_input(spark):
    untrained = language.fit_centroids(make_empty_documents(spark))
    assert language.detect_language(make_empty_documents(spark), untrained).isEmpty()
    prediction = language.detect_language(
        make_documents(spark, ["words"]), untrained
    ).first()
    assert (prediction.nearest_lang, prediction.score) == ("und", 0)


def test_held_out_accuracy(spark, medium_shop):
    predictions_df = queries.document_languages(spark, medium_shop).filter("held_out")
    eval_df = predictions_df.join(
        queries.read_table(spark, medium_shop, "documents"), "doc_id"
    )
    assert eval_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
