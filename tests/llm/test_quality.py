"""Tests for the additive model and the quality classifier built on it."""

import numpy as np
import pyarrow as pa
import pytest

from shelfmate.llm import quality, queries
from shelfmate.llm.additive_model import fit_additive_model
from tests.comparing import assert_rows_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_unchanged_rows,
    make_documents,
    make_junk_text,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [prose(n) if n % 3 else make_junk_text(n) for n in range(90)]
    )
    labels = make_df(spark, LABEL_SCHEMA, [(n, min(n % 3, 1)) for n in range(90)])
    return quality.fit_quality_model(docs, labels)


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (3_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def accuracy(fitted_model):
        return np.mean(
            (fitted_model.probability(features[2_000:]) > 0.5) == labels[2_000:]
        )

    training_data = features[:2_000], labels[:2_000]
    main_effects_model, pairwise_model = (
        fit_additive_model(*training_data, pairs=n) for n in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(main_effects_model) < 0.6 and accuracy(pairwise_model) > 0.9


def test_single_term_learns_non_monotonic_function():
    features = np.linspace(-2, 2, 500)[:, None]
    fitted_model = fit_additive_model(features, (abs(features[:, 0]) < 1).astype(float))
    assert fitted_model.probability(np.array([[-9], [0], [9]])).round().tolist() == [
        0,
        1,
        0,
    ]


def test_text_features_match_hand_computed_values():
    features = quality.extract_text_features(pa.array(["", "GO GO 42\nGO GO 42"]))
    actual = dict(zip(quality.FEATURE_NAMES, features[1], strict=True))
    expected = {
        "upper_case": 8 / 17,
        "digits": 4 / 17,
        "shouted_words": 4 / 6,
        "distinct_words": 2 / 6,
        "stuttered_words": 2 / 6,
        "repeated_triples": 1 / 6,
        "repeated_lines": 1 / 2,
    }
    assert not features[0].any() and expected.items() <= actual.items()


def test_drops_low_quality_text_even_with_clean_prefix(spark, model):
    junk_with_clean_prefix = " ".join(
        [prose(500), *(make_junk_text(n) for n in range(501, 700, 2))]
    )
    docs = make_documents(
        spark,
        [prose(100), make_junk_text(100), make_junk_text(101), junk_with_clean_prefix],
    )
    assert_rows_equal(quality.drop_low_quality(docs, model).select("doc_id"), [(0,)])


def test_training_ignores_invalid_labels_and_limits_sample_size(spark):
    docs = make_documents(spark, map(prose, range(6)))
    labels = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 0),
        (99, 0),
    ]
    for max_samples, n_used in [(10, 3), (2, 2)]:
        fitted_model = quality.fit_quality_model(
            docs.union(docs), make_df(spark, LABEL_SCHEMA, labels), max_samples
        )
        assert fitted_model.intercept == pytest.approx(np.log(n_used + 1))


def test_edge_case_rows(spark, model):
    predictions = quality.score_quality(
        make_edge_case_documents(spark), model
    ).collect()
    scores = {row.text: row.score for row in predictions}
    assert len(predictions) == len(EDGE_CASE_ROWS) and scores[None] == scores[""]
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.7) for row in predictions
    )
    high_quality_rows = [row for row in EDGE_CASE_ROWS if scores[row[1]] >= 0.7]
    assert_unchanged_rows(
        quality.drop_low_quality(make_edge_case_documents(spark), model),
        high_quality_rows,
    )


def test_untrained_model_keeps_all_documents(spark):
    untrained = quality.fit_quality_model(
        make_empty_documents(spark), make_df(spark, LABEL_SCHEMA, [])
    )
    docs = make_documents(spark, [make_junk_text(1)])
    assert quality.score_quality(docs, untrained).first().score == 0.5
    assert quality.drop_low_quality(docs, untrained).count() == 1
    assert quality.score_quality(make_empty_documents(spark), untrained).isEmpty()


def test_held_out_accuracy(spark, medium_shop):
    predictions_df = queries.document_quality(spark, medium_shop).filter("held_out")
    eval_df = predictions_df.join(
        queries.read_table(spark, medium_shop, "labels"), "doc_id"
    )
    assert eval_df.selectExpr("avg(int(quality = predicted))").first()[0] >= 0.97
