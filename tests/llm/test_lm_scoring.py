"""Tests for log-bilinear model training, normalisation and scoring of held-out texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfmate.llm import lm_scoring, queries
from shelfmate.llm.lm_scoring import fit_language_model, score_texts
from shelfmate.llm.log_bilinear import CLASS_SIZE, END_TOKEN_ID, LogBilinear
from tests.comparing import assert_rows_equal, run_query
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
)

COUNT_SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score"]


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def expected_count_scores(training_texts, rows):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)

    def score_tokens(doc_tokens):
        base_score = sum(
            math.log10((counts[token] + 0.1) / total) for token in doc_tokens
        )
        return len(doc_tokens), sum(token in counts for token in doc_tokens), base_score

    return [(doc_id, *score_tokens(tokens(text))) for doc_id, text, *_ in rows]


@pytest.fixture(scope="module")
def counting_model():
    """A model trained on sequences in which token n + 1 always follows token n."""
    model = LogBilinear(np.full(250, 1 / 250))
    rng = np.random.default_rng(0)
    ids = np.tile(np.arange(250), 2_000)
    model.train(ids, np.array([0, len(ids)]), np.ones_like(model.parameters), rng)
    return model


def predict_next_token_probabilities(model, context):
    sequences = np.array([[*context, token] for token in range(len(model.unigram))])
    log_probs = model.log_probabilities(
        sequences.ravel(), np.arange(0, sequences.size + 1, sequences.shape[1])
    )
    return np.exp(log_probs.reshape(sequences.shape)[:, -1])


def test_untrained_model_matches_unigram_distribution():
    unigram = np.arange(1, 201) / 20_100
    np.testing.assert_allclose(
        predict_next_token_probabilities(LogBilinear(unigram), [3, 4]), unigram, 1e-5
    )


@pytest.mark.parametrize("context", [[], [7], [200, 3]])
def test_probabilities_sum_to_one(counting_model, context):
    assert predict_next_token_probabilities(
        counting_model, context
    ).sum() == pytest.approx(1, abs=1e-5)


def reference_log_probabilities(model, ids):
    """Yield per-token log probabilities in float64, using class and within-class softmaxes."""
    inputs, positions, outputs = model._tables(model.parameters.astype(float))
    priors = model.unigram.reshape(-1, CLASS_SIZE)
    embeddings_by_class = outputs[: priors.size].reshape(*priors.shape, -1)
    for last, second_last, token in zip(
        [END_TOKEN_ID, *ids], [END_TOKEN_ID, END_TOKEN_ID, *ids], ids
    ):
        context_vector = np.append(inputs[last], inputs[second_last]) @ positions
        class_id, offset = divmod(token, CLASS_SIZE)
        class_logits = outputs[priors.size :] @ context_vector + np.log(
            priors.sum(axis=1)
        )
        token_logits = embeddings_by_class[class_id] @ context_vector + np.log(
            priors[class_id]
        )
        log_normaliser = np.logaddexp.reduce(class_logits) + np.logaddexp.reduce(
            token_logits
        )
        yield class_logits[class_id] + token_logits[offset] - log_normaliser


@pytest.mark.parametrize(
    "spread", [0.3, 1.5], ids=["small scores", "scores beyond 32 bits"]
)
def test_log_probabilities_match_reference_softmax(spread):
    rng = np.random.default_rng(0)
    model = LogBilinear(rng.dirichlet(np.ones(2 * CLASS_SIZE)))
    model.parameters[:] = rng.normal(0, spread, len(model.parameters))
    ids = rng.integers(2 * CLASS_SIZE, size=5_000)
    offsets = np.array([0, 1, 40, 5_000])
    sequences = np.split(ids, offsets[1:-1])
    expected = [
        value for seq in sequences for value in reference_log_probabilities(model, seq)
    ]
    np.testing.assert_allclose(
        model.log_probabilities(ids, offsets), expected, atol=1e-3
    )


@pytest.mark.parametrize("token", [10, 96, 240])
def test_noise_contrastive_training_learns_the_next_token(counting_model, token):
    probs = predict_next_token_probabilities(counting_model, [token - 2, token - 1])
    assert probs.argmax() == token and probs[token] > 0.5


def test_word_order_affects_model_score_but_not_unigram_score(spark):
    model = fit_language_model(
        make_documents(spark, [f"one two three four {n}" for n in range(9_000)])
    )
    scored_df = score_texts(
        make_documents(spark, ["ONE two three four", "four three two one"]), model
    )
    ordered_row, reversed_row = scored_df.sort("doc_id").collect()
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert ordered_row.score > reversed_row.score + 1


def test_edge_case_rows_with_most_counts_looked_up_by_join(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "CARRIED_TOKENS", 20)
    docs = make_edge_case_documents(spark)
    scored_df = score_texts(
        docs, fit_language_model(docs.where("source = 'web'"), embedded=10)
    )
    training_texts = [text for _, text, _, source in EDGE_CASE_ROWS if source == "web"]
    assert_rows_equal(
        scored_df.select(*COUNT_SCORE_COLUMNS),
        expected_count_scores(training_texts, EDGE_CASE_ROWS),
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_empty_training_set_and_empty_input(spark):
    untrained = fit_language_model(make_empty_documents(spark))
    assert score_texts(make_empty_documents(spark), untrained).isEmpty()
    scored_df = score_texts(make_documents(spark, ["a b"]), untrained)
    assert_rows_equal(scored_df.select(*COUNT_SCORE_COLUMNS), [(0, 3, 0, 0.0)])


def test_held_out_likelihood_exceeds_unigram_baseline(spark, medium_shop):
    rows = run_query(medium_shop, "SELECT doc_id, text FROM documents")
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    scored_df = queries.document_likelihoods(spark, medium_shop)
    assert_rows_equal(
        scored_df.select(*COUNT_SCORE_COLUMNS),
        expected_count_scores(training_texts, rows),
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    assert set(held_out_pdf.train_tokens) == {
        sum(len(tokens(text)) for text in training_texts)
    }
    assert held_out_pdf.score.sum() > 0.98 * held_out_pdf.base_score.sum()
