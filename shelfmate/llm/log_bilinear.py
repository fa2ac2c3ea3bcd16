"""A log-bilinear language model trained with noise-contrastive estimation (Mnih and Teh, 2012).

Each context token's embedding is multiplied by a position matrix, and the results are summed into
a predicted vector. A token's score is the dot product of that vector and its output embedding,
plus its log unigram probability. The softmax is class-factored (Goodman, 2001), so exact
normalisation takes two small matrix products instead of one over the whole vocabulary.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import imul

import numpy as np

from shelfmate.llm.arrays import lengths_to_offsets, run_offsets

# End-of-text token, also used to pad the context at the start of a text.
END_TOKEN_ID = 0
CONTEXT_TOKENS = 2
EMBEDDING_DIM = 12
CLASS_SIZE = 96

# Each group of same-class tokens shares its noise samples, so scoring reduces to matrix products.
NOISE_SAMPLES = 8
GROUP_TOKENS = 16
GROUPS_PER_STEP = 256
LEARNING_RATE = 0.1
SCORING_BATCH_SIZE = 2_048

# exp(score) fits in float32 up to this magnitude. Beyond it, use float64 and subtract the maximum.
MAX_SAFE_EXPONENT = 80


class LogBilinear:
    """A log-bilinear model over the tokens in `unigram`, with consecutive ids grouped into classes.

    `parameters` is a single flat vector so that models can be averaged.
    """

    def __init__(
        self, unigram: np.ndarray, parameters: np.ndarray | None = None
    ) -> None:
        self.unigram = unigram
        by_class = np.pad(unigram, (0, -len(unigram) % CLASS_SIZE)).reshape(
            -1, CLASS_SIZE
        )
        self._size = by_class.size
        self._classes = len(by_class)
        self._cumulative = np.append(0, by_class.cumsum())
        class_probs = by_class.sum(axis=1, keepdims=True)
        self._priors = np.append(by_class / class_probs, class_probs).astype(np.float32)
        self._shapes = [
            (self._size, EMBEDDING_DIM),
            (CONTEXT_TOKENS * EMBEDDING_DIM, EMBEDDING_DIM),
            (self._size + self._classes, EMBEDDING_DIM),
        ]
        self.parameters = self._initial() if parameters is None else parameters

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the normalised ln P(token | context) for each token id in concatenated texts."""
        inputs, positions, outputs = self._tables(self.parameters)
        projections = inputs @ positions.reshape(
            CONTEXT_TOKENS, EMBEDDING_DIM, EMBEDDING_DIM
        )
        contexts, (classes, ids_in_class) = _build_contexts(ids, offsets), np.divmod(
            ids, CLASS_SIZE
        )
        rows = slice(self._size, None)
        log_probs = _log_softmax(
            projections, contexts, outputs[rows], self._priors[rows], classes
        )

        order = np.argsort(classes.astype(np.uint16), kind="stable")
        for start, end in pairwise(run_offsets(classes[order])):
            indices = order[start:end]
            class_start = classes[indices[0]] * CLASS_SIZE
            rows = slice(class_start, class_start + CLASS_SIZE)
            log_probs[indices] += _log_softmax(
                projections,
                contexts.take(indices, 0),
                outputs[rows],
                self._priors[rows],
                ids_in_class[indices],
            )
        return log_probs

    def train(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        grad_sq_sums: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad pass over the tokens, adding the squared gradients to `grad_sq_sums`."""
        contexts = _build_contexts(ids, offsets)
        buffer = np.empty_like(grad_sq_sums)
        groups = _group_by_class(ids // CLASS_SIZE, rng)
        for start in range(0, len(groups), GROUPS_PER_STEP):
            indices = groups[start : start + GROUPS_PER_STEP]
            gradient = self._gradient(
                contexts.take(indices, 0), ids[indices], indices >= 0, rng
            )
            grad_sq_sums += np.square(gradient, out=buffer)
            gradient /= np.sqrt(grad_sq_sums, out=buffer)
            gradient *= LEARNING_RATE
            self.parameters += gradient

    def _gradient(
        self,
        contexts: np.ndarray,
        ids: np.ndarray,
        valid_mask: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient for target classes and tokens vs unigram noise."""
        inputs, positions, outputs = self._tables(self.parameters)
        gradient = np.zeros_like(self.parameters)
        grad_inputs, grad_positions, grad_outputs = self._tables(gradient)
        context_vectors = inputs.take(contexts, 0).reshape(ids.size, -1)
        predicted = (context_vectors @ positions).reshape(*ids.shape, EMBEDDING_DIM)
        grad_predicted = np.zeros_like(predicted)

        classes = ids[:, :1] // CLASS_SIZE
        noise_classes = self._draw(0 * classes, self._size, rng) // CLASS_SIZE
        noise_ids = self._draw(classes * CLASS_SIZE, CLASS_SIZE, rng)
        class_rows = np.broadcast_to(self._size + classes, ids.shape)
        for target_rows, noise_rows in (
            (class_rows, self._size + noise_classes),
            (ids, noise_ids),
        ):
            target_vectors = outputs.take(target_rows, 0)
            noise_vectors = outputs.take(noise_rows, 0)
            target_scores = np.einsum("gtd,gtd->gt", predicted, target_vectors)
            target_error = ((1 - _nce_data_probability(target_scores)) * valid_mask)[
                ..., None
            ]
            noise_error = (
                _nce_data_probability(predicted @ noise_vectors.mT)
                * valid_mask[..., None]
            )
            grad_predicted += (
                target_error * target_vectors - noise_error @ noise_vectors
            )
            _scatter_add_rows(grad_outputs, target_rows, target_error * predicted)
            _scatter_add_rows(grad_outputs, noise_rows, -(noise_error.mT @ predicted))

        grad_predicted = grad_predicted.reshape(ids.size, EMBEDDING_DIM)
        grad_positions += context_vectors.T @ grad_predicted
        _scatter_add_rows(grad_inputs, contexts, grad_predicted @ positions.T)
        return gradient

    def _draw(
        self, start_ids: np.ndarray, width: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample unigram noise tokens for each group from ids in [start_id, start_id + width)."""
        low = self._cumulative[start_ids]
        high = self._cumulative[start_ids + width]
        quantiles = low + (high - low) * rng.random((len(start_ids), NOISE_SAMPLES))
        return (
            np.minimum(
                np.searchsorted(self._cumulative, quantiles, "right"), start_ids + width
            )
            - 1
        )

    def _tables(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into views: input embeddings, position matrices, output embeddings."""
        offsets = lengths_to_offsets([rows * columns for rows, columns in self._shapes])
        return [
            vector[a:b].reshape(shape)
            for (a, b), shape in zip(pairwise(offsets), self._shapes)
        ]

    def _initial(self) -> np.ndarray:
        """Return initial parameters: random inputs and zero outputs, which give the unigram model."""
        parameters = np.zeros(
            sum(rows * columns for rows, columns in self._shapes), np.float32
        )
        inputs, positions, _ = self._tables(parameters)
        inputs += np.random.default_rng(0).normal(0, 0.1, inputs.shape)
        positions += (
            np.tile(np.eye(EMBEDDING_DIM), (CONTEXT_TOKENS, 1)) / CONTEXT_TOKENS
        )
        return parameters


def _log_softmax(
    projections: np.ndarray,
    contexts: np.ndarray,
    outputs: np.ndarray,
    priors: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return ln P(target | context) for each context, where `targets` indexes into `outputs`.

    `projections[p, t]` is the contribution of token t at position p to the predicted vector.
    exp(score) is therefore a product of one factor per position, computed once per distinct token.
    """
    scores, row_indices = [], []
    for projection, context_ids in zip(projections, contexts.T):
        present = np.bincount(context_ids, minlength=len(projection)) > 0
        scores.append(projection[present] @ outputs.T)
        row_indices.append(lengths_to_offsets(present)[context_ids])
    if (
        sum(max(logits.max(initial=0), -logits.min(initial=0)) for logits in scores)
        > MAX_SAFE_EXPONENT
    ):
        scores = [
            logits.astype(float) - logits.max(axis=1, keepdims=True)
            for logits in scores
        ]
    factors = [np.exp(logits, out=logits) for logits in scores]

    log_probs = np.log(priors[targets]).astype(float)
    for start in range(0, len(targets), SCORING_BATCH_SIZE):
        batch = slice(start, start + SCORING_BATCH_SIZE)
        exp_scores = reduce(
            imul,
            (factor.take(rows[batch], 0) for factor, rows in zip(factors, row_indices)),
        )
        target_exp_scores = exp_scores[np.arange(len(exp_scores)), targets[batch]]
        log_probs[batch] += np.log(target_exp_scores) - np.log(exp_scores @ priors)
    return log_probs


def _nce_data_probability(scores: np.ndarray) -> np.ndarray:
    """Return P(data | score). The score's unigram term cancels because the noise is also unigram."""
    return 0.5 + 0.5 * np.tanh((scores - np.float32(np.log(NOISE_SAMPLES))) / 2)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add `values` into `table[rows]`, using complex64 views to add two floats at a time.

    The views also keep `add.at` on its fast path, which it would skip for an unpickled dtype.
    """
    flat_indices = rows.reshape(-1, 1) * (EMBEDDING_DIM // 2) + np.arange(
        EMBEDDING_DIM // 2
    )
    np.add.at(
        table.ravel().view(np.complex64),
        flat_indices.ravel(),
        values.ravel().view(np.complex64),
    )


def _build_contexts(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    previous, columns = ids, []
    for _ in range(CONTEXT_TOKENS):
        previous = np.roll(previous, 1)
        previous[offsets[:-1]] = END_TOKEN_ID
        columns.append(previous)
    return np.column_stack(columns)


def _group_by_class(classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return all token indices in shuffled rows of a single class each, padded with -1."""
    shuffled = rng.permutation(len(classes))
    order = shuffled[np.argsort(classes[shuffled].astype(np.uint16), kind="stable")]
    indices_by_class = np.split(order, run_offsets(classes[order])[1:-1])
    padded = [
        np.append(indices, np.full(-len(indices) % GROUP_TOKENS, -1))
        for indices in indices_by_class
    ]
    groups = np.concatenate(padded).reshape(-1, GROUP_TOKENS)
    return groups[rng.permutation(len(groups))]
