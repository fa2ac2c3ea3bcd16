"""Weighted MinHash via improved consistent weighted sampling (Ioffe, 2010), and weighted Jaccard."""

from __future__ import annotations

import numpy as np

from shelfmate.llm.arrays import splitmix64

# Sample elements in batches of this size so that the working arrays fit in the CPU cache.
ELEMENTS_PER_BATCH = 256


def weighted_jaccard(
    elements_a: np.ndarray,
    weights_a: np.ndarray,
    elements_b: np.ndarray,
    weights_b: np.ndarray,
) -> float:
    """Return the sum of element-wise minimum weights divided by the sum of maximum weights."""
    _, idx_a, idx_b = np.intersect1d(
        elements_a, elements_b, assume_unique=True, return_indices=True
    )
    overlap = np.minimum(weights_a[idx_a], weights_b[idx_b]).sum(dtype=float)
    return overlap / (weights_a.sum(dtype=float) + weights_b.sum(dtype=float) - overlap)


def consistent_weighted_samples(
    elements: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return `num_samples` hashed (element, level) samples of a vector with positive weights.

    For each sample, two vectors collide with probability equal to their weighted Jaccard similarity.
    """
    sample_idx = np.arange(num_samples)
    seeds = splitmix64(sample_idx.astype(np.uint64) + np.uint64(1))
    running_min = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    for start in range(0, len(elements), ELEMENTS_PER_BATCH):
        batch = slice(start, start + ELEMENTS_PER_BATCH)
        step, scale, phase = _random_variates(elements[batch, None] ^ seeds)
        levels = np.floor(np.log(weights[batch, None]) / step + phase)
        log_values = np.log(scale) - step * (levels - phase + 1)
        min_idx = log_values.argmin(axis=0)
        batch_min = log_values[min_idx, sample_idx]
        hashes = splitmix64(elements[batch][min_idx]) + levels[
            min_idx, sample_idx
        ].astype("i8").view("u8")
        samples = np.where(batch_min < running_min, hashes, samples)
        running_min = np.minimum(batch_min, running_min)
    return samples


def band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive samples, salted by position to distinguish the bands."""
    salted_hashes = splitmix64(
        samples ^ splitmix64(np.arange(len(samples), dtype=np.uint64))
    )
    return salted_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def _random_variates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return two Gamma(2, 1) variates and one uniform per key, determined only by the key's row.

    The sum of two exponentials is Gamma(2, 1), and the ratio of either one to the sum is uniform
    and independent of the sum.
    """
    random_words = splitmix64(keys).view(np.uint16).reshape(len(keys), 4, -1)
    uniforms = (
        random_words.swapaxes(0, 1).astype(np.float32, order="C") + 0.5
    ) * 2.0**-16
    logs = np.log(uniforms[:2])
    log_sum = logs[0] + logs[1]
    return -log_sum, -np.log(uniforms[2] * uniforms[3]), logs[0] / log_sum
