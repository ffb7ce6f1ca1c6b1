"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010)."""

import numpy as np

from bookvalue.llm.arrays import GOLDEN_GAMMA, mix64

_ELEMENT_BATCH_SIZE = 256


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Compute one sample per salt for a non-empty set of 64-bit elements with positive weights.

    The probability that two sets produce the same sample equals their weighted Jaccard similarity.
    """
    min_log_a = np.full(len(salts), np.inf, np.float32)
    samples = np.zeros(len(salts), np.uint64)
    salt_idx = np.arange(len(salts))
    log_weights = np.log(weights, dtype=np.float32)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        r, c, beta = _draw_variates(elements[batch], salts)
        level = np.floor(log_weights[batch] / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        min_idx = log_a.argmin(axis=1)
        is_new_min = log_a[salt_idx, min_idx] < min_log_a
        min_log_a[is_new_min] = log_a[salt_idx, min_idx][is_new_min]
        selected_levels = level[salt_idx, min_idx].astype(np.int64).view(np.uint64)
        samples[is_new_min] = (
            elements[batch][min_idx] + selected_levels * GOLDEN_GAMMA
        )[is_new_min]
    return mix64(samples ^ salts)


def _draw_variates(elements: np.ndarray, salts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Draw two Gamma(2, 1) variates and one uniform variate, deterministic per salt and element."""
    bits = mix64(salts[:, None] ^ elements)
    uniform = (bits.view(np.uint16) + np.float32(0.5)) * np.float32(2**-16)
    r = -np.log(uniform[:, 0::4] * uniform[:, 1::4])
    c = -np.log(uniform[:, 2::4] * uniform[:, 3::4])
    return r, c, (bits * GOLDEN_GAMMA >> 40).astype(np.float32) * np.float32(2**-24)
