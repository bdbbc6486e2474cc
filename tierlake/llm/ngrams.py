"""Hashed n-gram features of texts and the linear classifiers built on them."""

from __future__ import annotations

import numpy as np

#: Features of each kind; n-grams that share one are told apart by the rest of the text.
BUCKETS = 1 << 12


def character_grams(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, the feature of the run of bytes that starts at each byte."""
    found, codes = [], np.zeros(len(data), np.uint32)
    for size in range(1, max(sizes) + 1):
        codes = codes[:len(data) - size + 1] * np.uint32(0x01000193) ^ data[size - 1:]
        if size in sizes:
            found.append((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12))
    return found


def word_grams(words: np.ndarray) -> list[np.ndarray]:
    """Features of single words and of pairs of neighbours, from their 64-bit hashes."""
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    return [(grams >> np.uint64(64 - 12)).astype(np.uint32) for grams in (words, pairs * np.uint64(0xD6E8FEB86659FD93))]


def shares(grams: list[np.ndarray]) -> np.ndarray:
    """One text's features: for each kind of n-gram, the share that falls into each bucket."""
    return np.concatenate([np.bincount(kind, minlength=BUCKETS) / max(1, len(kind)) for kind in grams]).astype(np.float32)


def fit_linear(features: np.ndarray, targets: np.ndarray, steps: int = 300, penalty: float = 1e-3
               ) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions for the columns of ``targets`` (1 or -1) over the same rows; weights and biases.

    Features are scaled by the root of their mean share, so that frequent
    n-grams don't drown rare ones; the weights returned undo the scale. Rows of
    the rarer side of a column weigh more.
    """
    rows = features.astype(np.float32)  # the only copy; features may be stored in fewer bits
    scale = 1 / np.sqrt(rows.mean(axis=0) + 1e-5)
    rows *= scale
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows)).mean() or 1.0
    rows /= norms
    positive = (targets > 0).mean(axis=0).clip(1e-6, 1 - 1e-6)
    weight = np.where(targets > 0, 0.5 / positive, 0.5 / (1 - positive)) / len(rows)
    weights, bias = np.zeros((rows.shape[1], targets.shape[1]), np.float32), np.zeros(targets.shape[1], np.float32)
    speed, speed_bias = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        margin = np.clip(targets * (rows @ weights + bias), -30, 30)
        pull = (targets * weight / (1 + np.exp(margin))).astype(np.float32)
        speed = 0.9 * speed + rows.T @ pull - penalty * weights
        speed_bias = 0.9 * speed_bias + pull.sum(axis=0)
        weights, bias = weights + 4 * speed, bias + 4 * speed_bias
    return weights * (scale / norms)[:, None].astype(np.float32), bias


def fit_calibration(margins: np.ndarray, positive: np.ndarray, steps: int = 2000) -> tuple[float, float]:
    """Slope and shift that turn held-out margins into probabilities, by Platt's method."""
    slope, shift = 1.0, 0.0
    n_positive = positive.sum()
    goal = np.where(positive, (n_positive + 1) / (n_positive + 2), 1 / (len(positive) - n_positive + 2))
    spread = margins.std() or 1.0
    scaled = margins / spread
    for _ in range(steps):
        error = goal - 1 / (1 + np.exp(-np.clip(slope * scaled + shift, -30, 30)))
        slope, shift = slope + (error * scaled).mean(), shift + error.mean()
    return slope / spread, shift
