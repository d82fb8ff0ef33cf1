"""Hashed features of whole texts, computed with numpy inside tasks.

Long texts are worked through in slices, so the temporary arrays stay small
while every byte is counted.
"""

from __future__ import annotations

import numpy as np

SLICE = 1 << 20

_MULTIPLIER = np.uint32(0x9E3779B1)
_STEP = np.uint32(0x01000193)


def ngram_counts(data: bytes, bins: int, longest: int = 3) -> np.ndarray:
    """How often byte n-grams of 1 to ``longest`` bytes fall into each of ``bins`` (a power of two)."""
    counts = np.zeros(bins)
    shift = np.uint32(33 - bins.bit_length())
    for start in range(0, len(data), SLICE):
        size = min(SLICE + longest - 1, len(data) - start)
        part = np.frombuffer(data, np.uint8, size, start).astype(np.uint32)
        key = part
        for n in range(1, longest + 1):
            if n > 1:
                key = key[:-1] * _STEP + part[n - 1 :]
            hashed = ((key[:SLICE] + np.uint32(n)) * _MULTIPLIER) >> shift
            counts += np.bincount(hashed, minlength=bins)
    return counts


def ngram_profile(data: bytes, bins: int, longest: int = 3) -> np.ndarray:
    """Square-rooted n-gram frequencies of unit length (all zero for an empty text)."""
    profile = np.sqrt(ngram_counts(data, bins, longest))
    length = np.sqrt(profile @ profile)
    return (profile / length if length else profile).astype(np.float32)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weight: np.ndarray | None = None,
    epochs: int = 12,
    batch: int = 64,
    rate: float = 0.5,
    penalty: float = 1e-5,
    seed: int = 7,
) -> np.ndarray:
    """Logistic regressions for the 0/1 columns of ``targets``; returns weights with the bias last.

    Mini-batch gradient steps with a rate per coordinate (AdaGrad).
    """
    rows, width = features.shape
    weights = np.zeros((width + 1, targets.shape[1]), np.float32)
    squares = np.full_like(weights, 1e-6)
    importance = np.ones(rows, np.float32) if sample_weight is None else sample_weight.astype(np.float32)
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        shuffled = order.permutation(rows)
        for first in range(0, rows, batch):
            take = shuffled[first : first + batch]
            x = features[take]
            error = (sigmoid(x @ weights[:-1] + weights[-1]) - targets[take]) * importance[take, None]
            gradient = np.vstack([x.T @ error, error.sum(0)]) / len(take) + penalty * weights
            squares += gradient * gradient
            weights -= rate * gradient / np.sqrt(squares)
    return weights


def calibrate(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw log-odds into calibrated ones (Platt scaling)."""
    targets = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = sigmoid(slope * raw + offset)
        spread = p * (1 - p)
        gradient = np.array([((p - targets) * raw).sum(), (p - targets).sum()])
        hessian = np.array([[(spread * raw * raw).sum(), (spread * raw).sum()], [(spread * raw).sum(), spread.sum()]])
        step = np.linalg.solve(hessian + 1e-2 * np.eye(2), gradient)
        slope, offset = slope - np.clip(step[0], -1, 1), offset - np.clip(step[1], -1, 1)
    return float(slope), float(offset)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
