"""Linear classifiers over hashed character n-grams, small enough to fit on one machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

#: Bytes looked at in one go, so that a very long text needs no large arrays.
BLOCK = 1 << 20


def slots_of(text: bytes, sizes: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """Hash slots (below ``2**bits``) of all n-grams of ``text``, one n-gram per byte position and size (1 to 8)."""
    for begin in range(0, len(text), BLOCK):
        for n in sizes:
            part = np.frombuffer(text[begin : begin + BLOCK + n - 1], np.uint8)
            width = len(part) - n + 1
            if width <= 0:
                continue
            codes = np.full(width, n, np.uint64)
            for j in range(n):
                codes = (codes << np.uint64(8)) | part[j : j + width]
            codes *= np.uint64(0x9E3779B97F4A7C15)
            codes ^= codes >> np.uint64(29)
            codes *= np.uint64(0xBF58476D1CE4E5B9)
            yield codes >> np.uint64(64 - bits)


def fit_logistic(
    rows: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int,
    penalty: float, steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression, by accelerated gradient descent.

    The design matrix is sparse: ``values[i]`` stands at ``(rows[i], features[i])``.
    """
    count = max(1, len(labels))
    norms = np.bincount(rows, values**2, minlength=count)
    rate = 1.0 / (0.25 * (norms.max(initial=0.0) + 1.0) + penalty)
    weights = ahead = np.zeros(width + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, values * ahead[features], minlength=count)[: len(labels)] + ahead[-1]
        error = (1.0 / (1.0 + np.exp(-np.clip(margin, -30, 30))) - labels) / count
        gradient = np.append(np.bincount(features, values * error[rows], minlength=width), error.sum())
        gradient[:-1] += penalty * ahead[:-1]
        moved = ahead - rate * gradient
        ahead = moved + (step - 1) / (step + 2) * (moved - weights)
        weights = moved
    return weights[:-1], float(weights[-1])


def minimise(
    slope: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, steps: int = 60, kept: int = 10, enough: float = 1e-4
) -> np.ndarray:
    """The lowest point of a convex function, whose value and gradient ``slope`` gives, by limited-memory BFGS from zero.

    Stops once the gradient has shrunk to ``enough`` of what it was at first.
    """
    at = np.zeros(width)
    value, gradient = slope(at)
    first, moves = np.linalg.norm(gradient), []
    for _ in range(steps):
        if np.linalg.norm(gradient) <= enough * first:
            break
        way, shares = gradient.copy(), []
        for moved, turned, product in reversed(moves):
            shares.append(moved @ way / product)
            way -= shares[-1] * turned
        way *= moves[-1][2] / (moves[-1][1] @ moves[-1][1]) if moves else 1.0 / max(first, 1e-12)
        for (moved, turned, product), share in zip(moves, reversed(shares)):
            way += (share - turned @ way / product) * moved
        length = 1.0
        while True:
            ahead = at - length * way
            new_value, new_gradient = slope(ahead)
            if new_value <= value - 1e-4 * length * (gradient @ way) or length < 1e-6:
                break
            length /= 2
        moved, turned = ahead - at, new_gradient - gradient
        if moved @ turned > 1e-14:
            moves = [*moves[1 - kept:], (moved, turned, moved @ turned)]
        at, value, gradient = ahead, new_value, new_gradient
    return at
