"""Leading eigenvectors of a symmetric matrix: Householder reduction to
tridiagonal form, bisection by Sturm counts, inverse iteration.

The matrix has one row per vector dimension, so it is small however many
vectors it was computed from.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and the unit normals of the reflections that lead there."""
    a = np.array(matrix, float)
    normals = []
    for k in range(len(a) - 2):
        column = a[k + 1 :, k].copy()
        length = np.linalg.norm(column)
        normal = np.zeros_like(column)
        if np.any(column[1:]):
            normal = column / length
            normal[0] += np.copysign(1.0, column[0])
            normal /= np.linalg.norm(normal)
            inner = a[k + 1 :, k + 1 :]
            image = inner @ normal
            image -= (normal @ image) * normal
            inner -= 2 * (np.outer(normal, image) + np.outer(image, normal))
            a[k + 1, k] = -np.copysign(length, column[0])
        normals.append(normal)
    return np.diag(a).copy(), np.diag(a, -1).copy(), normals


def _counts_below(diagonal: np.ndarray, side: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each limit: the negative terms of its Sturm sequence."""
    tiny = np.finfo(float).tiny * max(1.0, (side**2).max(initial=0))
    term, below = np.inf, 0
    for value, edge in zip(diagonal, np.r_[0, side]):
        term = value - limits - edge**2 / term
        # A vanishing term counts as negative, here and for the term after it.
        term = np.where(np.abs(term) < tiny, -tiny, term)
        below = below + (term < 0)
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    around = np.abs(np.r_[side, 0]) + np.abs(np.r_[0, side])
    ranks = len(diagonal) - 1 - np.arange(count)
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max() * (1 + _EPS) + np.finfo(float).tiny)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = _counts_below(diagonal, side, middle) <= ranks
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, side: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; a vanishing pivot counts as ``tiny``."""
    n, x = len(diagonal), right.copy()
    main, upper, second = diagonal.copy(), np.r_[side, 0.0], np.zeros(n)
    for i in range(n - 1):
        below, following, after = side[i], main[i + 1], upper[i + 1]
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i], main[i + 1], upper[i], upper[i + 1], second[i] = below, upper[i] - factor * following, following, -factor * after, after
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            main[i] = main[i] if abs(main[i]) > tiny else tiny
            factor = below / main[i]
            main[i + 1], x[i + 1] = following - factor * upper[i], x[i + 1] - factor * x[i]
    main[-1] = main[-1] if abs(main[-1]) > tiny else tiny
    for i in range(n - 1, -1, -1):
        later = upper[i] * x[i + 1] if i + 1 < n else 0.0
        later += second[i] * x[i + 2] if i + 2 < n else 0.0
        x[i] = (x[i] - later) / main[i]
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Vectors of eigenvalues that lie close together are made orthogonal to each
    other. Signs are fixed: the entry of largest size is positive.
    """
    diagonal, side, normals = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, side, count)
    size = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0)
    tiny = max(_EPS * size, np.finfo(float).tiny)
    vectors = np.empty((len(diagonal), count))
    start, cluster = np.random.default_rng(0), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * size:
            cluster = i
        vector = start.standard_normal(len(diagonal))
        for _ in range(4):
            vector = _solve(diagonal - value, side, vector / np.linalg.norm(vector), tiny)
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= vectors[:, cluster:i] @ (vectors[:, cluster:i].T @ vector)
        vectors[:, i] = vector / np.linalg.norm(vector)
    for k in range(len(normals) - 1, -1, -1):
        vectors[k + 1 :] -= 2 * np.outer(normals[k], normals[k] @ vectors[k + 1 :])
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(count)])
