"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The number of negative pivots in the LDL' factorization of ``matrix - shift`` is the number of eigenvalues below the
shift. Such counts at the middle of an interval tell which half an eigenvalue lies in, until the interval holds it
alone. Rayleigh quotient iteration then converges cubically, and counts on both sides of the result certify its number.
The matrix is brought to tridiagonal form first, which changes no count and makes each factorization linear.
"""

from __future__ import annotations

import numpy as np


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy()


def _above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of LDL'."""
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], beside ** 2):
        pivot = d - shifts - b / np.where(pivot == 0, np.finfo(float).tiny ** 0.5, pivot)
        count += pivot > 0
    return count


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Equal eigenvalues get orthogonal vectors of their common space.
    """
    n = len(matrix)
    numbers = np.arange(1, min(count, n) + 1)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not scale:
        return np.zeros(len(numbers)), np.eye(n, len(numbers))
    diagonal, beside = _tridiagonal(matrix)
    near = 64 * np.finfo(float).eps * scale
    low, high = np.full(len(numbers), -scale - near), np.full(len(numbers), scale + near)

    def halve(which: np.ndarray) -> None:
        middle = (low[which] + high[which]) / 2
        upper = _above(diagonal, beside, middle) >= numbers[which]
        low[which], high[which] = np.where(upper, middle, low[which]), np.where(upper, high[which], middle)

    def shared() -> np.ndarray:
        return np.flatnonzero((_above(diagonal, beside, low) - _above(diagonal, beside, high) > 1) & (high - low > near))

    while len(which := shared()):
        halve(which)

    values, vectors = np.zeros(len(numbers)), np.zeros((n, len(numbers)))
    random = np.random.default_rng(0)

    def certified(i: int, value: float) -> bool:
        over, under = _above(diagonal, beside, np.array([value - near, value + near]))
        return over >= numbers[i] > under

    for i in range(len(numbers)):
        known = vectors[:, :i]
        while not certified(i, values[i]) or not vectors[:, i].any():
            shift, x = (low[i] + high[i]) / 2, random.standard_normal(n)
            for turn in range(12):
                x -= known @ (known.T @ x)
                x /= np.linalg.norm(x)
                if turn > 2:
                    shift = x @ matrix @ x
                    if np.linalg.norm(matrix @ x - shift * x) < near / 32:
                        break
                try:
                    x = np.linalg.solve(matrix - shift * np.eye(n), x)
                except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                    x = np.linalg.solve(matrix - (shift + near / 64) * np.eye(n), x)
            x -= known @ (known.T @ x)
            vectors[:, i] = x / np.linalg.norm(x)
            values[i] = vectors[:, i] @ matrix @ vectors[:, i]
            if not certified(i, values[i]):
                if high[i] - low[i] <= near / 64:
                    raise ArithmeticError(f"eigenvalue {i + 1} could not be told from its neighbours")
                halve(np.array([i]))
    return values, vectors
