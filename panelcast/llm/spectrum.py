"""Leading eigenpairs of a small symmetric matrix by spectrum slicing.

The signs of the pivots of an LDL' factorisation of A - sI tell how many eigenvalues lie
below s. Halving intervals by such counts encloses the k-th largest eigenvalue alone;
Rayleigh quotient iteration then finds it with its vector in a few steps, and the
enclosing counts prove that it is the k-th.
"""

from __future__ import annotations

import numpy as np

_ALPHA = (1 + 17**0.5) / 8
_EPS = np.finfo(float).eps


def count_below(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues less than ``shift``: the negative part of the inertia of matrix - shift I.

    Pivots are the largest entry of what is left to factor: one on the diagonal, or a
    two by two block around one beside it, which always has one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    negative = 0
    while len(a):
        size = np.abs(a)
        on = int(np.argmax(size.diagonal()))
        r, s = divmod(int(np.argmax(size)), len(a))
        if size[r, s] == 0:
            break
        if size[on, on] >= _ALPHA * size[r, s]:
            pivot = [on]
            negative += int(a[on, on] < 0)
        else:
            pivot = [r, s]
            negative += 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return negative


def _enclose(a: np.ndarray, k: int, low: float, high: float, least: float) -> tuple[float, float]:
    """An interval that holds the k-th largest eigenvalue and no other, or is narrower than ``least``."""
    n = len(a)
    above_low, above_high = n - count_below(a, low), n - count_below(a, high)
    while above_low - above_high > 1 and high - low > least:
        middle = (low + high) / 2
        above = n - count_below(a, middle)
        if above >= k:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return low, high


def _refine(a: np.ndarray, shift: float, known: np.ndarray, rng: np.random.Generator, fixed: bool) -> tuple[float, np.ndarray]:
    """Inverse iteration from ``shift``, then by Rayleigh quotients unless ``fixed``, at right angles to the known vectors."""
    def clean(v):
        for _ in range(2):
            v = v - known @ (known.T @ v)
            v = v / np.linalg.norm(v)
        return v

    x, value, scale = clean(rng.standard_normal(len(a))), shift, np.abs(a).max()
    best = (np.inf, shift, x)
    for step in range(30):
        try:
            x = clean(np.linalg.solve(a - value * np.eye(len(a)), x))
        except np.linalg.LinAlgError:
            value += 4 * _EPS * scale
            continue
        rayleigh = float(x @ a @ x)
        left = float(np.linalg.norm(a @ x - rayleigh * x))
        if step > 3 and left >= best[0] / 2:
            break
        best = min(best, (left, rayleigh, x), key=lambda b: b[0])
        value = shift if fixed or step < 2 else rayleigh
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues in falling order and their unit vectors as columns.

    For a matrix without negative eigenvalues, such as a covariance. Those that rounding
    can't tell from 0 are left out, so there may be fewer. A vector's largest entry is
    positive. Equal eigenvalues get any orthonormal vectors of their space.
    """
    n = len(matrix)
    trace = float(np.trace(matrix)) if n else 0.0
    values, vectors = [], np.empty((n, 0))
    if not trace > 0:
        return np.array(values), vectors
    a, rng = matrix / trace, np.random.default_rng(0)
    floor, top = n * 8 * _EPS, 1 + n * 8 * _EPS
    for k in range(1, min(count, n - count_below(a, floor)) + 1):
        low, high = _enclose(a, k, floor, top, 64 * _EPS)
        slack = n * 8 * _EPS
        while True:
            alone = high - low > 64 * _EPS
            value, vector = _refine(a, (low + high) / 2, vectors, rng, fixed=not alone)
            if low - slack <= value <= high + slack or not alone:
                break
            middle = (low + high) / 2  # it went to a neighbour: start from nearer by
            low, high = (middle, high) if n - count_below(a, middle) >= k else (low, middle)
        values.append(value * trace)
        vectors = np.c_[vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])]
    return np.array(values), vectors
