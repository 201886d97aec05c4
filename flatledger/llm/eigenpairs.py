"""Largest eigenpairs of a symmetric matrix by contour integration (FEAST).

The integral of (zI - A)^-1 along a contour in the complex plane projects onto the
eigenvectors whose eigenvalues lie inside.  A quadrature with a few points, each a
linear solve, filters a random subspace; Rayleigh-Ritz extracts eigenpairs from what
is left; repeating this sharpens them.  Counting the negative pivots of A - sI
(Sylvester's law of inertia) tells how many eigenvalues lie below s, so the interval
can be chosen in a gap, and no eigenvalue inside it can be missed.
"""

from __future__ import annotations

import numpy as np

#: Quadrature points on the upper half of the contour; the lower half mirrors them.
POINTS = 8


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of `a`."""
    a = a.astype(float).copy()
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            a[i + 1 :] -= np.outer(v, (2 / size) * (v @ a[i + 1 :]))
            a[:, i + 1 :] -= np.outer(a[:, i + 1 :] @ v, (2 / size) * v)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def count_above(form: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Eigenvalues above `shift`: positive pivots of the shifted tridiagonal matrix."""
    tiny, pivot, count = np.finfo(float).tiny, 1.0, 0
    for diagonal, off in zip(form[0], np.append(0.0, form[1])):
        pivot = diagonal - shift - off / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        count += pivot > 0
    return count


def locate(form: tuple[np.ndarray, np.ndarray], rank: int, low: float, high: float) -> float:
    """The eigenvalue of a rank from the top, by halving an interval that holds it."""
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(form, middle) >= rank else (low, middle)
    return (low + high) / 2


def filtered(a: np.ndarray, y: np.ndarray, low: float, high: float) -> np.ndarray:
    """The subspace `y`, projected onto eigenvectors with eigenvalues from `low` to `high`."""
    centre, radius = (low + high) / 2, (high - low) / 2
    out = np.zeros_like(y)
    for x, weight in zip(*np.polynomial.legendre.leggauss(POINTS)):
        turn = np.exp(1j * np.pi / 2 * (1 - x))
        solved = np.linalg.solve((centre + radius * turn) * np.eye(len(a)) - a, y)
        out += weight / 2 * (radius * turn * solved).real
    return out


def largest_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer if the matrix has fewer beyond rounding error.
    """
    n = len(a)
    bound = float(np.abs(a).sum(axis=1).max(initial=0.0))
    form = tridiagonal(a)
    k = min(k, count_above(form, n * np.finfo(float).eps * bound)) if bound else 0
    if not k:
        return np.zeros(0), np.zeros((n, 0))
    near = [locate(form, rank, -bound, 1.01 * bound) for rank in range(1, min(n, k + 5) + 1)]
    gaps = [x - y for x, y in zip(near[k - 1 :], [*near[k:], -bound] if len(near) == n else near[k:])]
    cut = k - 1 + int(np.argmax(gaps))
    low, high = near[cut] - gaps[cut - k + 1] / 2, near[0] + max(near[0] - near[cut], bound * 1e-3)
    inside = count_above(form, low)
    size = min(n, 2 * inside + 4)
    rng = np.random.default_rng(1)
    while True:
        y = rng.standard_normal((n, size))
        for _ in range(20):
            q, _ = np.linalg.qr(filtered(a, y, low, high))
            values, small = np.linalg.eigh(q.T @ a @ q)
            y = q @ small
            found = np.flatnonzero(values > low)[::-1]
            error = np.abs(a @ y[:, found] - y[:, found] * values[found]).max(initial=0.0)
            if len(found) == inside and error <= 20 * np.finfo(float).eps * bound:
                return values[found][:k], y[:, found][:, :k]
        if size == n:
            raise ArithmeticError(f"{inside} eigenvalues lie above {low}, but {len(found)} were found")
        size = min(n, 2 * size)
