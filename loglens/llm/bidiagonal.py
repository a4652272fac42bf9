"""Singular values and right singular vectors of a triangular matrix by the qd method.

Householder reflections make the matrix bidiagonal; differential quotient-difference steps with shifts find
all its singular values to high relative accuracy; a twisted factorisation then gives each wanted vector.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and the orthogonal P with matrix = Q B P^T for some orthogonal Q."""
    a, n = matrix.astype(float).copy(), len(matrix)
    right = np.eye(n)
    for k in range(n):
        for rows in (True, False):  # clear the column below the diagonal, then the row beyond the upper diagonal
            x = a[k:, k] if rows else a[k, k + 1 :]
            norm = np.linalg.norm(x)
            if len(x) < 2 or norm == 0:
                continue
            v = x.copy()
            v[0] += np.copysign(norm, x[0])
            v /= np.linalg.norm(v)
            if rows:
                a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
            else:
                a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
                right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float] | None:
    """One differential qd step; None if the shift exceeds the smallest value. Also returns the least pivot."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    least = d
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        if new_q[i] == 0:
            return None
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    if d < 0:
        return None
    new_q[-1] = d
    return new_q, new_e, least


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of all singular values of an upper bidiagonal matrix, falling."""
    size = max(np.abs(diagonal).max(initial=0.0), np.abs(upper).max(initial=0.0))
    if size == 0:
        return np.zeros(len(diagonal))
    # a zero on the diagonal would end the recurrence; it is raised to far below rounding error
    q = np.maximum((diagonal / size) ** 2, _EPS**4)
    blocks, found = [(q, (upper / size) ** 2, 0.0)], []
    while blocks:
        q, e, shifted = blocks.pop()
        guess = 0.0
        while len(q) > 1:
            small = np.flatnonzero(e <= _EPS**2 * (q[1:] + shifted))
            if len(small):
                cut = int(small[-1]) + 1
                blocks.append((q[:cut], e[: cut - 1], shifted))
                q, e, guess = q[cut:], e[cut:], 0.0
                continue
            step = _qd_step(q, e, guess)
            while step is None and guess > _EPS * shifted:
                guess /= 4
                step = _qd_step(q, e, guess)
            if step is None:
                guess = 0.0
                step = _qd_step(np.maximum(q, _EPS**4), e, 0.0)
            q, e, least = step
            shifted += guess
            guess = max(least, 0.0) * 0.98 if e[-1] < 0.25 * (q[-1] + shifted) else 0.0
        found.append(q[0] + shifted)
    return np.sort(found)[::-1] * size**2


def _twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Per twist index r, the unit vector along the solution of (B^T B - value) z = e_r."""
    n, q, e, across = len(diagonal), diagonal**2, upper**2, diagonal[:-1] * upper
    tiny = _EPS**2 * max(q.max(), value)
    s, p = np.empty(n), np.empty(n)
    down, up = np.empty(n), np.empty(n)
    s[0], p[-1] = -value, q[-1] - value
    for i in range(n - 1):
        pivot = s[i] + q[i]
        down[i] = pivot if abs(pivot) > tiny else tiny
        s[i + 1] = e[i] * s[i] / down[i] - value
    for i in range(n - 2, -1, -1):
        pivot = e[i] + p[i + 1]
        up[i] = pivot if abs(pivot) > tiny else tiny
        p[i] = p[i + 1] * q[i] / up[i] - value
    vectors = np.eye(n)
    for r in range(n):
        for i in range(r - 1, -1, -1):
            vectors[r, i] = -across[i] / down[i] * vectors[r, i + 1]
        for i in range(r, n - 1):
            vectors[r, i + 1] = -across[i] / up[i] * vectors[r, i]
        vectors[r] /= np.linalg.norm(vectors[r])
    return vectors


def leading_directions(triangle: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, falling, and the right singular vectors of the first `wanted`, as columns.

    Where values lie so close that their vectors coincide, other twist indices give further directions.
    """
    diagonal, upper, right = bidiagonalise(triangle)
    values = squared_singular_values(diagonal, upper)
    if values[0] == 0:
        return values, np.eye(len(values))[:, :wanted]
    bidiagonal = np.diag(diagonal) + np.diag(upper, 1)
    found = np.zeros((0, len(diagonal)))
    for value in values[:wanted]:
        candidates = _twisted_vectors(diagonal, upper, value)
        for _ in range(2):
            candidates = candidates - candidates @ found.T @ found
            size = np.linalg.norm(candidates, axis=1)
            candidates = candidates[size > 1e-6] / size[size > 1e-6, None]
        residual = np.linalg.norm(candidates @ bidiagonal.T @ bidiagonal - value * candidates, axis=1)
        found = np.vstack([found, candidates[residual.argmin()]])
    return values, right @ found.T
