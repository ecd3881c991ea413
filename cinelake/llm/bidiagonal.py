"""Singular values and right singular vectors of a small square matrix, to high relative accuracy.

The matrix is reduced to bidiagonal form by Householder reflections.  The
squares of the singular values come from quotient-difference sweeps in their
differential form with shifts, which never subtract nearly equal numbers
except for the shift itself.  Vectors come from twisted factorisations: one
elimination from the top and one from the bottom that meet where the remainder
is smallest.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(np.float64).eps


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """A unit vector v, and a, for which (1 - 2vv') x has the first entry a and no other."""
    length = float(np.linalg.norm(x))
    if not length:
        return np.zeros_like(x), 0.0
    v, first = x.copy(), -length if x[0] >= 0 else length
    v[0] -= first
    return v / np.linalg.norm(v), first


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, entries above it, W) with `matrix` = U B W' for a bidiagonal B and orthogonal U and W."""
    b, n = matrix.astype(np.float64), len(matrix)
    w = np.eye(n)
    diagonal, above = np.zeros(n), np.zeros(max(n - 1, 0))
    for k in range(n):
        v, diagonal[k] = _reflector(b[k:, k])
        b[k:, k + 1 :] -= 2 * np.outer(v, v @ b[k:, k + 1 :])
        if k < n - 1:
            v, above[k] = _reflector(b[k, k + 1 :])
            b[k + 1 :, k + 1 :] -= 2 * np.outer(b[k + 1 :, k + 1 :] @ v, v)
            w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ v, v)
    return diagonal, above, w


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One differential sweep; None if the shift was larger than the smallest square."""
    new_q, new_e, rests = [], [], []
    rest = q[0] - shift
    for here, following in zip(e, q[1:]):
        if rest < 0:
            return None
        rests.append(rest)
        new_q.append(rest + here)
        share = following / new_q[-1] if new_q[-1] else 0.0
        new_e.append(here * share)
        rest = rest * share - shift
    rests.append(rest)
    return None if rest < 0 else ([*new_q, rest], new_e, rests)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squares of a bidiagonal matrix's singular values, largest first."""
    found = []
    waiting = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while waiting:
        q, e, taken = waiting.pop()
        while len(q) > 1:
            loose = [k for k, x in enumerate(e) if x <= EPSILON**2 * (taken + min(q[k], q[k + 1]))]
            if loose:  # the matrix falls into two there
                waiting.append((q[: loose[-1] + 1], e[: loose[-1]], taken))
                q, e = q[loose[-1] + 1 :], e[loose[-1] + 1 :]
                continue
            q, e, rests = _sweep(q, e, 0.0)
            # The inverse squares add up to the inverse rests', so this stays below the smallest square.
            shift = (1 - 8 * EPSILON) / sum(1 / r for r in rests) if min(rests) > 0 else 0.0
            shifted = _sweep(q, e, shift) if taken + shift > taken else None
            if shifted:
                q, e, _ = shifted
                taken += shift
        found.append(taken + q[0])
    return np.array(sorted(found, reverse=True))


def _twisted(diagonal: np.ndarray, above: np.ndarray, square: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top and from the bottom of B'B - square, and what remains if they meet at each place."""
    n, tiny = len(diagonal), max(EPSILON**2 * square, 1e-290)
    safe = lambda x: x if abs(x) > tiny else tiny
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    top, bottom = np.full(n, -square), np.full(n, diagonal[-1] ** 2 - square)
    for k in range(n - 1):
        down[k] = diagonal[k] * above[k] / safe(top[k] + diagonal[k] ** 2)
        top[k + 1] = down[k] * above[k] / safe(diagonal[k]) * top[k] - square
    for k in range(n - 2, -1, -1):
        pivot = safe(above[k] ** 2 + bottom[k + 1])
        up[k] = diagonal[k] * above[k] / pivot
        share = bottom[k + 1] / pivot if above[k] else 1.0
        bottom[k] = share * diagonal[k] ** 2 - square
    return down, up, top + bottom + square


def right_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, one per column, for some of the squared singular values of a bidiagonal matrix.

    Where values (nearly) coincide, twists at other places give the further
    vectors, each made orthogonal to those before it.
    """
    n, size = len(diagonal), np.abs(diagonal)
    above = np.where(np.abs(above) > n * EPSILON * (size[:-1] + size[1:]), above, 0.0)  # the rest is rounding
    found = np.zeros((n, 0))
    for square in squares:
        down, up, remains = _twisted(diagonal, above, square)
        best, most = np.eye(n)[:, 0], -1.0
        for twist in np.argsort(np.abs(remains), kind="stable"):
            if most > 1e-4 and abs(remains[twist]) > 1e-6 * square:
                break  # what follows belongs to other values
            z = np.zeros(n)
            z[twist] = 1.0
            for k in range(twist - 1, -1, -1):
                z[k] = -down[k] * z[k + 1]
            for k in range(twist, n - 1):
                z[k + 1] = -up[k] * z[k]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= found @ (found.T @ z)
            left = float(np.linalg.norm(z))
            if left > most:
                best, most = z / (left or 1.0), left
            if left > 0.5:
                break
        found = np.column_stack((found, best))
    return found
