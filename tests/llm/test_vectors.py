"""Vector codes and whitening against plain numpy on small made-up vectors, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cinelake.llm import bidiagonal, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"  # the last one is a column of its own


def _rows(n=300, width=16, seed=4):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (5, width))
    vectors = (centres[rng.integers(0, 5, n)] + rng.normal(0, 0.05, (n, width))).astype(np.float32).tolist()
    rows = [(3 * k + 1, v, None if k % 7 == 0 else k % 3, "x") for k, v in enumerate(vectors)]
    rows += [(9000 + k, vectors[5], 1, None) for k in range(40)]  # one vector many times
    odd = [None, [], [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [1e30] * width]
    return rows + [(2 * k, v, 1, None) for k, v in enumerate(odd)]


def _kept(rows, scale):
    rows = [r for r in rows if r[1] and all(x is not None and abs(x) < 1e6 for x in r[1])]
    rows.sort(key=lambda r: r[0])
    return rows, np.floor(np.array([r[1] for r in rows], np.float64) * scale).astype(np.int64)


def test_codes_equal_repeated_assignment(spark):
    rows = _rows()
    got = {r.vec_id: (r.code, r.error, r.label_error) for r in vector_codes.code_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    rows, matrix = _kept(rows, 4096)
    codes, errors = [], 0
    for part in np.split(matrix, 8, axis=1):
        book = part[:16]
        for _ in range(6):
            nearest = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            book = np.array([part[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else book[k] for k in range(16)])
        apart = ((part[:, None] - book) ** 2).sum(axis=2)
        codes.append(apart.argmin(axis=1))
        errors = errors + apart.min(axis=1)
    by_label = {k: int(sum(e for r, e in zip(rows, errors) if r[2] == k)) for k in (None, 0, 1, 2)}
    want = {r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(errors[i]), by_label[r[2]]) for i, r in enumerate(rows)}
    assert got == want


def test_the_curve_takes_single_steps():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    along = grid[vector_codes.hilbert_order(grid, bits=3)]
    assert np.abs(np.diff(along, axis=0)).sum(axis=1).max() == 1


def test_few_vectors_and_none(spark):
    rows = [(1, [0.5] * 8, None, None), (2, [0.25] * 8, 3, None)]
    assert {r.code for r in vector_codes.code_report(spark.createDataFrame(rows, SCHEMA)).collect()} == {"00" * 8, "01" * 8}
    assert vector_codes.code_report(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whitening.whitened_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    alone = whitening.whitened_vectors(spark.createDataFrame(rows[:1], SCHEMA)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened) for r in alone] == [(k, 1, 0, None) for k in (1, 2, 3, 4)]


def test_whitening_equals_the_covariance_eigenvectors(spark):
    rows = _rows()
    got = {(r.vec_id, r.component): r for r in whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(40)).collect()}
    rows, matrix = _kept(rows, 256)
    fit = np.unique(matrix, axis=0)
    centred = fit - fit.mean(axis=0)
    covariance = centred.T @ centred / len(fit)
    values, vectors = np.linalg.eigh(covariance)
    assert len(got) == 4 * len(rows)
    for k in range(1, 5):
        want = (matrix - fit.mean(axis=0)) @ vectors[:, -k] / np.sqrt(values[-k])
        found = np.array([got[r[0], k].whitened for r in rows])
        assert np.abs(found * np.sign(found @ want) - want).max() < 1e-9
        assert got[rows[0][0], k].explained == pytest.approx(values[-k] / np.trace(covariance), rel=1e-9)
    assert got[rows[3][0], 1].deviation == int(((len(fit) * matrix[3] - fit.sum(axis=0)) ** 2).sum())
    assert got[rows[0][0], 1].identity_error < 1e-9


@pytest.mark.parametrize("name", ["random", "repeated", "deficient", "diagonal", "zero"])
def test_singular_pairs(name):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    matrix = {
        "random": rng.normal(size=(20, 20)),
        "repeated": turn @ np.diag([5.0] * 8 + [1.0] * 12) @ turn.T,
        "deficient": rng.normal(size=(20, 3)) @ rng.normal(size=(3, 20)),
        "diagonal": np.diag([3.0, 3, 2, 2, 1] + [0.0] * 15),
        "zero": np.zeros((20, 20)),
    }[name]
    diagonal, above, turned = bidiagonal.bidiagonal(matrix)
    squares = bidiagonal.squared_singular_values(diagonal, above)
    vectors = turned @ bidiagonal.right_vectors(diagonal, above, squares[:10])
    size = max(squares[0], 1.0)
    assert np.abs(np.sqrt(squares) - np.linalg.svd(matrix)[1]).max() < 1e-7 * size
    assert np.abs(matrix.T @ matrix @ vectors - vectors * squares[:10]).max() < 1e-12 * size
    assert np.abs(vectors.T @ vectors - np.eye(10)).max() < 1e-12
