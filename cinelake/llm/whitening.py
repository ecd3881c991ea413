"""Whiten embeddings: project them on their main directions, each scaled to unit variance.

Directions and variances come from the centred vectors themselves, never from
a covariance matrix, whose squaring would lose half of the digits.  Every task
reduces its rows, block by block, to one triangular factor (QR), factors are
reduced in groups in the same way until one is left, and its singular values
and vectors are those of all rows (see `bidiagonal`).

Components are read as whole numbers (the floor of SCALE times each), so that
counts, sums and deviations are exact.  The directions are fitted on distinct
vectors: copies don't weigh more.  Rows without a usable vector are left out
(see `whole_vectors`).  A direction in which the vectors don't differ has no
scale, and its `whitened` is NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.steps import stored
from cinelake.llm.bidiagonal import EPSILON, bidiagonal, right_vectors, squared_singular_values
from cinelake.llm.vectors import scaled_matrix, whole_vectors

SCALE = 256
COMPONENTS = 4
#: Rows that one step of the reduction takes in.
BLOCK = 4096
#: Triangular factors that one task reduces to one.
FACTORS = 32
_WIDTHS = (np.int8, np.int16, np.int32, np.int64)


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: `n` distinct vectors with these sums, main directions (columns) and their variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whitened(self, matrix: np.ndarray) -> np.ndarray:
        """A column per direction; NaN where the vectors don't differ."""
        scale = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return (matrix - self.sums / self.n) @ self.directions / scale

    def deviations(self, matrix: np.ndarray) -> list[int | None]:
        """Exact sums of the squares of n * x - sums; None where no long holds them."""
        apart = self.n * matrix - self.sums
        if float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] < 2**62:
            return (apart * apart).sum(axis=1).tolist()
        wide = (apart.astype(object) ** 2).sum(axis=1)
        return [x if x < 2**63 else None for x in wide]


def _packed(matrix: np.ndarray) -> list[bytes]:
    """Each row in the narrowest type that holds it, so that equal vectors are equal bytes."""
    most = np.maximum(matrix.max(axis=1), -matrix.min(axis=1) - 1)
    width = np.searchsorted([np.iinfo(t).max for t in _WIDTHS], most)
    rows: list[bytes] = [b""] * len(matrix)
    for k in np.unique(width):
        for row, data in zip(np.flatnonzero(width == k), matrix[width == k].astype(_WIDTHS[k])):
            rows[row] = data.tobytes()
    return rows


def _unpacked(rows: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors of packed rows, in any order."""
    sizes = pc.binary_length(rows).to_numpy()
    found = []
    for size in np.unique(sizes):
        alike = rows.filter(pa.array(sizes == size)).to_pylist()
        kind = next(t for t in _WIDTHS if np.dtype(t).itemsize * dimensions == size)
        found.append(np.frombuffer(b"".join(alike), kind).reshape(-1, dimensions).astype(np.int64))
    return np.concatenate(found) if found else np.zeros((0, dimensions), np.int64)


def distinct_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(dimensions, packed): every distinct scaled vector once."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = scaled_matrix(batch.column("vector"), scale)
            if len(matrix):
                dimensions = pa.array(np.full(len(matrix), matrix.shape[1], np.int32))
                yield pa.RecordBatch.from_arrays([dimensions, pa.array(_packed(matrix), pa.binary())], ["dimensions", "packed"])

    return vectors.select("vector").mapInArrow(pack, "dimensions int, packed binary").distinct()


def _summed(vectors: DataFrame, dimensions: int, size: int, measure) -> np.ndarray:
    """The sum of `measure(matrix)`, an array of `size` numbers, over all batches; one array per task is aggregated."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(_unpacked(b.column("packed"), dimensions)) for b in batches), start=measure(np.zeros((0, dimensions), np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["cell", "total"])

    kind = "long" if measure(np.zeros((0, dimensions), np.int64)).dtype == np.int64 else "double"
    sums = vectors.select("packed").mapInArrow(add_up, f"cell long, total {kind}").groupBy("cell").agg(F.sum("total").alias("total"))
    return sums.orderBy("cell").toArrow().column("total").to_numpy()


def triangular_factor(vectors: DataFrame, means: np.ndarray) -> np.ndarray:
    """The square triangular R of the QR decomposition of all centred rows."""
    dimensions = len(means)

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, dimensions))
        for block in blocks:
            factor = np.linalg.qr(np.concatenate((factor, block)), mode="r")
        if len(factor):
            yield pa.RecordBatch.from_arrays([pa.array([factor.tobytes()], pa.binary())], ["factor"])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.column("packed").slice(k, BLOCK) for b in batches for k in range(0, b.num_rows, BLOCK))
        return reduced(_unpacked(p, dimensions) - means for p in parts)

    def reduce_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.frombuffer(f.as_py(), np.float64).reshape(-1, dimensions) for b in batches for f in b.column("factor"))

    factors = stored(vectors.select("packed").mapInArrow(reduce_rows, "factor binary"), "factors")
    while (held := factors.count()) > 1:
        tasks = -(-held // FACTORS)
        factors = stored(factors.repartition(tasks).mapInArrow(reduce_factors, "factor binary"), "factors")
    factor = np.frombuffer(factors.first()["factor"], np.float64).reshape(-1, dimensions)
    return np.concatenate((factor, np.zeros((dimensions - len(factor), dimensions))))


def fitted(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of a table of distinct vectors, or None for an empty one."""
    first = vectors.first()
    if first is None:
        return None
    dimensions = first["dimensions"]
    counted = _summed(vectors, dimensions, dimensions + 1, lambda m: np.concatenate(([len(m)], m.sum(axis=0))))
    n, sums = int(counted[0]), counted[1:]
    factor = triangular_factor(vectors, sums / n)
    diagonal, above, turned = bidiagonal(factor)
    squares = squared_singular_values(diagonal, above)
    main = squares[:components]
    directions = turned @ right_vectors(diagonal, above, main)
    variances = np.where(main > (EPSILON * dimensions) ** 2 * max(squares[0], (sums / n) @ (sums / n)), main, 0.0) / n
    return Whitening(n, sums, directions, variances, float((factor**2).sum()) / n)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float | None:
    """How far the covariance of the whitened distinct vectors is from the identity: the largest difference."""
    used = int((whitening.variances > 0).sum())
    if not used:
        return None

    def moments(matrix: np.ndarray) -> np.ndarray:
        w = whitening.whitened(matrix)[:, :used]
        return np.concatenate((w.sum(axis=0), (w.T @ w).ravel()))

    total = _summed(vectors, len(whitening.sums), used + used * used, moments) / whitening.n
    means = total[:used]
    return float(np.abs(total[used:].reshape(used, used) - np.outer(means, means) - np.eye(used)).max())


def whitened_vectors(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Per kept row of (vec_id, embedding) and main direction: its whitened coordinate, with figures on the fit.

    `n` distinct vectors were fitted.  `deviation` is the exact sum over
    dimensions of (n * x - sum)^2, NULL where no long holds it.  `explained` is
    the direction's share of the variance.
    """
    rows = whole_vectors(embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")), "vector", scale)
    distinct = stored(distinct_vectors(rows, scale), "distinct-vectors")
    whitening = fitted(distinct, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if whitening is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, whitening)
    kept = len(whitening.variances)
    shares = whitening.variances / whitening.total_variance if whitening.total_variance else np.full(kept, np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = scaled_matrix(batch.column("vector"), scale)
            if not len(matrix):
                continue
            each = pa.array(np.repeat(np.arange(len(matrix)), kept))
            columns = [
                batch.column("vec_id").take(each),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(matrix))),
                pa.array(np.full(len(each), whitening.n)),
                pa.array(whitening.deviations(matrix), pa.int64()).take(each),
                pa.array(whitening.whitened(matrix).ravel(), from_pandas=True),
                pa.array(np.tile(shares, len(matrix)), from_pandas=True),
                pa.array([error] * len(each), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.replace(",", "").split()[::2])

    return rows.mapInArrow(project, schema)
