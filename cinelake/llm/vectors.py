"""Tables of embedding vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this would leave the range in which squared distances are exact.
LARGEST = 1 << 28


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """The rows whose vector has components, all of them finite numbers.

    A component that reaches LARGEST when multiplied by `scale` is no
    embedding's and counts as not finite.
    """
    fine: Column = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST / scale), F.lit(False)))
    return rows.filter((F.size(F.coalesce(F.col(vector), F.array())) > 0) & fine)


def scaled_matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row per vector: the floor of each component times `scale`, as whole numbers."""
    if not len(vectors):
        return np.zeros((0, 0), np.int64)
    lengths = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {lengths[:5].tolist()}")
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(vectors), -1)


def smallest_type(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the narrowest signed type that holds them."""
    most = max(int(values.max(initial=0)), -int(values.min(initial=0)) - 1)
    return values.astype(next(t for t in (np.int8, np.int16, np.int32, np.int64) if most <= np.iinfo(t).max))
