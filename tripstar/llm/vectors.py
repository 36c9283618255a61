"""Embedding vectors as whole numbers, for results that are exact and the same everywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A component x counts as floor(SCALE * x).
SCALE = 256


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is not null and holds neither null nor non-finite components."""
    x = F.col(column)
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(x.isNotNull() & fine)


def width(vectors: DataFrame, column: str = "embedding") -> int:
    """The length of the longest vector; shorter ones count as if zeros followed."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def whole(column: pa.Array, length: int) -> np.ndarray:
    """One row of ``length`` whole numbers for each vector of an Arrow list column."""
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64)
    if (sizes == length).all():
        return values.reshape(len(column), length)
    out = np.zeros((len(column), length), np.int64)
    out[np.arange(length) < sizes[:, None]] = values
    return out
