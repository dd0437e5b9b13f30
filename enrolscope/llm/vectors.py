"""Quantised vectors and their exact inner products, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_vector(vector: Column) -> Column:
    """Whether a vector has components, and none that is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False)) & (F.size(vector) > 0)


def quantised(batch: pa.RecordBatch, column: int, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows whose vectors have equal length, and these vectors with every component x as floor(scale * x)."""
    lists = batch.column(column)
    lengths, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, np.floor(values[starts[rows][:, None] + np.arange(length)] * scale)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of ``a`` and ``b``, whole numbers held as doubles, as 64-bit integers.

    Raises an error if one does not fit 64 bits.
    """
    out = np.empty((len(a), len(b)), np.int64)
    if not out.size:
        return out
    # Sums of products up to this size are exact in doubles.
    most = np.sqrt(2.0**53 / a.shape[1])
    small_a, small_b = np.abs(a).max(1) <= most, np.abs(b).max(1) <= most
    out[np.ix_(small_a, small_b)] = a[small_a] @ b[small_b].T
    whole = lambda rows: np.array([[int(x) for x in row] for row in rows], object).reshape(len(rows), -1)
    for left, right in ((~small_a, np.ones(len(b), bool)), (small_a, ~small_b)):
        if left.any() and right.any():
            exact = whole(a[left]) @ whole(b[right]).T
            if max(abs(exact.max()), abs(exact.min() + 1)) >= 2**63:
                raise OverflowError("an inner product exceeds 64 bits")
            out[np.ix_(left, right)] = exact.astype(np.int64)
    return out
