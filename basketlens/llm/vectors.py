"""Vectors as arrays of whole numbers, so that distances and products are exact and reruns agree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this size count as this size.  Sums over 512 components then stay exact.
LARGEST = (1 << 21) - 1


def whole_numbers(vector: str, scale: int) -> Column:
    """floor(scale * x) of each component x, between -LARGEST and LARGEST."""
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    return F.transform(F.col(vector), whole)


def with_finite_vector(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` without those whose vector is null or holds a null, NaN or infinite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    return rows.where(F.col(vector).isNotNull() & F.forall(F.col(vector), finite))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """One row of whole numbers per vector; shorter vectors are filled with zeros up to the longest or ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(vectors.offsets.to_numpy())
    width = int(lengths.max(initial=0)) if width is None else width
    if len(flat) == len(vectors) * width and (lengths == width).all():
        return flat.reshape(len(vectors), width).astype(np.float64)
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(vectors)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out
