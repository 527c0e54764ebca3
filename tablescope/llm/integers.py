"""Vectors of whole numbers, for exact distances and products in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from tablescope.llm.workspace import ship

ship(__name__)


def whole_components(vector_col: str, scale: int) -> Column:
    """Each component x of a vector as the integer floor(scale * x).

    Null where the vector is null or holds null or non-finite components. Also null where a component is so large
    that products of vectors would leave the whole numbers of double precision: beyond 8,192 for 64 components and
    a scale of 256. Embeddings have a length near one.
    """
    # With |x| <= limit in d components, products stay within 2^48 and squared distances within 2^50.
    limit = F.sqrt(F.lit(2.0**48) / F.size(vector_col))
    sound = F.forall(vector_col, lambda x: F.abs(x.cast("double") * scale) <= limit)
    numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return F.when(F.coalesce(sound, F.lit(False)), numbers)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
