"""Stored vectors that can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_id(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row for each id, as ``id`` and ``vector``; of several vectors under an id, the smallest counts."""
    return rows.groupBy(F.col(id_col).alias("id")).agg(F.min(vector_col).alias("vector"))


def comparable(rows: DataFrame) -> DataFrame:
    """Rows with an id and a vector of the usual length that is finite, complete and not zero."""
    usual = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") == (usual.n if usual else -1)) & whole & F.exists("vector", lambda x: x != 0))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of a table in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)
