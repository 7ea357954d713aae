"""Embeddings as vectors of whole numbers, whose sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantised(vectors: DataFrame, steps: int) -> DataFrame:
    """Replace ``embedding`` by ``point``: floor(``steps`` * x) of each component x, as long.

    Rows whose embedding is null, empty or of another length than most, or
    holds null or non-finite numbers, are dropped.  Other columns stay.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    rows = rows.where(F.coalesce(sound, F.lit(False)) & (F.size("embedding") > 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    point = F.transform("embedding", lambda x: F.floor(x * steps)).alias("point")
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0)).select(*(c for c in vectors.columns if c not in ("embedding", "point")), point)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of numbers for each list in ``column``; all lists have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)
