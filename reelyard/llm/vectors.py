"""Vectors as packed arrays, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """Rows that can be compared: an id, and components that are all finite and not all zero."""
    parts = F.col("embedding")
    fine = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & parts.isNotNull() & F.coalesce(fine, F.lit(False)))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of double precision."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
