"""Rows that hold a usable vector, and their values as a matrix."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def usable_vectors(table: DataFrame, id_column: str, vector_column: str, size: int | None = None) -> DataFrame:
    """(id, vector) of the rows whose vector is not null, not zero, and free of
    null or non-finite components. Vectors of another length than ``size``, by
    default the most common length, cannot be compared and are left out too."""
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0))
    if size is None:
        common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
        size = common["size"] if common else 0
    return rows.where(F.size("vector") == size)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)
