"""Embeddings as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_column: str, column: str) -> DataFrame:
    """``(id, vector)`` of rows with an id and a vector of the table's most common length without null, NaN or infinity."""
    rows = rows.select(F.col(id_column).alias("id"), F.col(column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (common.n if common else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """The rows of a list array, all of one length, as a matrix of doubles."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))
