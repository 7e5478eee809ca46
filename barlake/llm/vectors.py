"""Vectors as whole numbers: which rows count, and how they reach numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector is there and each of its entries is a finite number."""
    known = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & F.coalesce(known, F.lit(False))


def levels(vector: Column, scale: int, offset: int = 0) -> Column:
    """Each entry ``c`` as the whole number ``floor(scale * c) + offset``."""
    return F.transform(vector, lambda c: (F.floor(c.cast("double") * scale) + offset).cast("bigint"))


def of_common_length(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has the most common length, the longer of two equally common ones.

    Vectors of another length can't be compared with the others. Of each
    length only its row count is gathered, and one length reaches the caller.
    """
    sizes = rows.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n")).where("length > 0")
    common = sizes.orderBy(F.desc("n"), F.desc("length")).first()
    return rows.where(F.size(vector) == (common["length"] if common else 0))


def matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of whole numbers as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
