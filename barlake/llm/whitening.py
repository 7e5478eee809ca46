"""Whitening of embeddings with an exact covariance from bit planes.

Entries are whole numbers. Within a block of rows each dimension is shifted to
start at zero and cut into bit planes, and each plane is packed across the rows
into 64-bit words. The sum of products of two dimensions is then a weighted sum
of the bit counts of their planes ANDed together, which is exact however large
the common offset of the entries is. Sums over all rows are centred as whole
numbers too, so nothing cancels before the eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.vectors import is_finite_vector, levels, matrix, of_common_length
from barlake.session import materialize_small

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
ROWS_PER_BLOCK = 8192
#: Up to so many bit planes, a block's weighted counts fit 64-bit numbers.
SHORT_PLANES = 24
#: A direction with less than this share of the largest variance has none but rounding.
LEAST_VARIANCE = 1e-12

TOTAL = pa.decimal128(38, 0)
TOTALS_SCHEMA = "i int, j int, total decimal(38,0)"


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums and sums of column products of whole-number rows, as Python integers."""
    rows, width = x.shape
    low = x.min(axis=0)
    shifted = (x - low).view(np.uint64)
    planes = max(1, int(shifted.max()).bit_length())
    bits = np.zeros((planes, width, -(-rows // 64) * 64), dtype=np.uint8)
    for plane in range(planes):
        bits[plane, :, :rows] = ((shifted >> np.uint64(plane)) & np.uint64(1)).T
    words = np.packbits(bits, axis=2).view(np.uint64).reshape(planes * width, -1)
    counts = np.zeros((len(words), len(words)), dtype=np.int64)
    for k, word in enumerate(words):
        counts[k, k:] = np.bitwise_count(word & words[k:]).sum(axis=1, dtype=np.int64)
    counts = np.maximum(counts, counts.T).reshape(planes, width, planes, width)
    weights = np.array([1 << plane for plane in range(planes)], dtype=np.int64 if planes <= SHORT_PLANES else object)
    products = np.tensordot(np.tensordot(weights, counts, (0, 0)), weights, (1, 0)).astype(object)
    sums = np.array([sum(int(v) << plane for plane, v in enumerate(column)) for column in np.bitwise_count(words).sum(axis=1, dtype=np.int64).reshape(planes, width).T], dtype=object)
    low = low.astype(object)
    return sums + rows * low, products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's row count (-1, -1), column sums (i, -1) and sums of products (i, j)."""
    rows, sums, products = 0, 0, 0
    for batch in batches:
        x = matrix(batch.column(0))
        for first in range(0, len(x), ROWS_PER_BLOCK):
            block = cross_products(x[first : first + ROWS_PER_BLOCK])
            sums, products = sums + block[0], products + block[1]
        rows += len(x)
    if rows:
        i, j = np.triu_indices(len(sums))
        left = np.concatenate([[-1], np.arange(len(sums)), i]).astype(np.int32)
        right = np.concatenate([[-1], np.full(len(sums), -1), j]).astype(np.int32)
        totals = pa.array([Decimal(int(v)) for v in [rows, *sums, *products[i, j]]], TOTAL)
        yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), totals], ["i", "j", "total"])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: distinct vectors, their column sums, the projection and shares of variance."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: list[float]

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact."""
        small = self.n * max(1, int(np.abs(x).max(initial=0))) < 1 << 61
        return x * self.n - self.sums.astype(np.int64) if small else x.astype(object) * self.n - self.sums

    def project(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n).astype(np.float64) @ self.projection


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit on a table of distinct vectors, its one column ``x``; None if it has no rows.

    Only sums reach the driver: one row for each pair of dimensions.
    """
    totals = distinct.mapInArrow(_scatter, TOTALS_SCHEMA).groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not totals:
        return None
    found = {(row["i"], row["j"]): int(row["total"]) for row in totals}
    n = found[-1, -1]
    width = 1 + max(i for i, _ in found)
    sums = np.array([found[i, -1] for i in range(width)], dtype=object)
    products = np.array([[found[min(i, j), max(i, j)] for j in range(width)] for i in range(width)], dtype=object)
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    used = min(components, int((values > LEAST_VARIANCE * max(values[0], 0)).sum()))
    return Whitening(n, sums, vectors[:, :used] / np.sqrt(values[:used]), (values[:used] / np.trace(covariance)).tolist() if used else [])


def _projector(model: Whitening):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            away = model.deviations(matrix(batch.column(1)))
            short = away.shape[1] * int(np.abs(away).max()) ** 2 < 1 << 63
            squares = ((away if short else away.astype(object)) ** 2).sum(axis=1)
            whitened = model.project(away)
            offsets = pa.array(np.arange(len(whitened) + 1) * whitened.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([Decimal(int(v)) for v in squares], TOTAL), pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))],
                ["vec_id", "deviation", "whitened"],
            )

    return project


def _spread(model: Whitening):
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            whitened = model.project(model.deviations(matrix(batch.column(0))))
            total = total + whitened.T @ whitened
        if np.ndim(total):
            i, j = np.indices(total.shape, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "total"])

    return spread


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at its worst entry."""
    share = F.sum("total") / model.n - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0)
    entries = distinct.mapInArrow(_spread(model), "i int, j int, total double").groupBy("i", "j").agg(F.abs(share).alias("off"))
    return entries.agg(F.max("off")).first()[0] or 0.0


def whiten(rows: DataFrame, scale: int = SCALE, offset: int = OFFSET, components: int = COMPONENTS) -> DataFrame:
    """Whitened vectors: uncorrelated components of variance one, largest first.

    ``rows`` needs vec_id and embedding; other columns are ignored. Each entry
    c counts as ``floor(scale * c) + offset``. Repeated vectors count once in
    the fit, and every row gets its result. Returns vec_id, n (distinct
    vectors), deviation (the squared length of n * x - sum of x, exact),
    whitened and explained (arrays by component) and identity_error. Rows
    whose vector is null, empty, of an unusual length or not finite are left
    out. Directions in which the vectors don't vary can't be scaled to
    variance one, so they give no component.
    """
    usable = rows.where(is_finite_vector(F.col("embedding"))).select(F.col("vec_id").cast("bigint"), levels(F.col("embedding"), scale, offset).alias("x"))
    points = of_common_length(usable, "x")
    distinct = materialize_small(points.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components) or Whitening(0, np.zeros(0), np.zeros((0, 0)), [])
    error = identity_error(distinct, model) if model.n else 0.0
    return points.mapInArrow(_projector(model), "vec_id bigint, deviation decimal(38,0), whitened array<double>").select(
        "vec_id",
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings table whitened, one row for each vector and component.

    The deviation is null where it doesn't fit a long, which takes far more
    than a hundred million distinct vectors.
    """
    whitened = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return whitened.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"),
        "identity_error",
    )
