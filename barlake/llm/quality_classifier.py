"""Text quality from trusted positives and unlabelled text.

Labels of good documents are trusted, and everything else is unlabelled web
text in which good documents are common. The classifier minimises the
non-negative unbiased risk of positive-unlabelled learning,

    prior * loss(positives as good)
    + max(0, loss(unlabelled as poor) - prior * loss(positives as poor)),

with the logistic loss, so scores are probabilities. It is linear in counts
taken over the whole text. Fitting uses bounded samples; scoring covers all
documents in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barlake.llm.shingles import word_bounds, word_hashes

#: At most so many trusted positives and unlabelled documents are used for fitting.
POSITIVE_SAMPLE = 20_000
UNLABELLED_SAMPLE = 40_000
STEPS = 1500
LEARNING_RATE = 0.05
PENALTY = 1e-4
THRESHOLD = 0.7

_CLASSES = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "symbol": b"#*$%&|<>",
    "end": b".!?",
    "exclamation": b"!",
    "pause": b",;:",
    "other": b"@^_=+/\\~`{}[]",
    "line": b"\n",
    "high": range(128, 256),
}
_IN_CLASS = np.zeros((len(_CLASSES), 256))
for _row, _bytes in enumerate(_CLASSES.values()):
    _IN_CLASS[_row, list(_bytes)] = 1


def text_features(text: str | None) -> np.ndarray:
    """Shares and ratios over a whole text, in [0, 1] for the most part."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    shares = _IN_CLASS @ np.bincount(data, minlength=256) / max(len(data), 1)
    starts, ends = word_bounds(data)
    n = len(starts)
    if n:
        hashes = word_hashes(data)
        lengths = ends - starts
        last = data[ends - 1]
        marked = _IN_CLASS[[3, 5]][:, last].mean(axis=1)
        again = np.mean(hashes[1:] == hashes[:-1]) if n > 1 else 0.0
        pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
        repeated = 1 - len(np.unique(pairs)) / len(pairs) if n > 1 else 0.0
        shape = [lengths.mean() / 10, lengths.std() / 10, again, repeated, *marked, np.mean(lengths == 1)]
    else:
        shape = [0.0] * 7
    plain = np.concatenate([shares, shape, [np.log1p(n) / 10, n < 5]])
    return np.concatenate([plain, np.sqrt(np.maximum(plain, 0))])


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``text_features``; ``prior`` is the estimated share of good documents."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def fit_positive_unlabelled(positives: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk by full-batch Adam."""
    center, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = ((np.column_stack([(x - center) / scale, np.ones(len(x))])) for x in (positives, unlabelled))
    w = np.zeros(p.shape[1])
    moment, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        at_p, at_u = 1 / (1 + np.exp(-np.clip(p @ w, -30, 30))), 1 / (1 + np.exp(-np.clip(u @ w, -30, 30)))
        as_good = prior * (p.T @ (at_p - 1)) / len(p)
        as_poor = u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p)
        poor_risk = -np.mean(np.log1p(-at_u + 1e-12)) + prior * np.mean(np.log1p(-at_p + 1e-12))
        gradient = (as_good + as_poor if poor_risk >= 0 else -as_poor) + PENALTY * w
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        w -= LEARNING_RATE * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return QualityModel(w[:-1] / scale, float(w[-1] - (center / scale) @ w[:-1]), prior)


def held_out(doc_id: Column) -> Column:
    """Whether a row's label is kept for testing: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(text.as_py()) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.list_(pa.float64()))], ["id", "positive", "features"])


def fit_quality_model(docs: DataFrame, labels: DataFrame, positive_sample: int = POSITIVE_SAMPLE, unlabelled_sample: int = UNLABELLED_SAMPLE) -> QualityModel:
    """Fit on samples chosen by a hash of the ids, at most so many of each kind.

    ``labels`` needs doc_id and quality (1 is good); held-out rows are not
    read. The class prior is the share of good ones among the labelled rows.
    An id that several rows share gives one row to the fit. Without a good
    labelled document the model has no weights, and all scores are 0.5.
    """
    learn = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    counted = learn.agg(F.avg((F.col("quality") == 1).cast("double")).alias("prior")).first()
    order = F.xxhash64(F.col("doc_id").cast("bigint"), F.lit(5))
    good = learn.where("quality = 1").select(F.col("doc_id").cast("bigint").alias("chosen"), F.lit(True).alias("positive"), order.alias("o"))
    any_text = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("chosen"), F.lit(False).alias("positive"), order.alias("o"))
    chosen = good.distinct().orderBy("o").limit(positive_sample).unionByName(any_text.distinct().orderBy("o").limit(unlabelled_sample)).drop("o")
    rows = (
        docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string"))
        .join(F.broadcast(chosen), F.col("id") == F.col("chosen"))  # at most the two sample sizes
        .select("id", "positive", "text")
        .mapInArrow(_feature_batches, "id bigint, positive boolean, features array<double>")
        .groupBy("id", "positive")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    positive = rows["positive"].to_numpy(zero_copy_only=False).astype(bool)
    features = np.stack(rows["features"].to_numpy()) if len(rows) else np.zeros((0, len(text_features(""))))
    if not positive.any() or positive.all():
        return QualityModel(np.zeros(features.shape[1]), 0.0, 0.5)
    return fit_positive_unlabelled(features[positive], features[~positive], min(max(counted["prior"], 0.01), 0.99))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality_score, the probability that a document is good, to all columns of ``docs``.

    Only the text counts. Null texts score as empty ones. A column of that
    name is replaced.
    """
    rows = docs.drop("quality_score").withColumn("text", F.col("text").cast("string"))
    names, place = rows.columns, rows.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_features(text.as_py()) for text in batch.column(place)]
            scores = model.score(np.stack(features)) if features else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*names, "quality_score"])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("quality_score", DoubleType())]))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches the threshold, with all their columns.

    Without a good labelled document nothing can be judged, and all rows stay.
    """
    model = fit_quality_model(docs, labels)
    if not model.weights.any():
        return docs
    scored = score_quality(docs, model)
    return scored.where(F.col("quality_score") >= threshold).drop("quality_score")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the documents table, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
