"""Mixing sources to target weights by repeating documents.

A source whose share is to grow has its documents repeated, one whose share
is to shrink has them left out now and then. Each document's number of copies
is Poisson distributed with its source's repetition rate as the mean: a hash
of the document gives a uniform number, and the distribution is inverted
there. So no task needs to know what others drew, and a lost task repeats its
draws exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import materialize_small

#: Natural shares are raised to this power, which favours small sources.
TEMPERED_EXPONENT = 0.7
#: Larger means are drawn as sums of this one, to keep the tables short.
MEAN_PER_DRAW = 8.0
#: Chances of 0 to 47 copies; with a mean of 8, more have a chance of 1e-20.
TABLE_SIZE = 48


def source_sizes(docs: DataFrame, source: str) -> DataFrame:
    """Characters per source, with one more for each document's end."""
    return docs.groupBy(F.col(source).alias("mix_source")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))


def _cumulative(mean: Column) -> Column:
    """Chances of at most 0, 1, 2, ... copies for a mean."""
    first = F.exp(-mean)
    start = F.struct(F.array(first).alias("upto"), first.alias("chance"))
    steps = F.sequence(F.lit(1), F.lit(TABLE_SIZE - 1))

    def add(state: Column, n: Column) -> Column:
        chance = state["chance"] * mean / n
        return F.struct(F.array_append(state["upto"], F.element_at(state["upto"], -1) + chance).alias("upto"), chance.alias("chance"))

    return F.aggregate(steps, start, add)["upto"]


def repetition_rates(sizes: DataFrame, weights: Mapping[str, float] | None, exponent: float = TEMPERED_EXPONENT) -> DataFrame:
    """Per source: the mean copies of a document that give the source its target share.

    ``weights`` maps sources to shares of the mix's characters, in any unit;
    sources without a weight are left out. Without weights, a source's target
    is its natural share raised to ``exponent``. The mix is about as long as
    the input.
    """
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        given = sizes.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "named string, weight double")
        weighted = sizes.join(given, F.col("mix_source").eqNullSafe(F.col("named"))).drop("named")
    characters = sizes.agg(F.sum("size")).first()[0] or 0.0
    all_weights = weighted.agg(F.sum("weight")).first()[0] or 1.0
    return (
        weighted.withColumn("rate", F.col("weight") / all_weights * characters / F.col("size"))
        .withColumn("draws", F.ceil(F.col("rate") / MEAN_PER_DRAW))
        .where("draws > 0")
        .select("mix_source", "rate", "draws", _cumulative(F.col("rate") / F.col("draws")).alias("upto"))
    )


def _uniform(*parts: Column) -> Column:
    """A number from 0 to 1 that depends on nothing but the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source", seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares.

    ``docs`` needs doc_id, text and the column named by ``source``; all its
    columns are returned, with copy (1, 2, ...) added, in an order shuffled
    across all documents. See ``repetition_rates`` for ``weights``. Rows
    without a source form a source of their own. Rows without an id draw by
    their text; rows equal in id draw alike.
    """
    rates = materialize_small(repetition_rates(materialize_small(source_sizes(docs, source), "source-sizes"), weights), "repetition-rates")
    key = F.coalesce(F.col("document.doc_id").cast("bigint"), F.xxhash64("document.text"))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("draws").cast("int")),
        F.lit(0),
        lambda total, n: total + F.size(F.filter("upto", lambda chance: chance <= _uniform(key, n, F.lit(seed)))),
    )
    copies = (
        docs.drop("copy")
        .select(F.struct("*").alias("document"))
        .join(rates, F.col(f"document.{source}").eqNullSafe(F.col("mix_source")))
        .select("document", drawn.alias("copies"))
        .where("copies > 0")
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64(key, "copy", F.lit(seed + 1)))
    )
    return copies.repartition("place").sortWithinPartitions("place").select("document.*", "copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table mixed to tempered source shares."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
