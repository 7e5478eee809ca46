"""Feature preparation: frequency-ranked indexes, one-hot encodings, feature
arrays and repeatable splits.

Indexes are built as DataFrames rather than driver-side label lists: counts
come from a map-side combined ``groupBy``; the ranking then runs over one row
per distinct value (tickers or the three direction labels) and is joined back
onto the rows. Encodings are arrays of doubles (what ``vector_to_array`` would
give from MLlib's vectors), so downstream SQL and Parquet can read them.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.split import split_label
from barlake.session import materialize_small

DIRECTION_TRAIN_FRACTION = 0.7
REGRESSION_TRAIN_FRACTION = 0.75


def frequency_index(df: DataFrame, col: str, index_col: str, count_col: str = "n") -> DataFrame:
    """One row per distinct non-NULL value of ``col`` with its row count and
    its index: rank from 0 by count descending, ties by value ascending.

    This is the ordering MLlib's ``StringIndexer(stringOrderType="frequencyDesc")``
    uses. The values are dealt to tasks by range, ranked there, and moved up by
    the number of values in earlier ranges, so no task ranks them all.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    order = [F.desc(count_col), F.asc(col)]
    dealt = materialize_small(counts.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "value_counts")
    ranges = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))  # one row per task
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return dealt.join(offsets, "_range").select(col, count_col, (F.col("_before") + rank).cast("double").alias(index_col))


def one_hot(index: DataFrame, index_col: str, size_col: str, out_col: str) -> DataFrame:
    """Encode ``index_col`` in ``size - 1`` slots; the last index is all zeros.

    ``size_col`` holds the number of distinct values k; slot i is 1.0 when the
    index is i. k = 1 gives an empty array. The array is put together from
    runs of equal numbers, which costs far less than a condition for each slot.
    """
    slots, at = (F.col(size_col) - 1).cast("int"), F.col(index_col).cast("int")
    zeros, one = F.lit(0.0), F.lit(1.0)
    runs = F.array_repeat(zeros, at), F.array_repeat(one, (at < slots).cast("int")), F.array_repeat(zeros, F.greatest(slots - at - 1, F.lit(0)))
    return index.withColumn(out_col, F.concat(*runs))


def ticker_encodings(sma: DataFrame) -> DataFrame:
    """Per ticker of the moving-average table: n, ticker_index and ticker_encoded."""
    idx = frequency_index(sma, "ticker", "ticker_index")
    return one_hot(idx.withColumn("_k", F.lit(idx.count())), "ticker_index", "_k", "ticker_encoded").drop("_k")


def with_ticker_vector(sma: DataFrame) -> DataFrame:
    """Attach ticker_index and ticker_vector, its one-hot encoding as a sparse vector.

    Only the index is joined: one short row per ticker, written out first so
    the planner broadcasts it by its real size. A vector holds one number,
    however many tickers there are.
    """
    idx = frequency_index(sma, "ticker", "ticker_index").select("ticker", "ticker_index")
    idx = materialize_small(idx, "ticker_index")
    encoder = OneHotEncoder(inputCol="ticker_index", outputCol="ticker_vector").fit(idx)
    return encoder.transform(sma.join(idx, "ticker", "inner"))


def with_ticker_encoding(sma: DataFrame) -> DataFrame:
    """Attach ticker_index and ticker_encoded to every moving-average row.

    The k-wide array is written out from the sparse vector in one step, last
    of all, so it is neither put together from parts nor shipped through a join.
    """
    encoded = with_ticker_vector(sma)
    return encoded.withColumn("ticker_encoded", vector_to_array("ticker_vector")).drop("ticker_vector")


def sma_formula_features(sma: DataFrame) -> DataFrame:
    """``close ~ sma + ticker``: features = [sma, one-hot slots...], label = close.

    The moving average joins the ticker's sparse vector before that becomes an array.
    """
    assembler = VectorAssembler(inputCols=["sma", "ticker_vector"], outputCol="_features", handleInvalid="keep")
    return assembler.transform(with_ticker_vector(sma)).select(
        "date",
        "ticker",
        vector_to_array("_features").alias("features"),
        F.col("close").alias("label"),
    )


def direction_features(labelled: DataFrame) -> DataFrame:
    """Classifier input: [open, high, low, close] (NaN kept) and the direction label.

    Rows with a NULL price are left out (a vector cannot hold NULL).
    """
    priced = labelled.where(
        F.col("open").isNotNull()
        & F.col("high").isNotNull()
        & F.col("low").isNotNull()
        & F.col("close").isNotNull()
    )
    return priced.select(
        "ticker",
        "date",
        F.array("open", "high", "low", "close").alias("features"),
        F.col("direction").alias("label"),
    )


def direction_index(labelled: DataFrame) -> DataFrame:
    """Direction labels indexed by descending frequency, ties alphabetical, from 0."""
    return frequency_index(labelled, "direction", "direction_index").select(
        "direction", "n", "direction_index"
    )


def index_to_label(indexed: DataFrame, index: DataFrame, index_col: str, label_col: str, out_col: str) -> DataFrame:
    """Map an index column back to its label through an index table."""
    mapping = index.select(F.col(index_col).alias("_idx"), F.col(label_col).alias(out_col))
    return indexed.join(mapping, indexed[index_col] == mapping["_idx"], "left").drop("_idx")


def with_split(df: DataFrame, seed: int, train_fraction: float, keys=("ticker", "date")) -> DataFrame:
    """Add ``split`` ('train' / 'test') from a hash of the seed and the row key."""
    return df.withColumn("split", split_label(seed, keys, train_fraction))


def sparse_formula_features(sma: DataFrame) -> DataFrame:
    """``close ~ sma + ticker`` with each row's features as positions and values.

    Position 0 holds the moving average and position 1 + i the ticker with
    index i; the last ticker has no position. So a row's size does not depend
    on the number of tickers.
    """
    index = materialize_small(frequency_index(sma, "ticker", "ticker_index").select("ticker", F.col("ticker_index").cast("int")), "ticker_index")
    size = F.lit(index.count())
    last = F.col("ticker_index") == size - 1
    zero, one = F.lit(0), F.lit(1.0)
    return sma.join(index, "ticker").select(
        "date",
        "ticker",
        F.col("close").alias("label"),
        size.cast("int").alias("size"),
        F.when(last, F.array(zero)).otherwise(F.array(zero, F.col("ticker_index") + 1)).alias("indices"),
        F.when(last, F.array("sma")).otherwise(F.array(F.col("sma"), one)).alias("values"),
    )
