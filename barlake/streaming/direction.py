"""UP / DOWN / UNCHANGED labels kept correct while bars stream in, possibly
out of date order.

A bar's label depends on the previous bar of its ticker, so a late bar also
changes the label of its successor. Three tables under one folder are the
state, and every micro-batch updates them with ordinary joins and windows:

* ``bars``: the distinct bars of each batch with their number of copies,
  partitioned by month;
* ``month_ends``: the last bar of every ticker and month (``UpsertLog``);
* ``labels``: the previous close of every distinct bar (``UpsertLog``).

A batch reads back only the months it touched and, for each of its tickers,
the next month with bars. Within a ticker and month a window finds the
previous bar; the first bar of a month takes it from ``month_ends``. So a
ticker's history is never in one task. Writing a batch replaces what an
earlier attempt of it wrote, so a replay after a failure counts nothing twice.

Identical bars are adjacent in series order: all but the first follow a copy
of themselves. They are counted here and only written out on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.bars import BAR_COLUMNS, BAR_SCHEMA_DDL, keyed_bars, typed_bars
from barlake.operators.series import ORDER_COLUMNS, label_directions, repeat_rows
from barlake.session import materialize_small
from barlake.streaming.upsert_log import COMPACT_EVERY, UpsertLog

#: A month's bars of one batch are written by so many tasks, and thus as so many files, at most.
FILES_PER_MONTH = 4
STORED_BARS_DDL = f"{BAR_SCHEMA_DDL}, copies bigint, month int, batch_id bigint"


class DirectionLabels:
    """The tables behind the labels, in a folder of their own."""

    def __init__(self, path: str, compact_every: int | None = None):
        root = path.rstrip("/")
        self.bars = f"{root}/bars"
        self.month_ends = UpsertLog(f"{root}/month_ends", ["ticker", "month"], compact_every)
        self.labels = UpsertLog(f"{root}/labels", BAR_COLUMNS, compact_every)

    def _stored_bars(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(STORED_BARS_DDL).parquet(self.bars)

    def _months_to_label(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Per ticker and month with bars to label: its last bar and the last close before it.

        ``touched`` tells the months the batch has bars in from those that follow one.
        """
        last = F.max(F.struct(*ORDER_COLUMNS)).alias("last")
        fresh = self._stored_bars(spark).where(F.col("batch_id") == batch_id).groupBy("ticker", "month").agg(last)
        ends = fresh.withColumn("touched", F.lit(True))
        if batch_id > 0:
            known = self.month_ends.current(spark, before=batch_id).join(fresh.select("ticker").distinct(), "ticker", "left_semi")
            ends = ends.unionByName(known.withColumn("touched", F.lit(False)))
        ends = ends.groupBy("ticker", "month").agg(F.max("last").alias("last"), F.max("touched").alias("touched"))
        in_order = Window.partitionBy("ticker").orderBy("month")  # one row per month
        return ends.select(
            "*", F.lag("last").over(in_order).alias("before"), F.lag("touched", 1, False).over(in_order).alias("follows")
        ).where("touched or follows")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: store the batch's bars and label them and their successors."""
        spark = batch.sparkSession
        counted = keyed_bars(typed_bars(batch)).groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        (
            counted.withColumn("month", F.year("date") * 100 + F.month("date"))
            .withColumn("batch_id", F.lit(batch_id))
            .repartition("month", F.pmod(F.xxhash64("ticker"), F.lit(FILES_PER_MONTH)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch_id")
            .parquet(self.bars)
        )
        months = materialize_small(self._months_to_label(spark, batch_id), "months-to-label")
        self.month_ends.write_batch(months.where("touched").select("ticker", "month", "last"), batch_id)

        read = [row["month"] for row in months.select("month").distinct().collect()]  # calendar months
        bars = (
            self._stored_bars(spark)
            .where(F.col("month").isin(read))
            .join(months.select("ticker", "month", "before"), ["ticker", "month"])
            .groupBy(*BAR_COLUMNS, "month", "before")
            .agg(F.sum("copies").alias("copies"), F.max(F.col("batch_id") == batch_id).alias("new"))
        )
        in_order = Window.partitionBy("ticker", "month").orderBy(*[F.asc_nulls_first(c) for c in ORDER_COLUMNS])
        previous = F.lag(F.struct("close", "new")).over(in_order)
        labelled = bars.withColumn("previous", previous).where("new or previous is null or previous.new")
        first = F.col("previous").isNull()
        self.labels.write_batch(
            labelled.select(
                *BAR_COLUMNS,
                F.when(first & F.col("before").isNull(), 0.0)
                .when(first, F.col("before.close"))
                .otherwise(F.col("previous.close"))
                .alias("prev_close"),
                "copies",
            ),
            batch_id,
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """ticker, date, close, prev_close and direction of every bar with a usable previous close."""
        bars = self.labels.current(spark)
        further = repeat_rows(bars, F.col("copies") - 1).withColumn("prev_close", F.col("close"))
        columns = ("ticker", "date", "close", "prev_close")
        return label_directions(bars.select(*columns).unionByName(further.select(*columns)))


def start_direction_labels(
    raw_bars: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    writer = raw_bars.writeStream.foreachBatch(DirectionLabels(table_path, compact_every).write_batch).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_direction_labels(spark: SparkSession, table_path: str) -> DataFrame:
    return DirectionLabels(table_path).current(spark)
