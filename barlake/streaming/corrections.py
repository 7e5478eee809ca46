"""Bar corrections applied as a stream, in publication order.

The winning correction of each (ticker, date) is the maximum of
(revision, published_at, correction_id); the stream keeps it with a
streaming aggregation (``max`` of a struct, update mode) whose state lives in
the checkpoint, and each micro-batch upserts the keys it changed into a
winners table. Because the maximum ignores order and repeats, a redelivered
correction or a lower revision arriving late changes nothing, and a batch
replayed after a restart writes the same winners again.

With a bar table path, each micro-batch also upserts into the corrected bar
table itself. The table is partitioned by month; a batch rewrites only the
months its corrections touch (dynamic partition overwrite), each from the
starting bars of that month with all winners so far applied. Rewriting a
month is a pure function of those two inputs, so a replayed batch writes the
same files. Keys without corrections keep their rows, repeats included. A
deleted bar leaves a marked row that readers skip, so a month whose last bar
goes is rewritten too. The starting bars are kept in a copy partitioned by
month as well, so a batch reads only the months it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.corrections import apply_corrections, winning_corrections
from barlake.streaming.upsert_log import COMPACT_EVERY, UpsertLog

KEYS = ("ticker", "date")
MONTH = "month"
DELETED = "deleted"
START_SUFFIX = "_start"


def _month(date: Column) -> Column:
    return F.year(date) * 100 + F.month(date)


def _start_path(table_path: str) -> str:
    return table_path.rstrip("/") + START_SUFFIX


def initialise_bar_table(bars: DataFrame, table_path: str) -> None:
    """Write the starting bars as the bar table, and a copy beside it to correct from."""
    by_month = bars.withColumn(DELETED, F.lit(False)).withColumn(MONTH, _month(F.col("date")))
    for path in (_start_path(table_path), table_path):
        by_month.write.mode("overwrite").partitionBy(MONTH).parquet(path)


def upsert_months(winners: DataFrame, months: list[int], table_path: str) -> None:
    """Rewrite the given months of the bar table with every winner applied."""
    if not months:
        return
    start = winners.sparkSession.read.parquet(_start_path(table_path)).where(F.col(MONTH).isin(months)).drop(MONTH, DELETED)
    touched = winners.where(_month(F.col("date")).isin(months))
    deleted = touched.where("action = 'delete'").select("ticker", "date", F.lit(True).alias(DELETED))
    corrected = apply_corrections(start, touched).withColumn(DELETED, F.lit(False))
    (
        corrected.unionByName(deleted, allowMissingColumns=True)
        .withColumn(MONTH, _month(F.col("date")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(table_path)
    )


def start_correction_stream(
    corrections: DataFrame,
    winners_path: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int | None = COMPACT_EVERY,
    table_path: str | None = None,
) -> StreamingQuery:
    """Start the stream; with ``table_path`` also keep the table made by ``initialise_bar_table``."""
    log = UpsertLog(winners_path, KEYS, compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)
        if table_path is not None:
            # The months one batch touches are few (a calendar bounds them).
            written = log.read_batch(batch.sparkSession, batch_id)
            months = [r[0] for r in written.select(_month(F.col("date"))).distinct().collect()]
            upsert_months(log.current(batch.sparkSession), months, table_path)

    writer = (
        winning_corrections(corrections)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def corrected_bars(spark, bars: DataFrame, winners_path: str) -> DataFrame:
    """The starting bars with every winner so far applied (computed on read)."""
    return apply_corrections(bars, UpsertLog(winners_path, KEYS).current(spark))


def read_bar_table(spark, table_path: str) -> DataFrame:
    """The corrected bar table as maintained by the stream."""
    return spark.read.parquet(table_path).where(~F.col(DELETED)).drop(MONTH, DELETED)
