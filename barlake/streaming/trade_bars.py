"""Daily OHLCV bars kept up to date from a stream of trade prints.

The stream arrives in receipt order. A trade counts when it has a price and
a size and was received within ``max_delay`` of its execution time; later
receipts are dropped as too late. Redelivered prints (same ``trade_id``) are
dropped with ``dropDuplicatesWithinWatermark``, and bars are aggregated per
(ticker, UTC day) by a windowed streaming aggregation in update mode; each
micro-batch's updated bars are upserted into a bar table (``UpsertLog``).

The event-time watermark trails the newest execution time by
``state_margin``. Because every counted trade was received at most
``max_delay`` after it happened and the stream is in receipt order, no
counted trade is older than the watermark when it arrives (``state_margin``
is larger than ``max_delay``); the watermark only lets Spark drop the
de-duplication and aggregation state of days that can no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.trades import utc_date
from barlake.streaming.upsert_log import COMPACT_EVERY, UpsertLog

BAR_KEYS = ("ticker", "date")


def counted_trades(trades: DataFrame, max_delay: str = "1 hour") -> DataFrame:
    on_time = F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {max_delay}")
    return trades.where(F.col("price").isNotNull() & F.col("size").isNotNull() & on_time)


def trade_bar_updates(trades: DataFrame, max_delay: str = "1 hour", state_margin: str = "2 hours") -> DataFrame:
    """Streaming aggregate of daily bars from a trade-print stream."""
    tz = trades.sparkSession.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"
    distinct = (
        counted_trades(trades, max_delay)
        .withWatermark("ts", state_margin)
        .dropDuplicatesWithinWatermark(["trade_id"])
    )
    order = F.struct("ts", "trade_id")
    bars = distinct.groupBy("ticker", F.window("ts", "1 day").alias("_day")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").cast("long").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )
    return bars.select(
        utc_date(F.col("_day.start"), tz).alias("date"),
        "ticker",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trades",
    )


def start_trade_bars(
    trades: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int | None = COMPACT_EVERY,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; updated bars of each micro-batch go into the bar table."""
    log = UpsertLog(table_path, BAR_KEYS, compact_every)
    writer = (
        trade_bar_updates(trades)
        .writeStream.outputMode("update")
        .foreachBatch(log.write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_trade_bars(spark, table_path: str) -> DataFrame:
    bars = UpsertLog(table_path, BAR_KEYS).current(spark)
    return bars.select("date", "ticker", "open", "high", "low", "close", "volume", "trades")
