"""Intraday trade prints: redelivery removal, daily bars and trade counts.

Redelivered prints are identical rows sharing a ``trade_id``. Removing them
shuffles by ``trade_id``, which spreads evenly whatever the symbol mix; the
per-(ticker, date) aggregation that follows is combined map-side, so a
heavily traded symbol costs one partial row per partition, not one task
holding all its trades.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.sessions import last_closes_before, session_closes
from barlake.session import materialize_small

TRADE_COLUMNS = ("trade_id", "ticker", "ts", "received_at", "price", "size", "venue", "conditions")
BURST_GAP = datetime.timedelta(minutes=5)


def utc_date(ts: Column | str, session_tz: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    if session_tz.upper() in ("UTC", "GMT", "Z", "ETC/UTC", "+00:00"):
        return F.to_date(c)
    return F.to_date(F.to_utc_timestamp(c, session_tz))


def _session_tz(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per trade_id with its columns and ``copies``, the rows it had."""
    others = [c for c in TRADE_COLUMNS if c != "trade_id"]
    return trades.groupBy("trade_id").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    ).select(*TRADE_COLUMNS, "copies")


def _usable_trades(trades: DataFrame) -> DataFrame:
    """Trades with a price and a size, redeliveries once, and their UTC date.

    Copies are identical rows, so dropping unusable prints first (which
    shrinks the shuffle) removes every copy of them too.
    """
    usable = trades.where(F.col("price").isNotNull() & F.col("size").isNotNull())
    once = usable.select("trade_id", "ticker", "ts", "price", "size").distinct()
    return once.withColumn("date", utc_date("ts", _session_tz(trades)))


def _execution_order() -> Column:
    """One number that orders trades by (ts, trade_id), NULLs first.

    Unlike a struct, a decimal can be updated in place, so Spark aggregates by
    hash instead of sorting the trades.
    """
    micros = F.coalesce(F.unix_micros("ts"), F.lit(0)).cast("decimal(18,0)")  # a NULL ts shares its group with no other
    return micros * F.lit(Decimal(2 * 10**19)) + F.coalesce("trade_id", F.lit(-(2**63))).cast("decimal(19,0)")


def daily_bars_from_trades(trades: DataFrame) -> DataFrame:
    """OHLCV bars per (ticker, UTC date) from distinct trades with price and size.

    open is the earliest trade by (ts, trade_id), close the latest; high and
    low the extreme prices; volume sums sizes; trades counts them. Size-0
    trades, outlier prices and off-hours trades all count.
    """
    order = _execution_order()
    return (
        _usable_trades(trades)
        .groupBy("ticker", "date")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("size").cast("long").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select("date", "ticker", "open", "high", "low", "close", "volume", "trades")
    )


def trade_counts(trades: DataFrame) -> DataFrame:
    """Distinct trades per ticker (redeliveries counted once)."""
    return (
        trades.select("ticker", "trade_id")
        .groupBy("ticker", "trade_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("trades"))
    )


def top_trade_tickers(trades: DataFrame, k: int = 10) -> DataFrame:
    """The k tickers with the most distinct trades, most first.

    Counts are exact, so they trivially meet a heavy-hitter error bound (never
    short, never over); with map-side combining the shuffle carries one row
    per (ticker, trade) after redelivery removal and one per ticker after.
    """
    return trade_counts(trades).orderBy(F.desc("trades"), F.asc_nulls_last("ticker")).limit(k)


def daily_vwap(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price per (ticker, UTC date) from distinct trades.

    ``sum(price * size) / sum(size)`` over trades with a price and a size;
    NULL when the day's sizes sum to zero. Also the day's volume and trade
    count, as in the daily bars built from the same prints.
    """
    return (
        _usable_trades(trades)
        .groupBy("ticker", "date")
        .agg(
            F.try_divide(F.sum(F.col("price") * F.col("size")), F.sum("size")).alias("vwap"),
            F.sum("size").cast("long").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select("date", "ticker", "vwap", "volume", "trades")
    )


def off_hours_share(trades: DataFrame) -> DataFrame:
    """Per (ticker, UTC date), the share of trades and volume outside 14:30 to 21:00 UTC.

    Redelivered trades count once. A trade without a size counts as a trade
    and adds nothing to the volumes.
    """
    seconds = F.pmod(F.unix_seconds("ts"), F.lit(86400))
    off = (seconds < 14 * 3600 + 1800) | (seconds >= 21 * 3600)
    once = trades.select("trade_id", "ticker", "ts", "size").distinct()
    return (
        once.withColumn("date", utc_date("ts", _session_tz(trades)))
        .groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(off).alias("off_hours_trades"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("volume"),
            F.coalesce(F.sum(F.when(off, F.col("size"))), F.lit(0)).alias("off_hours_volume"),
        )
        .select(
            "ticker",
            "date",
            "trades",
            "off_hours_trades",
            (F.col("off_hours_trades") / F.col("trades")).alias("off_hours_trade_share"),
            "volume",
            "off_hours_volume",
            F.try_divide("off_hours_volume", "volume").alias("off_hours_volume_share"),
        )
    )


def distinct_prices(trades: DataFrame) -> DataFrame:
    """Priced trades, redeliveries once: trade_id, ticker, ts, price and the UTC date."""
    usable = trades.where(F.col("price").isNotNull() & ~F.isnan("price"))
    return usable.select("trade_id", "ticker", "ts", "price").distinct().withColumn("date", utc_date("ts", _session_tz(trades)))


def reference_prices(trades: DataFrame) -> DataFrame:
    """The exact median trade price per (ticker, UTC date).

    Tasks combine equal prices before the shuffle, so a median needs memory
    for a day's different prices of one ticker, not for its trades.
    """
    return distinct_prices(trades).groupBy("ticker", "date").agg(F.median("price").alias("reference_price"))


def with_bad_ticks(trades: DataFrame, references: DataFrame, factor: float = 5.0) -> DataFrame:
    """Distinct trades with their reference price and ``bad_tick``.

    A tick is bad if its price is above ``factor`` times the reference price or
    below the reference price divided by it. A trade without a price is not.
    """
    once = trades.dropDuplicates(["trade_id"]).withColumn("date", utc_date("ts", _session_tz(trades)))
    price, reference = F.col("price"), F.col("reference_price")
    far = ~F.isnan(price) & ((price > factor * reference) | (price < reference / factor))
    return once.join(references, ["ticker", "date"], "left").drop("date").withColumn("bad_tick", F.coalesce(far, F.lit(False)))


def with_last_close(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Distinct trades with the last daily close known before their UTC date.

    Adds last_date, last_close and change_pct, the move since that close in
    percent. Only one row for each ticker and date of either side is put in
    order; the trades themselves are joined to the result by ticker and date.
    """
    once = trades.select("trade_id", "ticker", "ts", "price").distinct().withColumn("date", utc_date("ts", _session_tz(trades)))
    dates = trades.select("ticker", utc_date("ts", _session_tz(trades)).alias("date"))
    known = materialize_small(last_closes_before(session_closes(bars), dates), "last-closes")
    change = F.try_divide(F.col("price") - F.col("last_close"), F.col("last_close")) * 100.0
    return once.join(known, ["ticker", "date"], "left").select("trade_id", "ticker", "ts", "price", "last_date", "last_close", change.alias("change_pct"))


def trading_bursts(trades: DataFrame, gap: datetime.timedelta = BURST_GAP) -> DataFrame:
    """Runs of a ticker's trades without a pause longer than ``gap``.

    Returns ticker, started_at, ended_at, trades, volume, low and high.
    Redelivered trades count once; a trade without a time is in no burst.

    Time is cut into slots as long as the gap. Trades in one slot can't be
    further apart than that, so each slot is one row after a plain
    aggregation, and only those rows are put in order to find the pauses.
    """
    length = gap // datetime.timedelta(microseconds=1)
    if length < 1:
        raise ValueError("gap must be at least a microsecond")
    once = trades.where(F.col("ts").isNotNull()).select("trade_id", "ticker", "ts", "price", "size").distinct()
    price = F.when(~F.isnan("price"), F.col("price"))
    micros = F.unix_micros("ts")
    slots = once.groupBy("ticker", (micros - F.pmod(micros, F.lit(length))).alias("slot")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("trades"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("volume"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
    )
    in_order = Window.partitionBy("ticker").orderBy("slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    return (
        slots.withColumn("_after_pause", (pause > length).cast("int"))
        .withColumn("_burst", F.sum(F.coalesce("_after_pause", F.lit(0))).over(in_order))
        .groupBy("ticker", "_burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("trades").alias("trades"),
            F.sum("volume").cast("bigint").alias("volume"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .drop("_burst")
    )
