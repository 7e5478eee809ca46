"""Jobs over the other feeds: trade prints, bar corrections, the listing
master, and the approximate statistics."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import corrections, sketches, trades
from barlake.plans.catalog import Tables
from barlake.plans.sql_text import typed_bars_sql
from barlake.session import work_root

_BARS = typed_bars_sql()


def dedupe_trade_prints(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per trade id with the number of copies received.

    The de-duplicated table is written to ``output`` (replacing earlier
    output), or to a fresh folder under the checkpoint root, and read back.
    """
    deduped = trades.dedupe_trades(Tables(spark, folder).trade_prints())
    target = output or f"{work_root(spark, 'dedupe_trade_prints')}/trade_prints"
    deduped.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


DEDUPE_TRADE_PRINTS_SQL = """
SELECT trade_id, any_value(ticker) AS ticker, any_value(ts) AS ts, any_value(received_at) AS received_at,
       any_value(price) AS price, any_value(size) AS size, any_value(venue) AS venue,
       any_value(conditions) AS conditions, CAST(count(*) AS BIGINT) AS copies
FROM trade_prints GROUP BY trade_id
"""


def bars_from_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Daily OHLCV bars per ticker and UTC date built from trade prints."""
    return trades.daily_bars_from_trades(Tables(spark, folder).trade_prints())


BARS_FROM_TRADES_SQL = """
WITH d AS (SELECT trade_id, any_value(ticker) AS ticker, any_value(ts) AS ts,
                  any_value(price) AS price, any_value(size) AS size
           FROM trade_prints GROUP BY trade_id)
SELECT CAST(timezone('UTC', ts) AS DATE) AS date, ticker,
       first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, trade_id DESC) AS close,
       CAST(sum(size) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS trades
FROM d WHERE price IS NOT NULL AND size IS NOT NULL
GROUP BY ALL
"""


def approx_top_trade_tickers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k tickers with the most trade prints (redeliveries counted once)."""
    return trades.top_trade_tickers(Tables(spark, folder).trade_prints(), k)


APPROX_TOP_TRADE_TICKERS_SQL = """
SELECT ticker, CAST(count(DISTINCT trade_id) AS BIGINT) AS trades FROM trade_prints
GROUP BY ticker ORDER BY trades DESC, ticker ASC NULLS LAST LIMIT 10
"""


def merge_bar_corrections(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The bar table with the winning corrections applied.

    The merged table is written to ``output`` (replacing earlier output), or
    to a fresh folder under the checkpoint root, and read back; the merge is
    a pure function of the two inputs, so a rerun after a stop writes the
    same table and applies nothing twice.
    """
    t = Tables(spark, folder)
    merged = corrections.merge_bar_corrections(t.bars(), t.bar_corrections())
    target = output or f"{work_root(spark, 'merge_bar_corrections')}/daily_bars"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


MERGE_BAR_CORRECTIONS_SQL = f"""
WITH b AS {_BARS},
w AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date
                                     ORDER BY revision DESC, published_at DESC, correction_id DESC) AS rk
        FROM bar_corrections) x WHERE rk = 1)
SELECT b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.ticker = b.ticker AND w.date = b.date)
UNION ALL
SELECT date, ticker, open, high, low, close, volume FROM w WHERE action = 'upsert'
"""


def approx_return_quantiles(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate quartiles and median of each ticker's daily returns."""
    return sketches.return_quantiles(Tables(spark, folder).bars(), relative_error)


def approx_tickers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct tickers per date and the exact bar count."""
    return sketches.tickers_per_day(Tables(spark, folder).bars())


def daily_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted average price per ticker and UTC date from trade prints."""
    return trades.daily_vwap(Tables(spark, folder).trade_prints())


DAILY_VWAP_SQL = """
WITH d AS (SELECT trade_id, any_value(ticker) AS ticker, any_value(ts) AS ts,
                  any_value(price) AS price, any_value(size) AS size
           FROM trade_prints GROUP BY trade_id)
SELECT CAST(timezone('UTC', ts) AS DATE) AS date, ticker,
       CASE WHEN sum(size) = 0 THEN NULL ELSE sum(price * size) / sum(size) END AS vwap,
       CAST(sum(size) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS trades
FROM d WHERE price IS NOT NULL AND size IS NOT NULL
GROUP BY ALL
"""


def off_hours_trade_share(spark: SparkSession, folder: str) -> DataFrame:
    """The share of trades and volume printed outside regular hours, per ticker and UTC date."""
    return trades.off_hours_share(Tables(spark, folder).trade_prints())


OFF_HOURS_TRADE_SHARE_SQL = """
WITH d AS (SELECT trade_id, any_value(ticker) AS ticker, any_value(ts) AS ts, max(size) AS size
           FROM trade_prints GROUP BY trade_id),
o AS (SELECT *, NOT (epoch(ts) % 86400 >= 52200 AND epoch(ts) % 86400 < 75600) AS off FROM d),
s AS (SELECT ticker, CAST(ts AS DATE) AS date, count(*) AS trades, count(*) FILTER (off) AS off_trades,
             CAST(coalesce(sum(size), 0) AS BIGINT) AS volume,
             CAST(coalesce(sum(size) FILTER (off), 0) AS BIGINT) AS off_volume
      FROM o GROUP BY ALL)
SELECT ticker, date, trades, off_trades AS off_hours_trades, off_trades / trades AS off_hours_trade_share,
       volume, off_volume AS off_hours_volume, off_volume / nullif(volume, 0) AS off_hours_volume_share
FROM s
"""


def trades_with_last_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade with the last daily close known before its date, and the move since in percent."""
    t = Tables(spark, folder)
    return trades.with_last_close(t.trade_prints(), t.bars())


TRADES_WITH_LAST_BAR_SQL = f"""
WITH d AS (SELECT trade_id, any_value(ticker) AS ticker, any_value(ts) AS ts, any_value(price) AS price
           FROM trade_prints GROUP BY trade_id),
c AS (SELECT ticker, date, max(close) AS close FROM {_BARS} b
      WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) GROUP BY ALL)
SELECT d.trade_id, d.ticker, d.ts, d.price, c.date AS last_date, c.close AS last_close,
       CASE WHEN c.close <> 0 THEN (d.price - c.close) / c.close * 100 END AS change_pct
FROM d ASOF LEFT JOIN c ON d.ticker = c.ticker AND CAST(timezone('UTC', d.ts) AS DATE) > c.date
"""


def trading_bursts(spark: SparkSession, folder: str, gap: datetime.timedelta = trades.BURST_GAP) -> DataFrame:
    """Each ticker's bursts of trading, separated by pauses longer than ``gap``."""
    return trades.trading_bursts(Tables(spark, folder).trade_prints(), gap)


TRADING_BURSTS_SQL = """
WITH d AS (SELECT trade_id, any_value(ticker) AS ticker, any_value(ts) AS ts,
                  any_value(price) AS price, any_value(size) AS size
           FROM trade_prints GROUP BY trade_id),
p AS (SELECT *, ts - lag(ts) OVER (PARTITION BY ticker ORDER BY ts, trade_id) > INTERVAL 5 MINUTE AS paused FROM d),
b AS (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY ticker ORDER BY ts, trade_id) AS burst FROM p)
SELECT ticker, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS trades, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume,
       min(price) FILTER (NOT isnan(price)) AS low, max(price) FILTER (NOT isnan(price)) AS high
FROM b GROUP BY ticker, burst
"""
