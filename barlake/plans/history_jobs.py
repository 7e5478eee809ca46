"""Jobs that hold the daily bars against the other feeds: corrections, the
listing master, CSV drops and trade prints."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import bar_versions, history, trades
from barlake.plans.catalog import Tables
from barlake.plans.sql_text import duck_return, typed_bars_sql
from barlake.session import materialize_small, work_root
from barlake.sources.csv_drops import parse_bar_csv_lines
from barlake.sources.sinks import write_apart, write_parquet

_BARS = typed_bars_sql()
_WINNERS = """
(SELECT * FROM bar_corrections QUALIFY
   row_number() OVER (PARTITION BY ticker, date ORDER BY revision DESC, published_at DESC, correction_id DESC) = 1)
"""
_PRICED_TRADES = """
(SELECT trade_id, any_value(ticker) AS ticker, any_value(ts) AS ts, CAST(timezone('UTC', any_value(ts)) AS DATE) AS date,
        any_value(price) AS price
 FROM trade_prints WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY trade_id)
"""


def clean_bar_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The bar history to rely on: one bar per listed ticker and session, corrections applied.

    Written to ``daily_bars`` under ``output`` (by default a new work folder);
    feed rows that could not be used go to ``quarantine`` with the reason. A
    second run into the same folder replaces both.
    """
    out = output or work_root(spark, "clean_bar_history")
    t = Tables(spark, folder)
    judged = history.judge_feed_rows(t.raw_bars(), t.listings())
    # Both tables are cut from the settled keys, so these are computed once.
    settled = materialize_small(history.settle_history(judged, t.bar_corrections(), t.listings()), "settled_bars")
    write_parquet(history.quarantined_rows(judged, settled), f"{out}/quarantine")
    write_parquet(settled.where("source <> 'conflict'"), f"{out}/daily_bars")
    return spark.read.parquet(f"{out}/daily_bars")


CLEAN_BAR_HISTORY_SQL = f"""
WITH f AS (SELECT DISTINCT upper(trim(ticker)) AS ticker,
                  CASE WHEN regexp_full_match(trim(date), '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/|[0-9]{{2}})[0-9]{{2}}')
                       THEN CAST(try_strptime(regexp_replace(trim(date), '[-/]', '', 'g'), '%Y%m%d') AS DATE) END AS date,
                  open, high, low, close, volume
           FROM daily_bars),
u AS (SELECT *, count(*) OVER (PARTITION BY ticker, date) AS versions FROM f
      WHERE date IS NOT NULL AND ticker IN (SELECT ticker FROM listings)),
w AS (SELECT * FROM {_WINNERS} c WHERE ticker IN (SELECT ticker FROM listings))
SELECT ticker, date, open, high, low, close, volume, 'feed' AS source FROM u
WHERE versions = 1 AND NOT EXISTS (SELECT 1 FROM w WHERE w.ticker = u.ticker AND w.date = u.date)
UNION ALL
SELECT ticker, date, open, high, low, close, volume, 'correction' AS source FROM w WHERE action = 'upsert'
"""


def backfill_missing_bars(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Bars of the CSV drops that the feed lacks, with the file and line they come from.

    They are written to ``added`` under ``output`` (by default a new work
    folder), and the feed with them to ``daily_bars``, in the feed's columns.
    Both are replaced by a second run, and bars once in the feed are not added
    again.
    """
    out = output or work_root(spark, "backfill_missing_bars")
    t = Tables(spark, folder)
    dropped = history.latest_dropped_bars(parse_bar_csv_lines(t.csv_bar_lines(), size_headers=True))
    write_parquet(history.bars_missing_from(t.bars(), materialize_small(dropped, "dropped_bars")), f"{out}/added")
    added = spark.read.parquet(f"{out}/added")
    write_parquet(t.raw_bars().unionByName(history.as_feed_rows(added, t.raw_bars())), f"{out}/daily_bars")
    return added


def restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How the corrections move the market's average return, per date that has any."""
    t = Tables(spark, folder)
    return history.restatement_impact(t.bars(), t.bar_corrections())


RESTATEMENT_IMPACT_SQL = f"""
WITH w AS {_WINNERS},
b AS (SELECT date, ticker, {duck_return()} AS r FROM {_BARS} x),
a AS (SELECT date, r FROM b WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.ticker = b.ticker AND w.date = b.date)
      UNION ALL SELECT date, {duck_return()} AS r FROM w WHERE action = 'upsert')
SELECT k.date, k.corrected_keys, round(p.r) / 10000 AS avg_before, round(q.r) / 10000 AS avg_after
FROM (SELECT date, count(DISTINCT ticker) AS corrected_keys FROM w GROUP BY date) k
LEFT JOIN (SELECT date, avg(round(r * 10000)) AS r FROM b GROUP BY date) p ON p.date = k.date
LEFT JOIN (SELECT date, avg(round(r * 10000)) AS r FROM a GROUP BY date) q ON q.date = k.date
"""


def reconcile_bars_with_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker and date of the traded period, and whether its bars agree with its trades."""
    t = Tables(spark, folder)
    ranges = materialize_small(history.traded_ranges(t.trade_prints()), "traded_ranges")
    return history.reconcile_with_trades(t.bars(), ranges)


RECONCILE_BARS_WITH_TRADES_SQL = f"""
WITH t AS (SELECT ticker, date, count(*) AS trades, min(price) AS trade_low, max(price) AS trade_high
           FROM {_PRICED_TRADES} p GROUP BY ticker, date),
b AS (SELECT ticker, date, count(*) AS bar_rows, min(close) FILTER (NOT isnan(close)) AS lo, max(close) FILTER (NOT isnan(close)) AS hi
      FROM {_BARS} x WHERE ticker IS NOT NULL AND date BETWEEN (SELECT min(date) FROM t) AND (SELECT max(date) FROM t)
      GROUP BY ticker, date)
SELECT ticker, date, coalesce(bar_rows, 0) AS bar_rows, coalesce(trades, 0) AS trades, trade_low, trade_high,
       CASE WHEN bar_rows IS NULL THEN 'missing_bar' WHEN trades IS NULL THEN 'missing_trades' WHEN lo IS NULL THEN 'no_close'
            WHEN lo < trade_low OR hi > trade_high THEN 'out_of_range' ELSE 'agrees' END AS status
FROM b FULL JOIN t USING (ticker, date)
"""


def bad_trade_ticks(spark: SparkSession, folder: str, factor: float = 5.0, output: str | None = None) -> DataFrame:
    """Trades priced far off the day's median price of their ticker.

    All distinct trades are written under ``output`` (by default a new work
    folder), the bad ticks apart from the others (``bad_tick=true`` and
    ``bad_tick=false``).
    """
    prints = Tables(spark, folder).trade_prints()
    references = materialize_small(trades.reference_prices(prints), "reference_prices")
    judged = trades.with_bad_ticks(prints, references, factor)
    flagged = write_apart(judged, "bad_tick", output or work_root(spark, "bad_trade_ticks"))
    return flagged.select("trade_id", "ticker", "ts", "price", "reference_price")


BAD_TRADE_TICKS_SQL = f"""
WITH t AS (SELECT *, median(price) OVER (PARTITION BY ticker, date) AS reference_price FROM {_PRICED_TRADES} p)
SELECT trade_id, ticker, ts, price, reference_price FROM t
WHERE price > 5 * reference_price OR price < reference_price / 5
"""


def bars_as_known_at(
    spark: SparkSession, folder: str, at: datetime.datetime | None = None, output: str | None = None
) -> DataFrame:
    """Every version of every bar with the period it stood, so that a backtest can see what was known when.

    The table is written to ``output`` (replacing earlier output), or to a new
    work folder, and read back. With ``at``, the bars known at that moment are
    returned instead of all versions.
    """
    t = Tables(spark, folder)
    target = output or f"{work_root(spark, 'bars_as_known_at')}/bar_versions"
    write_parquet(bar_versions.bar_versions(t.bars(), t.bar_corrections()), target)
    versions = spark.read.parquet(target)
    return versions if at is None else bar_versions.known_at(versions, at)


BARS_AS_KNOWN_AT_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM bar_corrections),
f AS (SELECT *, lead(published_at) OVER (PARTITION BY ticker, date ORDER BY published_at) AS known_to
      FROM c WHERE NOT EXISTS (
        SELECT 1 FROM c o WHERE o.ticker = c.ticker AND o.date = c.date AND o.published_at <= c.published_at
          AND (o.revision, o.published_at, o.correction_id) > (c.revision, c.published_at, c.correction_id))),
s AS (SELECT ticker, date, min(published_at) AS known_to FROM c GROUP BY ALL)
SELECT b.ticker, b.date, open, high, low, close, volume, CAST(NULL AS BIGINT) AS correction_id,
       CAST(NULL AS TIMESTAMPTZ) AS known_from, s.known_to
FROM {_BARS} b LEFT JOIN s ON b.ticker = s.ticker AND b.date = s.date
UNION ALL
SELECT ticker, date, open, high, low, close, volume, correction_id, published_at, known_to FROM f WHERE action = 'upsert'
"""
