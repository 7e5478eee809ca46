"""Jobs that measure how risky each ticker has been, and the market to compare it with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import market_index, series, sessions, similarity, trend
from barlake.plans.catalog import Tables
from barlake.plans.sql_text import duck_return, typed_bars_sql
from barlake.session import materialize_small, work_root
from barlake.sources.sinks import write_parquet

_BARS = typed_bars_sql()
_CLOSES = f"""
(SELECT ticker, date, max(close) AS close FROM {_BARS} b
 WHERE ticker IS NOT NULL AND date IS NOT NULL AND close > 0 AND NOT isnan(close) GROUP BY ALL)
"""
_RETURNS = f"""
(SELECT ticker, date, max(r) AS r
 FROM (SELECT ticker, date, {duck_return()} AS r FROM {_BARS} b WHERE ticker IS NOT NULL AND date IS NOT NULL) x
 WHERE r IS NOT NULL AND NOT isnan(r) GROUP BY ALL)
"""


def ewma_volatility(spark: SparkSession, folder: str, decay: float = sessions.DECAY) -> DataFrame:
    """Each ticker's volatility over time, with recent returns weighing more."""
    return sessions.ewma_volatility(Tables(spark, folder).bars(), decay)


EWMA_VOLATILITY_SQL = f"""
WITH k AS (SELECT *, row_number() OVER w - 1 AS k, first(r) OVER w AS r0 FROM {_RETURNS} r
           WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, date,
       sqrt(pow(0.94, k) * (r0 * r0 + sum(CASE WHEN k > 0 THEN 0.06 * r * r / pow(0.94, k) ELSE 0 END)
                                      OVER (PARTITION BY ticker ORDER BY date))) AS ewma_volatility
FROM k
"""


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's deepest fall from a close to a later close, and its dates."""
    return sessions.max_drawdown(Tables(spark, folder).bars())


MAX_DRAWDOWN_SQL = f"""
WITH c AS {_CLOSES},
p AS (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM c),
f AS (SELECT *, (peak - close) / peak * 100 AS fall FROM p
      QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, date) = 1)
SELECT ticker, fall AS max_drawdown_pct,
       CASE WHEN fall > 0 THEN (SELECT min(date) FROM c WHERE c.ticker = f.ticker AND c.close = f.peak) END AS peak_date,
       CASE WHEN fall > 0 THEN date END AS trough_date
FROM f
"""


def similar_tickers(
    spark: SparkSession, folder: str, k: int = similarity.PARTNERS, min_dates: int = similarity.MIN_SHARED_DATES
) -> DataFrame:
    """For each ticker, the tickers whose daily returns move most like its own."""
    return similarity.similar_tickers(Tables(spark, folder).bars(), k, min_dates)


SIMILAR_TICKERS_SQL = f"""
WITH r AS {_RETURNS},
p AS (SELECT a.ticker, b.ticker AS similar_ticker, corr(a.r, b.r) AS correlation, count(*) AS shared_dates
      FROM r a JOIN r b ON a.date = b.date AND a.ticker <> b.ticker GROUP BY ALL
      HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, similar_ticker) AS INTEGER) AS rank,
       similar_ticker, correlation, shared_dates
FROM p QUALIFY rank <= 10
"""


def liquid_market_index(spark: SparkSession, folder: str, n: int = market_index.MEMBERS, output: str | None = None) -> DataFrame:
    """The daily level of an index of the ``n`` tickers most traded in the month before.

    Each month's members are written to ``members`` and the levels to ``index``
    under ``output`` (by default a new work folder), replacing earlier output.
    """
    out = output or work_root(spark, "liquid_market_index")
    traded = materialize_small(market_index.traded_sessions(Tables(spark, folder).bars()), "traded-sessions")
    write_parquet(market_index.monthly_members(traded, n), f"{out}/members")
    write_parquet(market_index.index_levels(traded, spark.read.parquet(f"{out}/members")), f"{out}/index")
    return spark.read.parquet(f"{out}/index")


LIQUID_MARKET_INDEX_SQL = f"""
WITH s AS (SELECT ticker, date, max(close) AS close, max(coalesce(volume, 0)) AS volume FROM {_BARS} b
           WHERE ticker IS NOT NULL AND date IS NOT NULL AND close > 0 AND NOT isnan(close) GROUP BY ALL),
m AS (SELECT ticker, date_trunc('month', date) + INTERVAL 1 MONTH AS month, sum(close * volume) AS traded FROM s GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY month ORDER BY traded DESC, ticker) <= 50),
r AS (SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r FROM s),
d AS (SELECT date, count(*) AS members, avg(r) AS index_return
      FROM r JOIN m ON r.ticker = m.ticker AND date_trunc('month', r.date) = m.month WHERE r IS NOT NULL GROUP BY date)
SELECT *, 100 * exp(sum(ln(1 + index_return)) OVER (ORDER BY date)) AS index_level FROM d
"""


def sma_strategy_backtest(spark: SparkSession, folder: str, n: int = series.SMA_WINDOW) -> DataFrame:
    """What holding each ticker only above its moving average earns, against always holding all tickers."""
    closes = market_index.traded_sessions(Tables(spark, folder).bars())
    return trend.compare_with_market(trend.trend_returns(closes, n))


SMA_STRATEGY_BACKTEST_SQL = f"""
WITH r AS (
  SELECT lead(date) OVER w AS date, lead(close) OVER w / close - 1 AS r,
         close > 1.000000001 * avg(close) OVER b AS held, count(*) OVER b AS earlier
  FROM {_CLOSES} c
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         b AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)),
d AS (SELECT date, count(*) AS tickers, count(*) FILTER (held) AS held, avg(r) AS market_return,
             coalesce(avg(r) FILTER (held), 0) AS strategy_return
      FROM r WHERE earlier = 10 AND date IS NOT NULL GROUP BY date)
SELECT *, product(1 + market_return) OVER (ORDER BY date) AS market_value,
       product(1 + strategy_return) OVER (ORDER BY date) AS strategy_value
FROM d
"""
