"""Market-statistics jobs over a folder of tables.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.functions.dates import date_text
from barlake.operators import market, series
from barlake.plans.catalog import Tables
from barlake.plans.series_jobs import CURRENT_SMA_SQL
from barlake.plans.sql_text import duck_return, duck_round, typed_bars_sql
from barlake.sources import tables

_BARS = typed_bars_sql()


def avg_daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """The market's equal-weighted average daily return per date, in date order."""
    return market.avg_daily_return(Tables(spark, folder).bars())


AVG_DAILY_RETURN_SQL = f"""
SELECT date, {duck_round('avg(r)', 4)} AS avg_daily_return
FROM (SELECT date, {duck_return()} AS r FROM {_BARS} b) t
GROUP BY date ORDER BY date NULLS FIRST
"""


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar with its open-to-close return in percent."""
    return market.with_daily_return(Tables(spark, folder).bars())


DAILY_RETURN_SQL = f"""
SELECT date, ticker, open, high, low, close, volume, {duck_return()} AS daily_return FROM {_BARS} b
"""


def date_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """The per-date market average with dates rendered as ISO text for a database."""
    avg = market.avg_daily_return(Tables(spark, folder).bars())
    return avg.select(date_text("date").alias("date_text"), "avg_daily_return")


DATE_AS_TEXT_SQL = f"""
SELECT strftime(date, '%Y-%m-%d') AS date_text, avg_daily_return
FROM ({AVG_DAILY_RETURN_SQL}) a
"""


# The per-date average as stored in a database table: date as ISO text.
AVG_RETURN_AS_TEXT_SQL = f"""
SELECT strftime(date, '%Y-%m-%d') AS date, avg_daily_return FROM ({AVG_DAILY_RETURN_SQL}) a
"""


def returns_with_market_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated bar's return beside the market average of its date."""
    return market.returns_with_market_avg(Tables(spark, folder).bars())


RETURNS_WITH_MARKET_AVG_SQL = f"""
WITH r AS (SELECT date, ticker, {duck_return()} AS daily_return FROM {_BARS} b WHERE date IS NOT NULL)
SELECT date, ticker, daily_return,
       {duck_round('avg(daily_return) OVER (PARTITION BY date)', 4)} AS avg_daily_return
FROM r
"""


def avg_traded_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean traded value per ticker in thousands, highest first."""
    return market.avg_traded_value(Tables(spark, folder).raw_bars())


AVG_TRADED_VALUE_SQL = f"""
SELECT ticker,
       {duck_round('(CASE WHEN count(volume) = 0 THEN NULL ELSE sum(close * volume) / count(volume) END) / 1000.0', 2)}
         AS avg_traded_value_k
FROM daily_bars GROUP BY ticker
"""


def trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL session dates in the whole bar table."""
    return market.trading_days(Tables(spark, folder).bars())


TRADING_DAYS_SQL = f"SELECT CAST(count(DISTINCT date) AS BIGINT) AS trading_days FROM {_BARS} b"


def annualized_volatility(spark: SparkSession, folder: str, periods: int | None = None) -> DataFrame:
    """Annualised volatility of daily returns per ticker."""
    return market.annualized_volatility(Tables(spark, folder).bars(), periods)


ANNUALIZED_VOLATILITY_SQL = f"""
SELECT ticker, stddev_samp(r) * sqrt((SELECT count(DISTINCT date) FROM {_BARS} d)) AS annualized_volatility
FROM (SELECT ticker, {duck_return()} AS r FROM {_BARS} b) t GROUP BY ticker
"""


def most_traded(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """The k most traded tickers by mean traded value."""
    return market.most_traded(Tables(spark, folder).raw_bars(), k)


MOST_TRADED_SQL = f"""
SELECT * FROM ({AVG_TRADED_VALUE_SQL}) a
ORDER BY avg_traded_value_k DESC NULLS LAST, ticker ASC NULLS LAST LIMIT 1
"""


def most_volatile(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """The k most volatile tickers by annualised volatility."""
    return market.most_volatile(Tables(spark, folder).bars(), k)


MOST_VOLATILE_SQL = f"""
SELECT * FROM ({ANNUALIZED_VOLATILITY_SQL}) v
ORDER BY (annualized_volatility IS NULL OR isnan(annualized_volatility)),
         annualized_volatility DESC, ticker ASC NULLS LAST LIMIT 1
"""


def latest_bars(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n newest dated bars across all tickers."""
    return market.latest_bars(Tables(spark, folder).bars(), n)


def bars_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """All bars sorted by parsed date (NULLs first), then ticker."""
    return market.bars_by_date(Tables(spark, folder).bars())


BARS_BY_DATE_SQL = f"SELECT * FROM {_BARS} b ORDER BY date ASC NULLS FIRST, ticker ASC NULLS FIRST"


def avg_daily_return_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """The market's average daily return per listing exchange and date."""
    t = Tables(spark, folder)
    return market.avg_daily_return_by_exchange(t.bars(), t.listings())


AVG_DAILY_RETURN_BY_EXCHANGE_SQL = f"""
SELECT l.exchange, b.date, {duck_round('avg(' + duck_return('b.open', 'b.close') + ')', 4)} AS avg_daily_return,
       CAST(count(*) AS BIGINT) AS bars
FROM {_BARS} b JOIN listings l ON b.ticker = l.ticker
GROUP BY l.exchange, b.date
"""


def ticker_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per ticker: bars, date range, traded value, volatility, current SMA."""
    bars = Tables(spark, folder).bars()
    return market.ticker_summary(bars, series.current_sma(series.sma_rows(bars)))


TICKER_SUMMARY_SQL = f"""
WITH p AS (
  SELECT ticker, CAST(count(*) AS BIGINT) AS bars, min(date) AS first_date, max(date) AS last_date,
         {duck_round('(CASE WHEN count(volume) = 0 THEN NULL ELSE sum(close * volume) / count(volume) END) / 1000.0', 2)}
           AS avg_traded_value_k,
         stddev_samp({duck_return()}) * sqrt((SELECT count(DISTINCT date) FROM {_BARS} d)) AS annualized_volatility
  FROM {_BARS} b WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT p.*, c.current_sma FROM p LEFT JOIN ({CURRENT_SMA_SQL}) c ON p.ticker = c.ticker
"""



def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each ticker's returns move with the market's."""
    return market.market_beta(Tables(spark, folder).bars())


MARKET_BETA_SQL = f"""
WITH r AS (SELECT * FROM (SELECT date, ticker, {duck_return()} AS r FROM {_BARS} b)
           WHERE date IS NOT NULL AND r IS NOT NULL AND NOT isnan(r)),
m AS (SELECT date, avg(round(r * 10000)) / 10000 AS m FROM r GROUP BY date),
s AS (SELECT ticker, count(*) AS n, covar_samp(r, m) / nullif(var_samp(m), 0) AS b, avg(r) AS ar, avg(m) AS am,
             min(m) < max(m) AS moves, min(r) < max(r) AS own, corr(r, m) AS c
      FROM r JOIN m USING (date) WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT ticker, n, CASE WHEN moves THEN b END AS beta, CASE WHEN moves THEN ar - b * am END AS alpha,
       CASE WHEN moves AND own THEN c END AS correlation
FROM s
"""


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The daily bars rolled up into one bar per ticker and calendar month."""
    return market.monthly_bars(Tables(spark, folder).bars())


RETURNS_VIEW_STATEMENT = """
SELECT r.date, r.ticker, r.daily_return, m.avg_daily_return
FROM {view} r JOIN (SELECT date, avg(daily_return) AS avg_daily_return FROM {view} GROUP BY date) m ON r.date = m.date
ORDER BY r.date
"""


def query_view(
    spark: SparkSession, folder: str, view: str = "bars_with_returns", statement: str | None = None
) -> DataFrame:
    """Rows of a user's SQL over the bars with their daily returns, named as a view.

    The default statement puts the date's mean return beside each bar's own.
    """
    bars = market.with_daily_return(Tables(spark, folder).bars())
    return tables.query_view(bars, view, statement or RETURNS_VIEW_STATEMENT.format(view=view))


QUERY_VIEW_SQL = f"""
WITH r AS (SELECT date, ticker, {duck_return()} AS r FROM {_BARS} b)
SELECT r.date, r.ticker, r.r AS daily_return, m.m AS avg_daily_return
FROM r JOIN (SELECT date, avg(r) AS m FROM r GROUP BY date) m ON r.date = m.date
"""
