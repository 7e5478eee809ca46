"""Data-quality and loading jobs over the bar feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import quality, series
from barlake.plans.catalog import Tables
from barlake.plans.series_jobs import SMA_ROWS_SQL
from barlake.plans.sql_text import duck_date, typed_bars_sql
from barlake.session import work_root
from barlake.sources.sinks import write_apart
from barlake.sources.tables import load_table

_BARS = typed_bars_sql()
_VALUES = ("ticker", "open", "high", "low", "close", "volume")
_ALL_NULL = " AND ".join(f"{c} IS NULL" for c in _VALUES)
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in _VALUES)

DEFAULT_TICKER = "ZVQ"


def parse_bar_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored date text beside its strict parse."""
    return quality.parse_dates(Tables(spark, folder).raw_bars())


PARSE_BAR_DATES_SQL = f"SELECT date AS raw_date, {duck_date('date')} AS date, ticker FROM daily_bars"


def drop_null_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose parsed date is present."""
    return quality.drop_null_dates(Tables(spark, folder).bars())


DROP_NULL_DATES_SQL = f"SELECT * FROM {_BARS} b WHERE date IS NOT NULL"


def all_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bars with no ticker and no values at all, date kept as text."""
    return quality.null_rows(Tables(spark, folder).raw_bars(), "all")


ALL_NULL_ROWS_SQL = f"SELECT * FROM daily_bars WHERE {_ALL_NULL}"


def any_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bars missing at least one of ticker, prices or volume."""
    return quality.null_rows(Tables(spark, folder).raw_bars(), "any")


ANY_NULL_ROWS_SQL = f"SELECT * FROM daily_bars WHERE {_ANY_NULL}"


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bars with every column present (date as parsed) and no NaN price."""
    return quality.drop_incomplete(Tables(spark, folder).bars())


DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT * FROM {_BARS} b
WHERE date IS NOT NULL AND NOT ({_ANY_NULL})
  AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close))
"""


def bars_for_ticker(spark: SparkSession, folder: str, ticker: str = DEFAULT_TICKER) -> DataFrame:
    """One ticker's bars, matched exactly."""
    return quality.for_ticker(Tables(spark, folder).bars(), ticker)


BARS_FOR_TICKER_SQL = f"SELECT * FROM {_BARS} b WHERE ticker = 'ZVQ'"


def describe_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of every column, long form."""
    return quality.describe_bars(Tables(spark, folder).raw_bars())


def _describe_sql() -> str:
    parts = []
    for c in ("open", "high", "low", "close", "volume"):
        x = f"CAST({c} AS DOUBLE)"
        for stat, expr in (
            ("count", f"CAST(count({c}) AS DOUBLE)"),
            ("mean", f"avg({x})"),
            ("stddev", f"stddev_samp({x})"),
            # NaN ranks above every number, as in Spark.
            ("min", f"CASE WHEN count({c}) > 0 AND count({c}) = count(*) FILTER (WHERE isnan({x})) "
                    f"THEN CAST('nan' AS DOUBLE) ELSE min({x}) FILTER (WHERE NOT isnan({x})) END"),
            ("max", f"CASE WHEN count(*) FILTER (WHERE isnan({x})) > 0 THEN CAST('nan' AS DOUBLE) ELSE max({x}) END"),
        ):
            parts.append(f"SELECT '{c}' AS column_name, '{stat}' AS statistic, {expr} AS value, "
                         f"CAST(NULL AS VARCHAR) AS text_value FROM daily_bars")
    for c in ("date", "ticker"):
        parts.append(f"SELECT '{c}', 'count', CAST(count({c}) AS DOUBLE), CAST(NULL AS VARCHAR) FROM daily_bars")
        parts.append(f"SELECT '{c}', 'mean', CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR)")
        parts.append(f"SELECT '{c}', 'stddev', CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR)")
        parts.append(f"SELECT '{c}', 'min', CAST(NULL AS DOUBLE), min({c}) FROM daily_bars")
        parts.append(f"SELECT '{c}', 'max', CAST(NULL AS DOUBLE), max({c}) FROM daily_bars")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_BARS_SQL = _describe_sql()


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total rows, all-NULL rows and moving-average rows."""
    t = Tables(spark, folder)
    return quality.row_counts(t.raw_bars(), series.sma_rows(t.bars()))


ROW_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE {_ALL_NULL}) AS BIGINT) AS all_null_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ({SMA_ROWS_SQL}) s) AS sma_rows
FROM daily_bars
"""


def price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson matrix of open, high, low and volume over all complete rows."""
    return quality.correlation_matrix(Tables(spark, folder).raw_bars())


def _correlation_sql() -> str:
    cols = ("open", "high", "low", "volume")
    clean = (
        "(SELECT CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low, "
        "CAST(volume AS DOUBLE) AS volume FROM daily_bars WHERE "
        + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in cols)
        + ")"
    )
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                val = f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
            else:
                val = (
                    f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
                    f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END"
                )
            parts.append(f"SELECT '{a}' AS x, '{b}' AS y, CAST({val} AS DOUBLE) AS pearson FROM {clean} c")
    return "\nUNION ALL\n".join(parts)


PRICE_CORRELATION_SQL = _correlation_sql()


def bar_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row of defect counts for the raw feed."""
    return quality.bar_quality_report(Tables(spark, folder).raw_bars())


BAR_QUALITY_REPORT_SQL = f"""
WITH g AS (SELECT date, ticker, open, high, low, close, volume, count(*) AS c
           FROM daily_bars GROUP BY ALL)
SELECT CAST(sum(c) AS BIGINT) AS total_rows,
       CAST(sum(c) FILTER (WHERE {_ALL_NULL}) AS BIGINT) AS all_null_rows,
       CAST(sum(c) FILTER (WHERE date IS NULL OR {_ANY_NULL} OR isnan(open) OR isnan(high)
                           OR isnan(low) OR isnan(close)) AS BIGINT) AS incomplete_rows,
       CAST(sum(c) FILTER (WHERE {duck_date('date')} IS NULL) AS BIGINT) AS bad_date_rows,
       CAST(coalesce(sum(c) FILTER (WHERE open = 0), 0) AS BIGINT) AS zero_open_rows,
       CAST(sum(c - 1) AS BIGINT) AS duplicate_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
          SELECT ticker, d, count(*) AS n FROM (SELECT ticker, {duck_date('date')} AS d FROM daily_bars) k
          WHERE ticker IS NOT NULL AND d IS NOT NULL GROUP BY ticker, d HAVING count(*) > 1) x)
         AS duplicate_key_rows
FROM g
"""


def _write_apart(spark: SparkSession, clean: DataFrame, quarantined: DataFrame, output: str) -> DataFrame:
    """Write the clean and the quarantined rows to two tables; read the quarantine back."""
    clean.write.mode("overwrite").parquet(f"{output}/clean")
    quarantined.write.mode("overwrite").parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/quarantine")


def duplicate_bar_keys(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every bar of a repeated (ticker, date) key, with copy and version counts.

    All bars are written in one pass under ``output`` or a fresh folder under
    the checkpoint root, the repeated keys apart from the others
    (``quarantined=true`` and ``quarantined=false``).
    """
    marked = quality.with_key_counts(Tables(spark, folder).bars())
    return write_apart(marked, "quarantined", output or work_root(spark, "duplicate_bar_keys"))


DUPLICATE_BAR_KEYS_SQL = f"""
WITH b AS {_BARS},
k AS (SELECT ticker, date, sum(n) AS copies, count(*) AS distinct_versions FROM (
        SELECT ticker, date, open, high, low, close, volume, count(*) AS n FROM b
        WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ALL) v
      GROUP BY ticker, date HAVING sum(n) > 1)
SELECT b.date, b.ticker, b.open, b.high, b.low, b.close, b.volume,
       CAST(k.copies AS BIGINT) AS copies, CAST(k.distinct_versions AS BIGINT) AS distinct_versions
FROM b JOIN k ON b.ticker = k.ticker AND b.date = k.date
"""


def unknown_ticker_bars(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Bars whose ticker is NULL or not in the listing master, as stored.

    They are written apart from the listed bars, under ``output`` or a fresh
    folder under the checkpoint root.
    """
    t = Tables(spark, folder)
    listed, unknown = quality.split_unknown_tickers(t.raw_bars(), t.listings())
    return _write_apart(spark, listed, unknown, output or work_root(spark, "unknown_ticker_bars"))


UNKNOWN_TICKER_BARS_SQL = """
SELECT * FROM daily_bars b WHERE b.ticker IS NULL OR b.ticker NOT IN (SELECT ticker FROM listings)
"""


def load_bar_table(spark: SparkSession, folder: str) -> DataFrame:
    """The bar table read through the generic loader (Parquet here), registered as a view."""
    return load_table(spark, Tables(spark, folder).path("daily_bars"), source="parquet", view="daily_bars_loaded")


LOAD_BAR_TABLE_SQL = "SELECT * FROM daily_bars"


def session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, the market sessions missing between its first and last bar."""
    return quality.session_gaps(Tables(spark, folder).bars())


SESSION_GAPS_SQL = f"""
WITH b AS (SELECT * FROM {_BARS} x WHERE date IS NOT NULL AND ticker IS NOT NULL),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS pos FROM (SELECT DISTINCT date FROM b) d),
s AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n FROM b GROUP BY ticker)
SELECT s.ticker, s.first_date, s.last_date, CAST(l.pos - f.pos + 1 AS BIGINT) AS sessions,
       CAST(s.n AS BIGINT) AS sessions_with_bars, CAST(l.pos - f.pos + 1 - s.n AS BIGINT) AS missing_sessions
FROM s JOIN cal f ON s.first_date = f.date JOIN cal l ON s.last_date = l.date
"""
