"""Time-series and feature jobs: previous close, direction labels, lagged
closes, the moving-average table, current averages and the encodings and
splits the two models use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import features, series
from barlake.plans.catalog import Tables
from barlake.plans.sql_text import duck_round, typed_bars_sql
from barlake.session import cut_lineage, materialize_small

_BARS = typed_bars_sql()
_KEYED = f"(SELECT * FROM {_BARS} b WHERE date IS NOT NULL AND ticker IS NOT NULL)"
_ORDER = "date, close NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, volume NULLS FIRST"


def _lag_list(n: int) -> str:
    return ", ".join(f"lag(close, {k}) OVER w AS lag_{k}" for k in range(1, n + 1))


def _complete(n: int) -> str:
    cols = ["close"] + [f"lag_{k}" for k in range(1, n + 1)]
    return " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in cols)


_LAGS_10 = ", ".join(f"lag_{k}" for k in range(1, 11))
_SUM_10 = " + ".join(f"lag_{k}" for k in range(1, 11))

# The moving-average table: complete rows with their ten lags and sma.
SMA_ROWS_SQL = f"""
SELECT date, ticker, close, {_LAGS_10}, ({_SUM_10}) / 10.0 AS sma
FROM (SELECT date, ticker, close, {_lag_list(10)} FROM {_KEYED} k
      WINDOW w AS (PARTITION BY ticker ORDER BY {_ORDER})) l
WHERE {_complete(10)}
"""

_PREV = f"""
(SELECT date, ticker, open, high, low, close, volume, lag(close, 1, 0) OVER w AS prev_close
 FROM {_KEYED} k WINDOW w AS (PARTITION BY ticker ORDER BY {_ORDER}))
"""

_LABELLED = f"""
(SELECT *, CASE WHEN close - prev_close IS NULL THEN NULL
                WHEN isnan(close - prev_close) THEN 'UNCHANGED'
                WHEN close - prev_close < 0 THEN 'DOWN'
                WHEN close - prev_close > 0 THEN 'UP' ELSE 'UNCHANGED' END AS direction
 FROM {_PREV} p WHERE prev_close IS NOT NULL AND prev_close <> 0)
"""


def prev_close(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed bars with the previous row's close per ticker (0 on the first row)."""
    return series.prev_close(Tables(spark, folder).bars())


PREV_CLOSE_SQL = f"SELECT * FROM {_PREV} p"


def rows_with_prev_close(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose previous close is present and not zero."""
    return series.require_prev_close(series.prev_close(Tables(spark, folder).bars()))


ROWS_WITH_PREV_CLOSE_SQL = f"SELECT * FROM {_PREV} p WHERE prev_close IS NOT NULL AND prev_close <> 0"


def price_direction(spark: SparkSession, folder: str) -> DataFrame:
    """UP / DOWN / UNCHANGED against the previous close."""
    return series.labelled_bars(Tables(spark, folder).bars(), columns=("date", "ticker", "close")).select(
        "ticker", "date", "close", "prev_close", "direction"
    )


PRICE_DIRECTION_SQL = f"SELECT ticker, date, close, prev_close, direction FROM {_LABELLED} l"


def direction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Label balance per ticker before training."""
    return series.direction_counts(Tables(spark, folder).bars())


DIRECTION_COUNTS_SQL = f"""
SELECT ticker, direction, CAST(count(*) AS BIGINT) AS n FROM {_LABELLED} l
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
GROUP BY ticker, direction
"""


def close_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar beside its ten preceding closes, complete rows only."""
    return series.close_lags(Tables(spark, folder).bars())


CLOSE_LAGS_SQL = f"""
SELECT date, ticker, close, {_LAGS_10}
FROM (SELECT date, ticker, close, {_lag_list(10)} FROM {_KEYED} k
      WINDOW w AS (PARTITION BY ticker ORDER BY {_ORDER})) l
WHERE {_complete(10)}
"""


def trailing_sma(spark: SparkSession, folder: str, n: int = series.SMA_WINDOW) -> DataFrame:
    """Mean of the n preceding closes per ticker, the current day excluded."""
    return series.sma_rows(Tables(spark, folder).bars(), n).select("date", "ticker", "close", "sma")


TRAILING_SMA_SQL = f"SELECT date, ticker, close, sma FROM ({SMA_ROWS_SQL}) s"


def current_sma(spark: SparkSession, folder: str, n: int = series.SMA_WINDOW) -> DataFrame:
    """Each ticker's mean close over its n latest moving-average rows."""
    return series.current_sma(series.sma_rows(Tables(spark, folder).bars()), n)


CURRENT_SMA_SQL = f"""
SELECT ticker, avg(close) AS current_sma FROM (
  SELECT ticker, close, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, close DESC NULLS LAST) AS rk
  FROM ({SMA_ROWS_SQL}) s) r
WHERE rk <= 10 GROUP BY ticker
"""


def current_sma_global(spark: SparkSession, folder: str, n: int = series.SMA_WINDOW) -> DataFrame:
    """The n newest moving-average rows of the whole table, averaged per ticker."""
    return series.current_sma_global(series.sma_rows(Tables(spark, folder).bars()), n)


CURRENT_SMA_GLOBAL_SQL = f"""
SELECT ticker, avg(close) AS current_sma FROM (
  SELECT * FROM ({SMA_ROWS_SQL}) s
  ORDER BY date DESC, ticker ASC NULLS LAST, close DESC NULLS LAST LIMIT 10) r
GROUP BY ticker
"""


def ticker_index(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers of the moving-average table ranked by row count."""
    sma = series.sma_rows(Tables(spark, folder).bars())
    return features.frequency_index(sma, "ticker", "ticker_index").select("ticker", "n", "ticker_index")


TICKER_INDEX_SQL = f"""
SELECT ticker, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, ticker) - 1 AS DOUBLE) AS ticker_index
FROM ({SMA_ROWS_SQL}) s GROUP BY ticker
"""


def distinct_ticker_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker of the moving-average table once, with its one-hot encoding."""
    sma = series.sma_rows(Tables(spark, folder).bars())
    return features.ticker_encodings(sma).select("ticker", "ticker_index", "ticker_encoded")


_ENCODED_TICKERS = f"""
(SELECT ticker, ticker_index,
        list_transform(range(0, k - 1), lambda i: CASE WHEN i = ticker_index THEN 1.0 ELSE 0.0 END::DOUBLE)
          AS ticker_encoded
 FROM (SELECT *, count(*) OVER () AS k FROM ({TICKER_INDEX_SQL}) t) x)
"""

DISTINCT_TICKER_ENCODINGS_SQL = f"SELECT ticker, ticker_index, ticker_encoded FROM {_ENCODED_TICKERS} e"


def ticker_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Every moving-average row with its ticker's index and one-hot encoding."""
    sma = cut_lineage(series.sma_rows(Tables(spark, folder).bars()).select("date", "ticker"))
    return features.with_ticker_encoding(sma).select("date", "ticker", "ticker_index", "ticker_encoded")


TICKER_ONE_HOT_SQL = f"""
SELECT s.date, s.ticker, e.ticker_index, e.ticker_encoded
FROM ({SMA_ROWS_SQL}) s JOIN {_ENCODED_TICKERS} e ON s.ticker = e.ticker
"""


def sma_formula_features(spark: SparkSession, folder: str) -> DataFrame:
    """``close ~ sma + ticker_encoded`` as feature arrays and labels."""
    sma = cut_lineage(series.sma_rows(Tables(spark, folder).bars()).select("date", "ticker", "close", "sma"))
    return features.sma_formula_features(sma)


SMA_FORMULA_FEATURES_SQL = f"""
SELECT s.date, s.ticker, list_concat([s.sma], e.ticker_encoded) AS features, s.close AS label
FROM ({SMA_ROWS_SQL}) s JOIN {_ENCODED_TICKERS} e ON s.ticker = e.ticker
"""


def sparse_formula_features(spark: SparkSession, folder: str) -> DataFrame:
    """The close model's training rows with features as positions and values."""
    return features.sparse_formula_features(cut_lineage(series.sma_rows(Tables(spark, folder).bars())))


SPARSE_FORMULA_FEATURES_SQL = f"""
SELECT s.date, s.ticker, s.close AS label, CAST(t.k AS INTEGER) AS size,
       CASE WHEN t.i = t.k - 1 THEN [0] ELSE [0, t.i + 1] END AS indices,
       CASE WHEN t.i = t.k - 1 THEN [s.sma] ELSE [s.sma, 1.0] END AS values
FROM ({SMA_ROWS_SQL}) s
JOIN (SELECT ticker, CAST(ticker_index AS INTEGER) AS i, count(*) OVER () AS k FROM ({TICKER_INDEX_SQL}) x) t ON t.ticker = s.ticker
"""


def direction_features(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's input: four prices and the direction label."""
    return features.direction_features(series.labelled_bars(Tables(spark, folder).bars()))


DIRECTION_FEATURES_SQL = f"""
SELECT ticker, date, [open, high, low, close] AS features, direction AS label FROM {_LABELLED} l
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
"""


def direction_index(spark: SparkSession, folder: str) -> DataFrame:
    """Direction labels ranked by frequency."""
    return features.direction_index(series.labelled_bars(Tables(spark, folder).bars()))


DIRECTION_INDEX_SQL = f"""
SELECT direction, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, direction) - 1 AS DOUBLE) AS direction_index
FROM {_LABELLED} l WHERE direction IS NOT NULL GROUP BY direction
"""


def direction_index_to_label(spark: SparkSession, folder: str) -> DataFrame:
    """Index each label, then map the index back: ``restored`` always equals the label."""
    labelled = series.labelled_bars(Tables(spark, folder).bars()).where(F.col("direction").isNotNull())
    # At most three rows, written out so both joins broadcast it.
    index = materialize_small(features.direction_index(labelled), "direction_index")
    indexed = labelled.join(index.select("direction", "direction_index"), "direction", "inner")
    restored = features.index_to_label(indexed, index, "direction_index", "direction", "restored")
    return restored.select("ticker", "date", "direction", "direction_index", "restored")


DIRECTION_INDEX_TO_LABEL_SQL = f"""
SELECT l.ticker, l.date, l.direction, i.direction_index, i.direction AS restored
FROM {_LABELLED} l JOIN ({DIRECTION_INDEX_SQL}) i ON l.direction = i.direction
"""


def direction_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Labelled bars split 70 / 30 by a hash of the seed and the row key."""
    labelled = series.labelled_bars(Tables(spark, folder).bars())
    return features.with_split(labelled, seed, features.DIRECTION_TRAIN_FRACTION).select(
        "ticker", "date", "split"
    )


def duck_split(seed: int, fraction: float) -> str:
    cut = int(round(fraction * 10000))
    return (
        f"CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', '{seed}', ticker, CAST(date AS VARCHAR))), 1, 8)) "
        f"AS BIGINT) % 10000 < {cut} THEN 'train' ELSE 'test' END"
    )


DIRECTION_SPLIT_SQL = f"SELECT ticker, date, {duck_split(42, 0.7)} AS split FROM {_LABELLED} l"


def regression_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Moving-average rows split 75 / 25 by a hash of the seed and the row key."""
    sma = series.sma_rows(Tables(spark, folder).bars())
    return features.with_split(sma, seed, features.REGRESSION_TRAIN_FRACTION).select(
        "ticker", "date", "split"
    )


REGRESSION_SPLIT_SQL = f"SELECT ticker, date, {duck_split(42, 0.75)} AS split FROM ({SMA_ROWS_SQL}) s"


def close_to_close_return(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar's return against the previous session's close."""
    return series.close_to_close_return(Tables(spark, folder).bars())


CLOSE_TO_CLOSE_RETURN_SQL = f"""
SELECT ticker, date, close, prev_close,
       {duck_round("(CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close * 100 END)", 4)}
         AS close_return
FROM {_PREV} p
"""
