"""Forecasts judged on sessions that their models have not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.labels import DIRECTIONS
from barlake.operators import backtest, models, series
from barlake.operators.bars import PRICE_COLUMNS
from barlake.plans.catalog import Tables
from barlake.plans.sql_text import typed_bars_sql
from barlake.session import cut_lineage, materialize_small, work_root
from barlake.sources.sinks import write_parquet

#: Share of the sessions, the latest ones, that the direction forecast is tested on.
TEST_SHARE = 0.2


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly errors of the close forecast fitted on earlier months, beside those of the last close."""
    closes = backtest.one_close_per_date(Tables(spark, folder).bars())
    rows = series.sma_rows(closes).select("ticker", F.trunc("date", "month").alias("month"), "close", "lag_1", "sma")
    sma = cut_lineage(rows)  # it feeds the models and their test
    return backtest.backtest_errors(sma, materialize_small(backtest.monthly_models(sma), "monthly_models"))


FORECAST_BACKTEST_SQL = f"""
WITH c AS (SELECT ticker, date, max(close) FILTER (NOT isnan(close)) AS close FROM {typed_bars_sql()} b
           WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ticker, date),
l AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS lag_1,
             avg(close) OVER w AS sma, count(close) OVER w AS n
      FROM c WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)),
s AS (SELECT * EXCLUDE (n) FROM l WHERE n = 10 AND close IS NOT NULL),
e AS (SELECT m.month, s.ticker, avg(sma) AS mx, avg(close) AS my, covar_pop(close, sma) * count(*) AS xy, var_pop(sma) * count(*) AS xx
      FROM (SELECT DISTINCT month FROM s) m JOIN s ON s.month < m.month GROUP BY m.month, s.ticker),
k AS (SELECT month, CASE WHEN sum(xx) = 0 THEN 0 ELSE sum(xy) / sum(xx) END AS slope FROM e GROUP BY month)
SELECT s.month, count(e.mx) AS test_rows, count(*) - count(e.mx) AS unseen_rows,
       sqrt(avg((s.close - e.my - k.slope * (s.sma - e.mx)) ** 2)) AS rmse,
       sqrt(avg((s.close - s.lag_1) ** 2) FILTER (e.mx IS NOT NULL)) AS naive_rmse
FROM s LEFT JOIN e ON e.month = s.month AND e.ticker = s.ticker LEFT JOIN k ON k.month = s.month
GROUP BY s.month
"""


def _score_directions(train: DataFrame, rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows scored by a classifier learned from ``train``, and the labels by falling frequency.

    With fewer than two labels to learn from there is nothing to fit: the only
    one is certain, and without any all three are equally likely.
    """
    counts = {r["direction"]: r["count"] for r in train.groupBy("direction").count().collect()}  # at most three
    labels = sorted(counts, key=lambda label: (-counts[label], label))
    if len(labels) > 1:
        position = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("direction"))
        model = models.fit_direction(train.withColumn("direction_index", (position - 1).cast("double")), labels)
        return models.predict_direction(model, rows), labels
    labels = labels or list(DIRECTIONS)
    chances = F.array(*[F.lit(1.0 / len(labels)) for _ in labels])
    return rows.withColumn("probability", chances).withColumn("predicted_direction", F.lit(labels[0])), labels


def later_accuracy(labelled: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Accuracy on the latest sessions of a model that saw only prices from before them.

    One row: first_test_date, test_rows, accuracy, and commonest_accuracy, that
    of always naming the commonest training label.
    """
    known = labelled.where(F.col("direction").isNotNull())
    sessions = known.select("date").distinct()
    first = sessions.orderBy("date").offset(int(sessions.count() * (1 - test_share))).limit(1).first()
    cut = F.lit(first["date"] if first else None).cast("date")
    scored, labels = _score_directions(known.where(F.col("next_date") < cut), known.where(F.col("date") >= cut))
    return scored.agg(
        F.min("date").alias("first_test_date"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("predicted_direction") == F.col("direction")).cast("double")).alias("accuracy"),
        F.avg((F.col("direction") == labels[0]).cast("double")).alias("commonest_accuracy"),
    )


def next_session_direction(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Where each ticker's close goes on its next session, with the chance of each direction.

    Writes the forecast to ``result`` and how well such forecasts did on later
    sessions to ``accuracy`` under ``output`` (by default a new work folder).
    """
    out = output or work_root(spark, "next_session_direction")
    labelled = cut_lineage(series.next_session_labels(Tables(spark, folder).bars()))
    write_parquet(later_accuracy(labelled).coalesce(1), f"{out}/accuracy")
    latest = labelled.groupBy("ticker").agg(F.max(F.struct("date", "close", "open", "high", "low")).alias("row"))
    scored, labels = _score_directions(
        labelled.where(F.col("direction").isNotNull()), latest.select("ticker", F.col("row.date").alias("as_of"), *[f"row.{c}" for c in PRICE_COLUMNS])
    )
    chances = [
        (F.get("probability", F.lit(labels.index(label))) if label in labels else F.lit(0.0)).alias(f"probability_{label.lower()}") for label in DIRECTIONS
    ]
    write_parquet(scored.select("ticker", "as_of", "predicted_direction", *chances), f"{out}/result")
    return spark.read.parquet(f"{out}/result")
