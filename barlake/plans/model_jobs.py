"""Model jobs: the next-day close regression and the direction classifier.

Both splits are repeatable hashes of a seed and the row key. Encoders and
label indexes are fitted on all rows before the split, so the held-out
metrics are not a backtest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import features, models, series
from barlake.plans.catalog import Tables
from barlake.plans.series_jobs import CURRENT_SMA_SQL, SMA_ROWS_SQL, TICKER_INDEX_SQL, duck_split
from barlake.session import cut_lineage, materialize_small, work_root

DEFAULT_SEED = 42

# ------------------------------------------------------------- close model


def _sma(spark: SparkSession, folder: str) -> DataFrame:
    """The moving-average table, computed once for the fit and the scoring."""
    return cut_lineage(series.sma_rows(Tables(spark, folder).bars()))


def _split_sma(sma: DataFrame, seed: int) -> DataFrame:
    return features.with_split(sma, seed, features.REGRESSION_TRAIN_FRACTION)


def fit_close_model(spark: SparkSession, folder: str) -> DataFrame:
    """Slope on the moving average and per-ticker offsets, fitted on every row."""
    return models.close_model_terms(models.fit_close(_sma(spark, folder)))


_WITHIN = f"""
(SELECT ticker, count(*) AS n, avg(sma) AS mx, avg(close) AS my,
        covar_pop(sma, close) AS cxy, var_pop(sma) AS vxx
 FROM ({SMA_ROWS_SQL}) s GROUP BY ticker)
"""
_SLOPE = f"(SELECT CASE WHEN sum(vxx * n) = 0 THEN NULL ELSE sum(cxy * n) / sum(vxx * n) END FROM {_WITHIN} w)"

FIT_CLOSE_MODEL_SQL = f"""
SELECT 'sma' AS term, {_SLOPE} AS estimate
UNION ALL
SELECT 'offset:' || ticker AS term, my - {_SLOPE} * mx AS estimate FROM {_WITHIN} w
"""


def training_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Close minus fitted value for every moving-average row (fit on all rows)."""
    sma = _sma(spark, folder)
    scored = models.predict_close(sma, models.fit_close(sma))
    return scored.select(
        "ticker", "date", "close", "prediction", (F.col("close") - F.col("prediction")).alias("residual")
    )


TRAINING_RESIDUALS_SQL = f"""
SELECT s.ticker, s.date, s.close, {_SLOPE} * s.sma + (w.my - {_SLOPE} * w.mx) AS prediction,
       s.close - ({_SLOPE} * s.sma + (w.my - {_SLOPE} * w.mx)) AS residual
FROM ({SMA_ROWS_SQL}) s JOIN {_WITHIN} w ON s.ticker = w.ticker
"""


def training_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample RMSE and R squared of the close model fitted on all rows."""
    sma = _sma(spark, folder)
    scored = models.predict_close(sma, models.fit_close(sma))
    return models.regression_metrics(scored).select("rmse", "r2", "rows")


TRAINING_METRICS_SQL = f"""
SELECT sqrt(avg(residual * residual)) AS rmse,
       1 - sum(residual * residual) / (var_pop(close) * count(*)) AS r2,
       CAST(count(*) AS BIGINT) AS rows
FROM ({TRAINING_RESIDUALS_SQL}) r
"""


def predict_close(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out predictions of the model fitted on a 75% split."""
    split = _split_sma(_sma(spark, folder), seed)
    coef = models.fit_close(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test")
    return models.predict_close(test, coef).select("ticker", "date", "close", "sma", "prediction")


_SPLIT_SMA = f"(SELECT *, {duck_split(DEFAULT_SEED, 0.75)} AS split FROM ({SMA_ROWS_SQL}) s)"
_TRAIN_WITHIN = f"""
(SELECT ticker, count(*) AS n, avg(sma) AS mx, avg(close) AS my,
        covar_pop(sma, close) AS cxy, var_pop(sma) AS vxx
 FROM {_SPLIT_SMA} t WHERE split = 'train' GROUP BY ticker)
"""
_TRAIN_SLOPE = (
    f"(SELECT CASE WHEN sum(vxx * n) = 0 THEN NULL ELSE sum(cxy * n) / sum(vxx * n) END FROM {_TRAIN_WITHIN} w)"
)

PREDICT_CLOSE_SQL = f"""
SELECT s.ticker, s.date, s.close, s.sma, {_TRAIN_SLOPE} * s.sma + (w.my - {_TRAIN_SLOPE} * w.mx) AS prediction
FROM {_SPLIT_SMA} s LEFT JOIN {_TRAIN_WITHIN} w ON s.ticker = w.ticker
WHERE s.split = 'test'
"""


def regression_metrics(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out RMSE and R squared of the model fitted on a 75% split."""
    scored = predict_close(spark, folder, seed)
    return models.regression_metrics(scored).select(
        "rmse", "r2", F.col("rows").alias("test_rows")
    )


REGRESSION_METRICS_SQL = f"""
SELECT sqrt(avg((close - prediction) * (close - prediction))) AS rmse,
       1 - sum((close - prediction) * (close - prediction)) / (var_pop(close) * count(*)) AS r2,
       CAST(count(*) AS BIGINT) AS test_rows
FROM ({PREDICT_CLOSE_SQL}) p
"""


@dataclass
class Forecast:
    """Result of the next-day forecast plan."""

    forecast: DataFrame
    coefficients: DataFrame
    training_metrics: DataFrame
    test_metrics: DataFrame


def build_forecast(bars: DataFrame, seed: int = DEFAULT_SEED, n: int = series.SMA_WINDOW) -> Forecast:
    """The forecast plan: moving-average table, ticker encoder on all rows,
    hashed 75 / 25 split, fit, in-sample and held-out metrics, and one
    forecast per ticker from its current moving average."""
    sma = cut_lineage(series.sma_rows(bars, n))
    encodings = features.ticker_encodings(sma)
    split = _split_sma(sma, seed)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    coef = models.sized_coefficients(models.fit_close(train))
    current = series.current_sma(sma, n)
    forecast = models.predict_close(
        encodings.select("ticker", "ticker_encoded").join(current, "ticker", "inner"),
        coef,
        sma_col="current_sma",
        sized=True,
    ).select("ticker", "ticker_encoded", "current_sma", F.col("prediction").alias("predicted_close"))
    return Forecast(
        forecast=forecast,
        coefficients=coef,
        training_metrics=models.regression_metrics(models.predict_close(train, coef, sized=True)),
        test_metrics=models.regression_metrics(models.predict_close(test, coef, sized=True)),
    )


def _write_program(spark: SparkSession, output: str, result: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """Write a program's result and its reports under ``output``, replacing earlier ones."""
    for name, report in reports.items():
        report.coalesce(1).write.mode("overwrite").parquet(f"{output}/{name}")
    result.write.mode("overwrite").parquet(f"{output}/result")
    return spark.read.parquet(f"{output}/result")


def next_day_forecast(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, output: str | None = None
) -> DataFrame:
    """Each ticker's next close forecast from its latest ten closes.

    Writes the forecast to ``result`` and the model's errors to
    ``training_metrics`` and ``test_metrics`` under ``output`` (by default a
    new work folder).
    """
    run = build_forecast(Tables(spark, folder).bars(), seed)
    reports = {"training_metrics": run.training_metrics, "test_metrics": run.test_metrics}
    return _write_program(spark, output or work_root(spark, "next_day_forecast"), run.forecast, reports)


NEXT_DAY_FORECAST_SQL = f"""
WITH e AS (SELECT ticker, ticker_index,
                  list_transform(range(0, k - 1), lambda i: CASE WHEN i = ticker_index THEN 1.0 ELSE 0.0 END::DOUBLE)
                    AS ticker_encoded
           FROM (SELECT *, count(*) OVER () AS k FROM ({TICKER_INDEX_SQL}) t) x)
SELECT e.ticker, e.ticker_encoded, c.current_sma,
       {_TRAIN_SLOPE} * c.current_sma + (w.my - {_TRAIN_SLOPE} * w.mx) AS predicted_close
FROM e JOIN ({CURRENT_SMA_SQL}) c ON e.ticker = c.ticker LEFT JOIN {_TRAIN_WITHIN} w ON e.ticker = w.ticker
"""


def attach_forecast_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct ticker table joined with each ticker's current average by ticker."""
    sma = _sma(spark, folder)
    tickers = features.frequency_index(sma, "ticker", "ticker_index").select("ticker", "ticker_index")
    return tickers.join(series.current_sma(sma), "ticker", "inner").select(
        "ticker", "ticker_index", "current_sma"
    )


ATTACH_FORECAST_BY_TICKER_SQL = f"""
SELECT t.ticker, t.ticker_index, c.current_sma
FROM ({TICKER_INDEX_SQL}) t JOIN ({CURRENT_SMA_SQL}) c ON t.ticker = c.ticker
"""


# -------------------------------------------------------- direction model


@dataclass
class DirectionRun:
    model: models.DirectionModel
    predictions: DataFrame
    accuracy: DataFrame


def build_direction_classifier(bars: DataFrame, seed: int = DEFAULT_SEED) -> DirectionRun:
    """Label, index labels on all labelled rows, split 70 / 30, fit, score, evaluate."""
    labelled = series.labelled_bars(bars)
    # The labelled rows feed the index, the fit and the scoring: computed once. Files of
    # even size give each of the optimiser's many steps as few tasks as the data needs.
    priced = materialize_small(
        labelled.where(
            F.col("open").isNotNull()
            & F.col("high").isNotNull()
            & F.col("low").isNotNull()
            & F.col("close").isNotNull()
            & F.col("direction").isNotNull()
        ).select("ticker", "date", "open", "high", "low", "close", "direction").hint("rebalance"),
        "labelled-bars",
    )
    index = features.direction_index(priced)
    # At most three labels reach the driver, in index order.
    labels = [r["direction"] for r in index.orderBy("direction_index").select("direction").collect()]
    # Three labels: the index is an expression, not a join on a three-valued key.
    position = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("direction"))
    indexed = priced.withColumn("direction_index", (position - 1).cast("double"))
    split = features.with_split(indexed, seed, features.DIRECTION_TRAIN_FRACTION)
    model = models.fit_direction(split.where(F.col("split") == "train"), labels)
    scored = models.predict_direction(model, split.where(F.col("split") == "test"))
    return DirectionRun(model=model, predictions=scored, accuracy=models.classification_accuracy(scored))


def fit_direction_model(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Coefficients of the direction classifier, one row per (direction, term)."""
    run = build_direction_classifier(Tables(spark, folder).bars(), seed)
    return run.model.terms(spark)


def predict_direction(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out rows with class probabilities, predicted index and label."""
    run = build_direction_classifier(Tables(spark, folder).bars(), seed)
    return run.predictions.select(
        "ticker", "date", "direction", "probability", "prediction", "predicted_direction"
    )


def direction_accuracy(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out accuracy and test error of the direction classifier."""
    return build_direction_classifier(Tables(spark, folder).bars(), seed).accuracy


def direction_classification(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, output: str | None = None
) -> DataFrame:
    """The whole classifier program; returns the scored held-out rows.

    Writes them to ``result`` and the accuracy and test error to ``accuracy``
    under ``output`` (by default a new work folder).
    """
    run = build_direction_classifier(Tables(spark, folder).bars(), seed)
    scored = run.predictions.select("ticker", "date", "direction", "predicted_direction")
    return _write_program(spark, output or work_root(spark, "direction_classification"), scored, {"accuracy": run.accuracy})
