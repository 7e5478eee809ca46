import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.operators import models, series
from barlake.plans import model_jobs
from barlake.plans.catalog import Tables
from fixtures import by_key, ramp_bars, with_parsed


def test_close_model_on_ramp(spark):
    sma = series.sma_rows(with_parsed(ramp_bars(spark)))
    coef = models.fit_close(sma)
    terms = by_key(models.close_model_terms(coef), "term", "estimate")
    assert terms["sma"] == pytest.approx(1.0)
    for k in range(1, 6):
        assert terms[f"offset:T{k}"] == pytest.approx(5.5 * k)
    metrics = models.regression_metrics(models.predict_close(sma, coef)).first()
    assert metrics["rmse"] == pytest.approx(0.0, abs=1e-9)
    assert metrics["r2"] == pytest.approx(1.0)


def test_forecast_on_ramp(spark):
    result = model_jobs.build_forecast(with_parsed(ramp_bars(spark)), seed=1)
    got = {r["ticker"]: (r["current_sma"], r["predicted_close"]) for r in result.forecast.collect()}
    for k in range(1, 6):
        assert got[f"T{k}"][0] == pytest.approx(100 + 20.5 * k)
        assert got[f"T{k}"][1] == pytest.approx(100 + 26 * k)


def test_closed_form_equals_least_squares(spark, sf_small):
    """The within-ticker estimator equals a dense least-squares solve with one
    dummy per ticker."""
    sma = series.sma_rows(Tables(spark, sf_small).bars())
    pdf = sma.select("ticker", "sma", "close").toPandas()
    tickers = sorted(pdf["ticker"].unique())
    x = np.column_stack([pdf["sma"].to_numpy()] + [(pdf["ticker"] == t).to_numpy(float) for t in tickers])
    beta, *_ = np.linalg.lstsq(x, pdf["close"].to_numpy(), rcond=None)
    terms = by_key(models.close_model_terms(models.fit_close(sma)), "term", "estimate")
    assert terms["sma"] == pytest.approx(beta[0], rel=1e-8)
    for t, b in zip(tickers, beta[1:]):
        assert terms[f"offset:{t}"] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_constant_sma_gives_null_slope(spark):
    rows = [(f"2021-01-{d:02d}", "C", 1.0, 1.0, 1.0, 5.0, 1) for d in range(1, 16)]
    df = spark.createDataFrame(rows, "date string, ticker string, open double, high double, low double, close double, volume bigint")
    terms = by_key(models.close_model_terms(models.fit_close(series.sma_rows(with_parsed(df)))), "term", "estimate")
    assert terms["sma"] is None


def test_residuals_sum_to_zero_per_ticker(spark, sf_small):
    res = model_jobs.training_residuals(spark, sf_small)
    sums = res.groupBy("ticker").agg(F.sum("residual").alias("s"), F.sum(F.abs("close")).alias("scale")).collect()
    assert all(abs(r["s"]) <= 1e-9 * r["scale"] for r in sums)


def test_held_out_metrics(spark, sf_small):
    m = model_jobs.regression_metrics(spark, sf_small).first()
    assert m["test_rows"] > 0 and m["rmse"] > 0
    assert 0.95 < m["r2"] < 1  # closes stay near their ten-day average


def test_direction_classifier(spark, sf_small):
    run = model_jobs.build_direction_classifier(Tables(spark, sf_small).bars(), seed=42)
    acc = run.accuracy.first()
    most_common = run.predictions.groupBy("direction").count().agg(F.max("count")).first()[0] / run.predictions.count()
    assert most_common < acc["accuracy"] < 1.0
    assert acc["test_error"] == pytest.approx(1.0 - acc["accuracy"])
    preds = run.predictions.select("probability", "predicted_direction", "prediction").collect()
    labels = set(run.model.labels)
    for r in preds[:200]:
        assert sum(r["probability"]) == pytest.approx(1.0)
        assert r["predicted_direction"] in labels
    terms = run.model.terms(spark).collect()
    assert len(terms) == 5 * len(run.model.labels)
    # the terms, in prices, give back the probabilities
    weights = np.array([[t["estimate"] for t in terms if t["direction"] == label] for label in run.model.labels])
    for r in run.predictions.where("not isnan(open + high + low + close)").limit(50).collect():
        scores = weights @ [1.0, r["open"], r["high"], r["low"], r["close"]]
        assert np.exp(scores - scores.max()) / np.exp(scores - scores.max()).sum() == pytest.approx(np.array(r["probability"]), abs=1e-6)
