import math

from pyspark.sql import functions as F

from barlake.operators import quality
from fixtures import edge_bars, with_parsed

BARS_DDL = "date string, ticker string, open double, high double, low double, close double, volume bigint"


def test_null_audits(spark):
    raw = edge_bars(spark)
    assert quality.null_rows(raw, "all").count() == 1
    assert quality.null_rows(raw, "any").count() == 3
    assert quality.drop_incomplete(with_parsed(raw)).count() == 5


def test_ticker_match_is_literal(spark):
    # A made-up ticker text with a quote must match itself and nothing else.
    rows = [("2020-01-02", "O'K", 1.0, 1.0, 1.0, 1.0, 1), ("2020-01-02", "ZVQ ", 1.0, 1.0, 1.0, 1.0, 1), ("2020-01-02", "ZVQ", 1.0, 1.0, 1.0, 1.0, 1)]
    df = spark.createDataFrame(rows, BARS_DDL)
    assert quality.for_ticker(df, "O'K").count() == 1
    assert quality.for_ticker(df, "ZVQ").count() == 1


def test_describe_long_form(spark):
    rows = [("2020-01-02", "A", 1.0, 2.0, 0.5, float("nan"), 10), ("2020-01-03", "B", 3.0, 4.0, 1.5, 2.0, None)]
    out = {(r["column_name"], r["statistic"]): (r["value"], r["text_value"]) for r in quality.describe_bars(spark.createDataFrame(rows, BARS_DDL)).collect()}
    assert len(out) == 35
    assert out[("open", "mean")][0] == 2.0
    assert math.isnan(out[("close", "max")][0]) and out[("close", "min")][0] == 2.0
    assert out[("volume", "count")][0] == 1.0 and out[("volume", "stddev")][0] is None
    assert out[("date", "min")] == (None, "2020-01-02") and out[("ticker", "max")] == (None, "B")


def test_correlation_constant_column_is_null(spark):
    rows = [("d", "T", float(i), 2.0 * i, 5.0, 1.0 * i, i) for i in range(1, 6)]
    out = {(r["x"], r["y"]): r["pearson"] for r in quality.correlation_matrix(spark.createDataFrame(rows, BARS_DDL)).collect()}
    assert len(out) == 16
    assert out[("open", "high")] == 1.0 or abs(out[("open", "high")] - 1.0) < 1e-12
    assert out[("low", "low")] is None and out[("open", "low")] is None
    assert out[("open", "open")] == 1.0


def test_quality_report_and_quarantine(spark):
    rows = [
        ("2020-01-02", "A", 1.0, 1.0, 1.0, 1.0, 1),
        ("2020-01-02", "A", 1.0, 1.0, 1.0, 1.0, 1),
        ("2020-01-02", "A", 1.0, 1.0, 1.0, 2.0, 1),
        ("2020/01/02", "A", 0.0, 1.0, 1.0, float("nan"), 1),
        (None, None, None, None, None, None, None),
    ]
    raw = spark.createDataFrame(rows, BARS_DDL)
    r = quality.bar_quality_report(raw).first().asDict()
    assert r == {
        "total_rows": 5,
        "all_null_rows": 1,
        "incomplete_rows": 2,
        "bad_date_rows": 2,
        "zero_open_rows": 1,
        "duplicate_rows": 1,
        "duplicate_key_rows": 3,
    }
    clean, quarantined = quality.split_duplicate_keys(with_parsed(raw))
    q = quarantined.collect()
    assert len(q) == 3 and {(x["copies"], x["distinct_versions"]) for x in q} == {(3, 2)}
    assert clean.count() == 2


def test_unknown_tickers(spark):
    listings = spark.createDataFrame([("AAA",)], "ticker string")
    listed, unknown = quality.split_unknown_tickers(edge_bars(spark), listings)
    assert listed.count() == 3
    assert sorted(x["ticker"] or "" for x in unknown.collect()) == ["", "BBB", "BBB", "BBB", "CCC"]
    assert F is not None
