import pytest
from pyspark.sql import functions as F

from barlake.operators import features, series
from barlake.plans.catalog import Tables
from fixtures import by_key, edge_bars, ramp_bars, with_parsed


def test_direction_labels_on_edge_rows(spark):
    out = series.labelled_bars(with_parsed(edge_bars(spark)))
    got = sorted((r["ticker"], str(r["date"]), r["direction"]) for r in out.collect())
    assert got == [("AAA", "2020-01-03", "DOWN"), ("AAA", "2020-01-06", "UNCHANGED"), ("BBB", "2020-01-06", None)]


def test_prev_close_zero_only_on_first_row(spark):
    out = series.prev_close(with_parsed(edge_bars(spark)))
    got = {(r["ticker"], str(r["date"])): r["prev_close"] for r in out.collect()}
    assert got[("AAA", "2020-01-02")] == 0.0
    assert got[("BBB", "2020-01-03")] == 0.0  # a real zero close
    assert got[("BBB", "2020-01-06")] == 55.0
    assert ("CCC", "None") not in got


def test_nan_difference_is_unchanged(spark):
    rows = [("2020-01-02", "N", 1.0, 1.0, 1.0, 5.0, 1), ("2020-01-03", "N", 1.0, 1.0, 1.0, float("nan"), 1)]
    df = spark.createDataFrame(rows, "date string, ticker string, open double, high double, low double, close double, volume bigint")
    (row,) = series.labelled_bars(with_parsed(df)).collect()
    assert row["direction"] == "UNCHANGED"


def test_ramp_labels_and_sma(spark):
    bars = with_parsed(ramp_bars(spark))
    labelled = series.labelled_bars(bars)
    assert labelled.count() == 120
    assert {r["direction"] for r in labelled.collect()} == {"UP"}
    sma = series.sma_rows(bars)
    rows = sma.collect()
    assert len(rows) == 75
    for r in rows:
        k = int(r["ticker"][1:])
        assert r["sma"] == pytest.approx(r["close"] - 5.5 * k)
        assert r["sma"] == pytest.approx(sum(r[f"lag_{i}"] for i in range(1, 11)) / 10)


def test_current_sma_scopes_differ(spark):
    sma = series.sma_rows(with_parsed(ramp_bars(spark)))
    per_ticker = by_key(series.current_sma(sma), "ticker", "current_sma")
    assert per_ticker == {f"T{k}": pytest.approx(100 + 20.5 * k) for k in range(1, 6)}
    global_ = by_key(series.current_sma_global(sma), "ticker", "current_sma")
    assert global_ == {f"T{k}": pytest.approx(100 + 24.5 * k) for k in range(1, 6)}


@pytest.mark.parametrize("bucket", ["month", "year"])
def test_bucketed_lags_equal_single_window(spark, sf_small, bucket):
    """Splitting each ticker's series into calendar buckets changes no row."""
    bars = Tables(spark, sf_small).bars()
    plain = series.close_lags(bars, bucket=None)
    split = series.close_lags(bars, bucket=bucket)
    assert plain.count() == split.count()
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_bucket_context_spans_short_buckets(spark):
    """A bucket with fewer rows than the window still gets its context from
    earlier buckets (here one row per month, lag 3 across four months)."""
    rows = [(f"2020-{m:02d}-15", "T", 1.0, 1.0, 1.0, float(m), 1) for m in range(1, 7)]
    df = with_parsed(spark.createDataFrame(rows, "date string, ticker string, open double, high double, low double, close double, volume bigint"))
    out = series.ordered_lags(df, "close", 3, bucket="month").orderBy("date").collect()
    assert [(r["lag_1"], r["lag_2"], r["lag_3"]) for r in out][3:] == [(3.0, 2.0, 1.0), (4.0, 3.0, 2.0), (5.0, 4.0, 3.0)]
    assert out[0]["lag_1"] is None and out[2]["lag_3"] is None


def test_ticker_encoding_ramp(spark):
    sma = series.sma_rows(with_parsed(ramp_bars(spark)))
    enc = {r["ticker"]: (r["ticker_index"], r["ticker_encoded"]) for r in features.ticker_encodings(sma).collect()}
    assert enc["T1"] == (0.0, [1.0, 0.0, 0.0, 0.0])
    assert enc["T5"] == (4.0, [0.0, 0.0, 0.0, 0.0])


def test_encoding_needs_no_condition_for_each_slot(spark):
    index = spark.range(3).selectExpr("cast(id AS double) AS i", "3 AS k")
    encoded = features.one_hot(index, "i", "k", "slots")
    assert [r["slots"] for r in encoded.orderBy("i").collect()] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]
    assert "transform" not in encoded._jdf.queryExecution().optimizedPlan().toString()


def test_wide_arrays_are_written_from_sparse_vectors(spark):
    """No row's array is put together from parts, which costs a pass over all slots for each."""
    rows = [("2020-01-02", "A", 5.0, 4.0), ("2020-01-03", "A", 6.0, 0.0), ("2020-01-02", "B", 7.0, float("nan")), ("2020-01-02", "C", 8.0, 3.0)]
    sma = spark.createDataFrame(rows, "date string, ticker string, close double, sma double")
    built, encoded = features.sma_formula_features(sma), features.with_ticker_encoding(sma)
    got = [(r["date"][-2:], r["ticker"], str(r["features"]), r["label"]) for r in built.orderBy("ticker", "date").collect()]
    assert got == [
        ("02", "A", "[4.0, 1.0, 0.0]", 5.0),
        ("03", "A", "[0.0, 1.0, 0.0]", 6.0),
        ("02", "B", "[nan, 0.0, 1.0]", 7.0),
        ("02", "C", "[3.0, 0.0, 0.0]", 8.0),
    ]
    assert {(r["ticker"], *r["ticker_encoded"]) for r in encoded.collect()} == {("A", 1.0, 0.0), ("B", 0.0, 1.0), ("C", 0.0, 0.0)}
    for wide in (built, encoded):
        plan = wide._jdf.queryExecution().optimizedPlan().toString()
        assert "array_repeat" not in plan and "concat" not in plan


def test_single_ticker_encodes_empty(spark):
    sma = series.sma_rows(with_parsed(ramp_bars(spark, tickers=1)))
    (row,) = features.ticker_encodings(sma).collect()
    assert row["ticker_encoded"] == []


def test_split_is_repeatable_and_complete(spark, sf_small):
    labelled = series.labelled_bars(Tables(spark, sf_small).bars())
    a = features.with_split(labelled, 7, 0.7)
    b = features.with_split(labelled.repartition(3), 7, 0.7)
    assert a.select("ticker", "date", "split").exceptAll(b.select("ticker", "date", "split")).count() == 0
    n = a.count()
    share = a.where(F.col("split") == "train").count() / n
    assert abs(share - 0.7) <= 3 / n**0.5


def test_windows_are_partitioned(spark, sf_small):
    from barlake.plans import series_jobs

    plan = series_jobs.trailing_sma(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_lags_read_three_columns_and_equal_one_window(spark, sf_small):
    bars = Tables(spark, sf_small).bars()
    split = series.close_lags(bars)
    assert "ReadSchema: struct<date:date,ticker:string,close:double,_copies:bigint>" in split._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    plain = series.close_lags(bars, bucket=None)
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def _copies_bars(spark):
    # Made-up series with a large group of identical copies in the middle,
    # a NULL close and a repeated key with two versions.
    ddl = "date string, ticker string, open double, high double, low double, close double, volume bigint"
    rows = [(f"2020-01-{d:02d}", "T", 1.0, 1.0, 1.0, float(d), 10) for d in range(1, 15)]
    rows += [("2020-01-15", "T", 1.0, 1.0, 1.0, 15.0, 10)] * 25
    rows += [("2020-01-16", "T", 1.0, 1.0, 1.0, None, 10), ("2020-01-17", "T", 1.0, 1.0, 1.0, 17.0, 10)]
    rows += [("2020-01-18", "T", 1.0, 1.0, 1.0, 18.0, 10), ("2020-01-18", "T", 1.0, 1.0, 1.0, 18.5, 10)]
    rows += [(f"2020-01-{d:02d}", "T", 1.0, 1.0, 1.0, float(d), 10) for d in range(19, 31)]
    rows += [("2020-01-05", "U", 2.0, 2.0, 2.0, 2.0, 1)] * 3
    return with_parsed(spark.createDataFrame(rows, ddl))


@pytest.mark.parametrize("bucket", [None, "month"])
def test_collapsed_lags_equal_window(spark, monkeypatch, bucket):
    monkeypatch.setattr(series, "COPY_CHUNK", 4)
    bars = _copies_bars(spark)
    cols = ["date", "ticker", "close"] + [f"lag_{k}" for k in range(1, 11)] + ["has_prev"]
    plain = series.ordered_lags(bars, "close", 10, bucket=bucket, marker="has_prev", collapse=False).select(*cols)
    folded = series.ordered_lags(bars, "close", 10, bucket=bucket, marker="has_prev", collapse=True).select(*cols)
    assert folded.count() == plain.count() == bars.count()
    assert plain.exceptAll(folded).count() == 0 and folded.exceptAll(plain).count() == 0


def test_default_plan_equals_one_window_on_copies(spark):
    bars = _copies_bars(spark)
    folded = series.sma_rows(bars)
    plain = series.sma_rows(bars, bucket=None)
    assert folded.exceptAll(plain).count() == 0 and plain.exceptAll(folded).count() == 0


def test_lags_read_the_feed_once(spark, sf_tiny):
    """The windows read the stored table of distinct bars, not the feed again."""
    bars = Tables(spark, sf_tiny).bars()
    for result in (series.prev_close(bars), series.sma_rows(bars)):
        assert not set(result.inputFiles()) & set(bars.inputFiles())
