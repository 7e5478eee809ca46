import math

import pytest
from pyspark.sql import functions as F

from barlake.functions import parse_bar_date
from barlake.operators import market
from barlake.operators.bars import RAW_BAR_SCHEMA_DDL
from fixtures import by_key, column, edge_bars, with_parsed


def test_daily_return_edge_rows(spark):
    got = column(market.with_daily_return(with_parsed(edge_bars(spark))), "daily_return")
    assert got == [10.0, -10.0, 0.0, None, 10.0, None, 20.0, None]


def test_nan_return_propagates(spark):
    df = spark.createDataFrame([("2020-01-02", "X", 1.0, 1.0, 1.0, float("nan"), 1)], "date string, ticker string, open double, high double, low double, close double, volume bigint")
    (r,) = column(market.with_daily_return(with_parsed(df)), "daily_return")
    assert math.isnan(r)


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.0, 1.000012345), (1.0, 0.999987655)], "open double, close double")
    got = column(market.with_daily_return(df), "daily_return")
    assert got == [0.0012, -0.0012]


def test_market_average_per_date_keeps_null_date(spark):
    avg = market.avg_daily_return(with_parsed(edge_bars(spark)))
    rows = avg.collect()
    assert [r["date"] is None for r in rows][0]  # NULL date sorts first
    got = {str(r["date"]): r["avg_daily_return"] for r in rows}
    assert got == {"None": 20.0, "2020-01-02": 10.0, "2020-01-03": 0.0, "2020-01-06": 0.0}


def test_returns_with_market_avg_drops_undated_rows(spark):
    out = market.returns_with_market_avg(with_parsed(edge_bars(spark)))
    assert out.count() == 7
    assert "CCC" not in column(out, "ticker")
    dates = column(out, "date")
    assert dates == sorted(dates)


def test_avg_traded_value(spark):
    got = by_key(market.avg_traded_value(edge_bars(spark)), "ticker", "avg_traded_value_k")
    assert got == {"AAA": 201.67, "BBB": 3.67, "CCC": None, None: None}


def test_trading_days_and_volatility(spark):
    bars = with_parsed(edge_bars(spark))
    assert market.trading_days(bars).first()["trading_days"] == 3
    vol = by_key(market.annualized_volatility(bars), "ticker", "annualized_volatility")
    assert vol["AAA"] == pytest.approx(10.0 * math.sqrt(3))
    assert vol["BBB"] is None and vol["CCC"] is None and vol[None] is None
    assert by_key(market.annualized_volatility(bars, periods=252), "ticker", "annualized_volatility")["AAA"] == pytest.approx(10 * math.sqrt(252))


def test_top_k_reports(spark):
    raw = edge_bars(spark)
    assert [tuple(r) for r in market.most_traded(raw).collect()] == [("AAA", 201.67)]
    top = market.most_volatile(with_parsed(raw), k=4).collect()
    assert top[0]["ticker"] == "AAA" and all(r["annualized_volatility"] is None for r in top[1:])


def test_most_volatile_puts_nan_last(spark):
    rows = [("2020-01-0%d" % d, t, 1.0, 1.0, 1.0, c, 1) for d, t, c in [(2, "N", float("nan")), (3, "N", 2.0), (2, "V", 1.5), (3, "V", 0.5)]]
    df = spark.createDataFrame(rows, "date string, ticker string, open double, high double, low double, close double, volume bigint")
    assert market.most_volatile(with_parsed(df)).first()["ticker"] == "V"


def test_latest_and_sorted_bars(spark):
    bars = with_parsed(edge_bars(spark))
    latest = market.latest_bars(bars, n=2).collect()
    assert [(str(r["date"]), r["ticker"]) for r in latest] == [("2020-01-06", "AAA"), ("2020-01-06", "BBB")]
    ordered = market.bars_by_date(bars).collect()
    assert ordered[0]["date"] is None
    assert [r["ticker"] for r in ordered[1:3]] == ["AAA", "BBB"]


def test_exchange_average_drops_unlisted(spark):
    listings = spark.createDataFrame([("AAA", "X1"), ("BBB", "X2")], "ticker string, exchange string")
    out = market.avg_daily_return_by_exchange(with_parsed(edge_bars(spark)), listings)
    got = {(r["exchange"], str(r["date"])): (r["avg_daily_return"], r["bars"]) for r in out.collect()}
    assert got[("X1", "2020-01-02")] == (10.0, 1)
    assert got[("X2", "2020-01-02")] == (None, 1)
    assert all(k[0] in ("X1", "X2") for k in got)


def test_strict_dates(spark):
    # Made-up date texts covering the junk shapes a feed delivers.
    texts = ["2019-02-30", " 2019-03-04", "2019/03/04", "20190304", "N/A", "", None, "2019-03-04", "2019-3-4"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [str(x) if x else None for x in column(df.select(parse_bar_date("d").alias("p")), "p")]
    assert got == [None] * 7 + ["2019-03-04", None]


def test_plan_has_no_python_udf(spark, sf_small):
    from barlake.plans import market_jobs

    plan = market_jobs.returns_with_market_avg(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_monthly_bars_pass_over_missing_values(spark):
    nan = float("nan")
    rows = [
        ("2020-01-02", "T", None, 5.0, 1.0, 2.0, 10), ("2020-01-02", "T", None, 5.0, 1.0, 2.0, 10),
        ("2020-01-03", "T", 3.0, nan, 0.5, 4.0, None), ("2020-01-06", "T", 9.0, 4.0, 2.0, nan, 5),
        ("2020-02-03", "T", None, None, None, None, None), ("bad", "T", 1.0, 1.0, 1.0, 1.0, 1),
    ]
    from barlake.operators.bars import typed_bars
    from barlake.operators.market import monthly_bars

    ddl = "date string, ticker string, open double, high double, low double, close double, volume bigint"
    found = monthly_bars(typed_bars(spark.createDataFrame(rows, ddl))).orderBy("month").collect()
    assert [tuple(r)[2:] for r in found] == [(3.0, 5.0, 0.5, 4.0, 15, 3), (None, None, None, None, None, 1)]


def test_a_ticker_with_nan_values_ranks_as_most_traded(spark):
    """NaN counts as larger than any number and NULL as smaller, as in any descending sort."""
    rows = [("2020-01-02", name, 1.0, 1.0, 1.0, close, 10) for name, close in [("A", 5.0), ("B", float("nan")), ("C", None)]]
    ranked = market.most_traded(with_parsed(spark.createDataFrame(rows, RAW_BAR_SCHEMA_DDL)), 3)
    assert [r["ticker"] for r in ranked.collect()] == ["B", "A", "C"]


def test_market_beta_of_constant_returns(spark):
    """Neither a ticker nor a market that never changes has a correlation."""

    def betas(returns):
        rows = [(f"2020-01-{day:02d}", name, 100.0, 0.0, 0.0, 100.0 + r, 1) for day, name, r in returns]
        found = market.market_beta(with_parsed(spark.createDataFrame(rows, RAW_BAR_SCHEMA_DDL))).collect()
        return {row["ticker"]: tuple(row)[1:] for row in found}

    moving = betas([(1, "A", 1.0), (2, "A", 1.0), (3, "A", 1.0), (1, "B", 2.0), (2, "B", 4.0), (3, "B", 6.0)])
    assert moving["A"] == pytest.approx((3, 0.0, 1.0, None)) and moving["B"] == pytest.approx((3, 2.0, -1.0, 1.0))
    # every date's mean is 0.2, from three returns, one, and three again
    still = betas([(1, "A", 0.1), (1, "B", 0.2), (1, "C", 0.3), (2, "A", 0.2), (3, "A", 0.3), (3, "A", 0.1), (3, "A", 0.2)])
    assert still == {"A": (5, None, None, None), "B": (1, None, None, None), "C": (1, None, None, None)}
