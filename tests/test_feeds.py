import datetime as dt

from pyspark.sql import functions as F

from barlake.operators import corrections, sketches, trades
from barlake.plans.catalog import Tables
from fixtures import with_parsed

TRADES_DDL = (
    "trade_id bigint, ticker string, ts timestamp, received_at timestamp, price double, size bigint, "
    "venue string, conditions array<string>"
)
FIX_DDL = (
    "correction_id bigint, ticker string, date date, action string, open double, high double, low double, "
    "close double, volume bigint, revision int, published_at timestamp"
)


def _t(h, m=0):
    return dt.datetime(2025, 12, 3, h, m)


def test_bars_from_trades(spark):
    rows = [
        (1, "A", _t(15), _t(15), 10.0, 5, "KLMX", []),
        (2, "A", _t(15), _t(15), 11.0, 5, None, None),
        (2, "A", _t(15), _t(15), 11.0, 5, None, None),  # redelivered copy
        (3, "A", _t(20), _t(20), 9.0, 0, "KLMX", ["R"]),
        (4, "A", _t(21), _t(21), None, 7, "KLMX", []),
        (5, "A", _t(20), _t(20), 12.0, 1, "KLMX", []),
    ]
    (bar,) = trades.daily_bars_from_trades(spark.createDataFrame(rows, TRADES_DDL)).collect()
    assert (bar["open"], bar["high"], bar["low"], bar["close"], bar["volume"], bar["trades"]) == (10.0, 12.0, 9.0, 12.0, 11, 4)
    assert str(bar["date"]) == "2025-12-03"
    deduped = trades.dedupe_trades(spark.createDataFrame(rows, TRADES_DDL))
    assert {r["trade_id"]: r["copies"] for r in deduped.collect()}[2] == 2
    assert trades.top_trade_tickers(spark.createDataFrame(rows, TRADES_DDL), 1).first()["trades"] == 5


def test_corrections_winner_rules(spark):
    d = dt.date(2020, 1, 2)
    p = dt.datetime(2020, 1, 3)
    bars = with_parsed(
        spark.createDataFrame(
            [
                ("2020-01-02", "A", 1.0, 1.0, 1.0, 1.0, 1),
                ("2020-01-02", "A", 1.0, 1.0, 1.0, 1.0, 1),
                ("2020-01-02", "B", 2.0, 2.0, 2.0, 2.0, 2),
                ("2020-01-02", "C", 3.0, 3.0, 3.0, 3.0, 3),
                (None, "A", 4.0, 4.0, 4.0, 4.0, 4),
            ],
            "date string, ticker string, open double, high double, low double, close double, volume bigint",
        )
    )
    fixes = spark.createDataFrame(
        [
            (1, "A", d, "upsert", 9.0, 9.0, 9.0, 9.0, 9, 2, p),
            (1, "A", d, "upsert", 9.0, 9.0, 9.0, 9.0, 9, 2, p),
            (2, "A", d, "upsert", 8.0, 8.0, 8.0, 8.0, 8, 1, p + dt.timedelta(days=3)),
            (3, "B", d, "delete", None, None, None, None, None, 1, p),
            (4, "D", d, "upsert", None, 5.0, 5.0, 5.0, 5, 1, p),
            (5, "C", d, "upsert", 7.0, 7.0, 7.0, 7.0, 7, 1, p),
            (6, "C", d, "upsert", 6.0, 6.0, 6.0, 6.0, 6, 1, p + dt.timedelta(hours=1)),
        ],
        FIX_DDL,
    )
    merged = corrections.merge_bar_corrections(bars, fixes).collect()
    got = sorted((r["ticker"], str(r["date"]), r["open"], r["close"]) for r in merged)
    assert got == [("A", "2020-01-02", 9.0, 9.0), ("A", "None", 4.0, 4.0), ("C", "2020-01-02", 6.0, 6.0), ("D", "2020-01-02", None, 5.0)]


def test_approximate_statistics(spark, sf_small):
    bars = Tables(spark, sf_small).bars()
    q = sketches.return_quantiles(bars, 0.01).collect()
    assert all(r["q25"] <= r["q50"] <= r["q75"] for r in q)
    per_date = bars.where(F.col("ticker").isNotNull()).groupBy("date").agg(F.count_distinct("ticker").alias("n"))
    exact = {r["date"]: r["n"] for r in per_date.collect()}
    approx = {r["date"]: r["tickers"] for r in sketches.tickers_per_day(bars).collect()}
    close = sum(1 for d, n in exact.items() if abs(approx[d] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
