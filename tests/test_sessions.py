"""Values per session, bar versions and trading bursts on small made-up feeds."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from barlake.operators import trend
from barlake.operators.bar_versions import bar_versions, known_at
from barlake.operators.bars import BAR_SCHEMA_DDL
from barlake.operators.market_index import index_levels, monthly_members, traded_sessions
from barlake.operators.sessions import ewma_volatility, max_drawdown
from barlake.operators.similarity import similar_tickers
from barlake.operators.trades import trading_bursts, with_last_close

UTC = datetime.timezone.utc
START = datetime.datetime(2025, 12, 3, 23, 50, tzinfo=UTC)
TRADES = "trade_id bigint, ticker string, ts timestamp, price double, size bigint"


def closes(spark, days):
    """Bars of one ticker on the given days of January 2025, each opening at 100."""
    rows = [(datetime.date(2025, 1, day), "A", 100.0, None, None, close, 1) for day, close in days]
    return spark.createDataFrame(rows, BAR_SCHEMA_DDL)


def brute_force_bursts(rows, gap):
    found = []
    for _, ticker, ts, price, size in sorted(set(rows), key=lambda r: (r[1], r[2])):
        if not found or found[-1][0] != ticker or ts - found[-1][2] > gap:
            found.append([ticker, ts, ts, 0, 0, [], 0])
        burst = found[-1]
        burst[2], burst[3], burst[4] = ts, burst[3] + 1, burst[4] + (size or 0)
        if price is not None and not math.isnan(price):
            burst[5].append(price)
    return sorted((t, a.timestamp(), b.timestamp(), n, v, min(p, default=None), max(p, default=None)) for t, a, b, n, v, p, _ in found)


@pytest.mark.parametrize("seconds", [1, 60, 300])
def test_bursts_equal_brute_force(spark, seconds):
    source = random.Random(seconds)
    rows = [
        (i, source.choice("AAAAB"), START + datetime.timedelta(seconds=source.choice([30, 60]) * source.randrange(400)), source.choice([None, math.nan, 1.0, 2.5]), source.choice([None, 0, 5]))
        for i in range(150)
    ]
    gap = datetime.timedelta(seconds=seconds)
    got = trading_bursts(spark.createDataFrame(rows + rows[:20], TRADES), gap).collect()
    assert sorted((r.ticker, r.started_at.timestamp(), r.ended_at.timestamp(), r.trades, r.volume, r.low, r.high) for r in got) == brute_force_bursts(rows, gap)


def test_a_pause_as_long_as_the_gap_ends_no_burst(spark):
    gap = datetime.timedelta(minutes=5)
    moments = [START, START + gap, START + 2 * gap + datetime.timedelta(microseconds=1)]
    rows = [(i, "A", ts, 1.0, 1) for i, ts in enumerate(moments)]
    assert sorted(r.trades for r in trading_bursts(spark.createDataFrame(rows, TRADES), gap).collect()) == [1, 2]


def test_last_close_is_of_an_earlier_date(spark):
    bars = closes(spark, [(2, 10.0), (2, 12.0), (3, math.nan), (6, 0.0), (7, 99.0)])
    at = [datetime.datetime(2025, 1, day, 15, tzinfo=UTC) for day in (2, 3, 6, 7)]
    rows = [(i, "A", ts, 15.0, 1) for i, ts in enumerate(at)] + [(9, "B", at[0], 1.0, 1), (10, "A", at[1], None, 1)]
    got = {r.trade_id: (r.last_date and r.last_date.day, r.last_close, r.change_pct) for r in with_last_close(spark.createDataFrame(rows + rows, TRADES), bars).collect()}
    assert got == {0: (None, None, None), 1: (2, 12.0, 25.0), 2: (2, 12.0, 25.0), 3: (6, 0.0, None), 9: (None, None, None), 10: (2, 12.0, None)}


def test_each_correction_stands_from_its_publication(spark):
    def row(number, action, close, revision, hour):
        return (number, "A", datetime.date(2025, 1, 2), action, None, None, None, close, None, revision, datetime.datetime(2025, 1, 3, hour, tzinfo=UTC))

    corrections = spark.createDataFrame(
        # revision 1 arrives after revision 2 and never stands; one correction is delivered twice
        [row(1, "upsert", 11.0, 2, 9), row(2, "upsert", 12.0, 1, 10), row(3, "delete", None, 3, 11), row(4, "upsert", 14.0, 4, 12), row(4, "upsert", 14.0, 4, 12)],
        "correction_id bigint, ticker string, date date, action string, open double, high double, low double, close double, volume bigint, revision int, published_at timestamp",
    )
    versions = bar_versions(closes(spark, [(2, 10.0), (3, 20.0)]), corrections)
    assert versions.count() == 4
    seen = [[r.close for r in known_at(versions.where("close <> 20"), datetime.datetime(2025, 1, 3, hour, tzinfo=UTC)).collect()] for hour in (8, 9, 10, 11, 12, 13)]
    assert seen == [[10.0], [11.0], [11.0], [], [14.0], [14.0]]
    assert known_at(versions, datetime.datetime(2030, 1, 1, tzinfo=UTC)).count() == 2


@pytest.mark.parametrize("decay", [0.94, 0.5, 0.001])
def test_volatility_follows_the_recursion(spark, decay):
    first = datetime.date(1990, 1, 1)
    source = random.Random(5)
    returns = [round(source.uniform(-9, 9), 2) for _ in range(9000)]
    rows = [(first + datetime.timedelta(days=i), "A", 100.0, None, None, 100.0 + r, 1) for i, r in enumerate(returns)]
    got = [r.ewma_volatility for r in ewma_volatility(spark.createDataFrame(rows, BAR_SCHEMA_DDL), decay).orderBy("date").collect()]
    variance = returns[0] ** 2
    for r, volatility in zip(returns, got, strict=True):
        variance = decay * variance + (1 - decay) * r * r
        assert volatility == pytest.approx(math.sqrt(variance), rel=1e-6)


def test_first_of_equal_drawdowns_counts(spark):
    row = max_drawdown(closes(spark, [(2, 50.0), (3, 100.0), (6, 100.0), (7, 50.0), (8, 80.0), (9, 50.0)])).first()
    assert (row.max_drawdown_pct, row.peak_date.day, row.trough_date.day) == (50.0, 3, 7)
    assert tuple(max_drawdown(closes(spark, [(2, 1.0), (3, 2.0)])).first()) == ("A", 0.0, None, None)


def test_partners_are_the_same_however_tickers_are_dealt(spark):
    source = random.Random(8)
    market = [source.gauss(0, 2) for _ in range(80)]
    rows = []
    for number in range(12):  # the last one never moves, and every other one misses the first days
        for i, common in enumerate(market[number % 2 * 15 :]):
            change = 1.0 if number == 11 else round(common * number / 5 + source.gauss(0, 2), 2)
            rows.append((datetime.date(2025, 1, 1) + datetime.timedelta(days=i + number % 2 * 15), f"T{number:02}", 100.0, None, None, 100.0 + change, 1))
    bars = spark.createDataFrame(rows, BAR_SCHEMA_DDL)
    whole, dealt = ([tuple(r) for r in similar_tickers(bars, 3, block_size=size).orderBy("ticker", "rank").collect()] for size in (100, 3))
    assert [r[:3] + r[4:] for r in whole] == [r[:3] + r[4:] for r in dealt]
    assert len(whole) == 11 * 3 and "T11" not in {r[2] for r in whole}
    assert {r[4] for r in whole} == {65, 80}
    assert similar_tickers(bars, 3, min_dates=81).count() == 0


def test_index_members_come_from_the_month_before(spark):
    def bar(month, day, ticker, close, volume):
        return (datetime.date(2025, month, day), ticker, 1.0, None, None, close, volume)

    rows = [bar(1, 2, "A", 10.0, 9), bar(1, 2, "B", 10.0, 9), bar(1, 2, "C", 10.0, None), bar(2, 3, "A", 11.0, 1), bar(2, 3, "B", 5.0, 7), bar(2, 4, "A", 22.0, 1), bar(4, 1, "B", 9.0, 1)]
    sessions = traded_sessions(spark.createDataFrame(rows + rows[:1], BAR_SCHEMA_DDL))
    members = monthly_members(sessions, 1)
    assert sorted((r.month.month, r.ticker) for r in members.collect()) == [(2, "A"), (3, "B"), (5, "B")]
    got = [(r.date.day, r.members, r.index_level) for r in index_levels(sessions, members).orderBy("date").collect()]
    assert got == [(3, 1, pytest.approx(110.0)), (4, 1, pytest.approx(220.0))]


def test_a_ticker_is_held_only_above_its_average(spark):
    closes = {"UP": [10.0, 10.0, 11.0, 22.0], "FLAT": [5.0, 5.0, 5.0, 10.0], "NEW": [1.0, 2.0]}
    rows = [(f"2024-01-0{day + 1}", ticker, close) for ticker, series in closes.items() for day, close in enumerate(series)]
    sessions = spark.createDataFrame(rows, "date string, ticker string, close double").withColumn("date", F.to_date("date"))
    found = trend.compare_with_market(trend.trend_returns(sessions, n=2)).collect()
    assert [(str(r.date), r.tickers, r.held, r.market_return, r.strategy_return, r.market_value, r.strategy_value) for r in found] == [("2024-01-04", 2, 1, 1.0, 1.0, 2.0, 2.0)]
    assert trend.compare_with_market(trend.trend_returns(sessions.where("false"))).count() == 0
