"""Jobs that compare feeds, on small made-up tables with answers worked out by hand."""

import datetime

from barlake.operators import history, series, trades
from barlake.operators.bars import RAW_BAR_SCHEMA_DDL
from barlake.plans import forecast_jobs, history_jobs
from fixtures import with_parsed

DAY = datetime.date(2024, 1, 2)
CORRECTIONS_DDL = (
    "correction_id bigint, ticker string, date date, action string, open double, high double, low double, close double, "
    "volume bigint, revision int, published_at timestamp"
)
NOON = datetime.datetime(2024, 1, 3, 12)


def save(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_clean_history_settles_variants_conflicts_and_deletes(spark, tmp_path):
    bar = (1.0, 2.0, 1.0, 2.0, 10)
    other = (1.0, 2.0, 1.0, 9.0, 10)
    rows = [("2024-01-02", "AAA", *bar), (" 2024/01/02", "aaa ", *bar), ("20240103", "AAA", *bar), ("2024-01-03", "AAA", *other)]
    rows += [("2024-01-04", "AAA", *bar), ("2024-01-04", "AAA", *other), ("2024-02-30", "AAA", *bar), ("2024-01-02", "ZZZ", *bar), ("2024-01-05", "AAA", *bar)]
    corrections = [
        (1, "AAA", datetime.date(2024, 1, 4), "upsert", *other, 1, NOON),
        (2, "AAA", datetime.date(2024, 1, 5), "delete", None, None, None, None, None, 1, NOON),
        (3, "ZZZ", DAY, "upsert", *bar, 1, NOON),
    ]
    folder = save(spark, tmp_path / "in", daily_bars=(rows, RAW_BAR_SCHEMA_DDL), bar_corrections=(corrections, CORRECTIONS_DDL), listings=([("AAA",)], "ticker string"))
    for _ in range(2):  # a second run replaces the first
        clean = history_jobs.clean_bar_history(spark, folder, str(tmp_path / "out"))
    assert sorted((r.date.day, r.close, r.source) for r in clean.collect()) == [(2, 2.0, "feed"), (4, 9.0, "correction")]
    apart = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted((r.date, r.reason) for r in apart) == [("2024-01-02", "unlisted"), ("2024-01-03", "conflict"), ("2024-02-30", "no_date"), ("20240103", "conflict")]


def test_backfill_adds_the_last_line_of_missing_keys_once(spark, tmp_path):
    bars = [("2024-01-02", "AAA", 1.0, 1.0, 1.0, 1.0, 1)]
    lines = [("a", 1, "ticker,date,close,open,high,low,volume"), ("a", 2, "AAA,2024-01-02,5,5,5,5,5"), ("a", 3, '"BBB",2024-01-02,NaN,"1,2",,3,7')]
    lines += [("b", 1, "date,ticker,open,high,low,close,volume"), ("b", 2, "2024-01-03,AAA,1,2,3,4,5"), ("b", 3, "2024-01-03,AAA,1,2,3,6,5"), ("b", 4, "junk,AAA,1,2,3,4,5")]
    folder = save(spark, tmp_path / "in", daily_bars=(bars, RAW_BAR_SCHEMA_DDL), csv_bar_lines=(lines, "file_name string, line_no int, line string"))
    added = history_jobs.backfill_missing_bars(spark, folder, str(tmp_path / "out")).collect()
    assert sorted((r.ticker, r.date.day, str(r.close), r.open, r.file_name, r.line_no) for r in added) == [("AAA", 3, "6.0", 1.0, "b", 3), ("BBB", 2, "nan", None, "a", 3)]
    filled = spark.read.parquet(str(tmp_path / "out" / "daily_bars"))
    assert filled.count() == 3
    dropped = spark.read.parquet(str(tmp_path / "out" / "added"))
    assert history.bars_missing_from(with_parsed(filled), dropped).count() == 0


def test_restated_averages(spark):
    bars = with_parsed(spark.createDataFrame([("2024-01-02", "AAA", 100.0, 0.0, 0.0, 110.0, 1), ("2024-01-02", "BBB", 100.0, 0.0, 0.0, 120.0, 1)], RAW_BAR_SCHEMA_DDL))
    rows = [(1, "AAA", DAY, "delete", None, None, None, None, None, 2, NOON), (1, "AAA", DAY, "delete", None, None, None, None, None, 2, NOON)]
    rows += [(2, "CCC", DAY, "upsert", 100.0, 1.0, 1.0, 130.0, 1, 1, NOON), (3, "AAA", datetime.date(2024, 1, 5), "delete", None, None, None, None, None, 1, NOON)]
    found = history.restatement_impact(bars, spark.createDataFrame(rows, CORRECTIONS_DDL)).orderBy("date").collect()
    assert [tuple(r)[1:] for r in found] == [(2, 15.0, 25.0), (1, None, None)]


def test_reconciliation_and_bad_ticks(spark):
    at = datetime.datetime(2024, 1, 2, 15)
    prints = [(i, t, at, p) for i, (t, p) in enumerate([("AAA", 10.0), ("AAA", 12.0), ("AAA", 11.0), ("BBB", 5.0), ("CCC", 1.0), ("AAA", 120.0), ("AAA", None), ("DDD", 3.0)])]
    table = spark.createDataFrame([*prints, prints[0]], "trade_id bigint, ticker string, ts timestamp, price double")
    bars = [("2024-01-02", t, 1.0, 1.0, 1.0, c, 1) for t, c in [("AAA", 10.0), ("AAA", 11.0), ("BBB", 6.0), ("CCC", None), ("EEE", 1.0)]] + [("2024-01-03", "AAA", 1.0, 1.0, 1.0, 1.0, 1)]
    ranges = history.traded_ranges(table)
    found = history.reconcile_with_trades(with_parsed(spark.createDataFrame(bars, RAW_BAR_SCHEMA_DDL)), ranges).collect()
    assert {r.ticker: (r.bar_rows, r.trades, r.status) for r in found} == {
        "AAA": (2, 4, "agrees"), "BBB": (1, 1, "out_of_range"), "CCC": (1, 1, "no_close"), "DDD": (0, 1, "missing_bar"), "EEE": (1, 0, "missing_trades")
    }
    judged = trades.with_bad_ticks(table, trades.reference_prices(table)).collect()
    assert len(judged) == len(prints)
    assert [(r.price, r.reference_price) for r in judged if r.bad_tick] == [(120.0, 11.5)]
    assert history.reconcile_with_trades(with_parsed(spark.createDataFrame(bars, RAW_BAR_SCHEMA_DDL)), history.traded_ranges(table.where("false"))).count() == 0


def wave_bars(spark, days=60):
    """Two made-up tickers whose closes rise on one day and fall on the next, and one with a single day."""
    start = datetime.date(2024, 1, 1)
    rows = [(str(start + datetime.timedelta(d)), t, 10.0, 12.0, 9.0, 10.0 + d % 2, 1) for d in range(days) for t in ("AAA", "BBB")]
    return [*rows, (str(start), "ONE", 1.0, 1.0, 1.0, 1.0, 1), (str(start), "NAN", 1.0, 1.0, 1.0, float("nan"), 1)]


def test_next_session_direction_learns_a_plain_wave(spark, tmp_path):
    folder = save(spark, tmp_path / "in", daily_bars=(wave_bars(spark), RAW_BAR_SCHEMA_DDL))
    found = {r.ticker: r for r in forecast_jobs.next_session_direction(spark, folder, str(tmp_path / "out")).collect()}
    assert set(found) == {"AAA", "BBB", "ONE"}
    assert found["AAA"].as_of == datetime.date(2024, 2, 29) and found["AAA"].predicted_direction == "DOWN"
    assert all(abs(r.probability_up + r.probability_down + r.probability_unchanged - 1) < 1e-9 and r.probability_unchanged == 0 for r in found.values())
    report = spark.read.parquet(str(tmp_path / "out" / "accuracy")).first()
    assert report.accuracy == 1.0 and abs(report.commonest_accuracy - 0.5) < 0.1 and report.first_test_date > datetime.date(2024, 2, 10)


def test_directions_without_anything_to_learn(spark, tmp_path):
    folder = save(spark, tmp_path / "in", daily_bars=(wave_bars(spark, days=1), RAW_BAR_SCHEMA_DDL))
    found = forecast_jobs.next_session_direction(spark, folder, str(tmp_path / "out")).collect()
    assert len(found) == 3 and all(abs(r.probability_up - 1 / 3) < 1e-9 for r in found)


def test_next_labels_compare_with_the_next_date(spark):
    rows = [("2024-01-02", "AAA", 1.0, 1.0, 1.0, 2.0, 1), ("2024-01-02", "AAA", 1.0, 1.0, 1.0, 5.0, 1), ("2024-01-09", "AAA", 1.0, 1.0, 1.0, 3.0, 1)]
    found = series.next_session_labels(with_parsed(spark.createDataFrame(rows, RAW_BAR_SCHEMA_DDL))).collect()
    assert sorted((r.close, r.direction) for r in found) == [(2.0, "UP"), (3.0, None), (5.0, "DOWN")]
