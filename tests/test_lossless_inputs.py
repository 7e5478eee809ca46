"""Inputs and reports that must not lose or invent anything."""

import os
import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from barlake.functions.dates import parse_bar_date
from barlake.operators.sketches import return_quantiles
from barlake.plans.catalog import Tables
from barlake.sources.csv_drops import read_bar_csv_folder, scan_bar_csv_folder
from barlake.streaming import corrections


def _folder(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as file:
            file.write(text)
    return root


def test_csv_rows_survive_changed_splits(spark):
    lines = "".join(f"2020-01-02,T{i},1,2,0.5,1.5,{i}\n" for i in range(3000))
    folder = _folder({"a.csv": "date,ticker,open,high,low,close,volume\n" + lines})
    setting = "spark.sql.files.minPartitionNum"
    spark.conf.set(setting, "4")
    try:
        bars = read_bar_csv_folder(spark, folder)
        spark.conf.set(setting, "9")
        found = bars.select("line_no", "volume").collect()
    finally:
        spark.conf.unset(setting)
    assert sorted((r.line_no, r.volume) for r in found) == [(i + 2, i) for i in range(3000)]


def test_csv_binds_wide_and_reordered_headers(spark):
    extra = ",".join(f"x{i}" for i in range(8))
    files = {
        "wide.csv": f"{extra},date,ticker,open,high,low,close,volume\n{extra},2020-01-02,\"A,\"\"B\",1,2,0.5,nan,7\n",
        "turned.csv": "volume,close,low,high,open,ticker,date\n8,NaN,0.5,2,1,C,2020-01-03\n",
    }
    found = {r.ticker: r for r in read_bar_csv_folder(spark, _folder(files)).collect()}
    assert found['A,"B'].close is None and found['A,"B'].volume == 7 and found['A,"B'].date == date(2020, 1, 2)
    assert found["C"].close != found["C"].close and found["C"].volume == 8
    scanned = scan_bar_csv_folder(spark, _folder(files))
    assert dict(scanned.dtypes) | {"ticker": "string", "date": "date", "volume": "int"} == dict(scanned.dtypes)
    assert {r.ticker for r in scanned.collect()} == {'A,"B', "C"}


def test_dates_with_a_final_line_feed_are_junk(spark):
    rows = spark.createDataFrame([("2019-03-04\n",), ("2019-03-04",)], "d string").select(parse_bar_date("d").alias("d")).collect()
    assert [r.d for r in rows] == [None, date(2019, 3, 4)]


def test_quantile_ranks_lie_within_the_error(spark, sf_small):
    bars = Tables(spark, sf_small).bars()
    error = 0.01
    returns = {}
    from barlake.functions.returns import daily_return

    for r in bars.select("ticker", daily_return("open", "close").alias("r")).where("r is not null and not isnan(r)").collect():
        returns.setdefault(r.ticker, []).append(r.r)
    for r in return_quantiles(bars, error).collect():
        values = returns[r.ticker]
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            assert below - 1 <= (q + error) * len(values) and upto + 1 >= (q - error) * len(values)


def test_deleting_a_months_only_bar_removes_it(spark):
    bar = (date(2020, 1, 2), "T", 1.0, 1.0, 1.0, 1.0, 1)
    bars = spark.createDataFrame([bar, (date(2020, 2, 3), *bar[1:])], "date date, ticker string, open double, high double, low double, close double, volume bigint")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bars"
    corrections.initialise_bar_table(bars, table)
    winner = [(1, "T", date(2020, 1, 2), "delete", 1, datetime(2020, 1, 5))]
    deleted = spark.createDataFrame(winner, "correction_id bigint, ticker string, date date, action string, revision int, published_at timestamp")
    for c in ("open", "high", "low", "close"):
        deleted = deleted.withColumn(c, F.lit(None).cast("double"))
    corrections.upsert_months(deleted.withColumn("volume", F.lit(None).cast("bigint")), [202001], table)
    assert [r.date for r in corrections.read_bar_table(spark, table).collect()] == [date(2020, 2, 3)]
