import math
import os
import tempfile

from barlake.sources.csv_drops import parse_bar_csv_lines, read_bar_csv_folder

LINES_DDL = "file_name string, line_no int, line string"

# Made-up CSV drops: two header orders, a quoted symbol, a quoted number with
# a comma, a cut line, junk values and a trailing empty line.
FILE_A = [
    "date,ticker,open,high,low,close,volume",
    '2025-11-03,"XABC",10.5,11,10,10.75,1000',
    "2025-11-03,XDEF,1.5,2,1,-,2000",
    '03/11/2025,XGHI,1,2,0.5,"1,234.5",3000',
    "2025-11-03,XJKL,NaN,2",
    "",
]
FILE_B = [
    "ticker,volume,close,low,high,open,date",
    "XABC,500,20.25,19,21,20,2025-11-04",
    "XDEF,,n/a,1,2,1.5,",
]


def _lines(spark):
    rows = [("drop-1/a.csv", i + 1, line) for i, line in enumerate(FILE_A)]
    rows += [("drop-2/b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    return spark.createDataFrame(rows, LINES_DDL)


def _check(rows):
    got = {(r["file_name"], r["line_no"]): r for r in rows}
    assert len(got) == 6
    a2 = got[("drop-1/a.csv", 2)]
    assert (str(a2["date"]), a2["ticker"], a2["open"], a2["high"], a2["close"], a2["volume"]) == ("2025-11-03", "XABC", 10.5, 11.0, 10.75, 1000)
    assert got[("drop-1/a.csv", 3)]["close"] is None
    a4 = got[("drop-1/a.csv", 4)]
    assert a4["date"] is None and a4["close"] is None and a4["volume"] == 3000
    a5 = got[("drop-1/a.csv", 5)]
    assert math.isnan(a5["open"]) and a5["high"] == 2.0 and a5["low"] is None and a5["volume"] is None
    b2 = got[("drop-2/b.csv", 2)]
    assert (str(b2["date"]), b2["ticker"], b2["open"], b2["high"], b2["low"], b2["close"], b2["volume"]) == ("2025-11-04", "XABC", 20.0, 21.0, 19.0, 20.25, 500)
    b3 = got[("drop-2/b.csv", 3)]
    assert b3["date"] is None and b3["volume"] is None and b3["close"] is None and b3["open"] == 1.5


def test_parse_lines_binds_by_header(spark):
    _check(parse_bar_csv_lines(_lines(spark)).collect())


def test_read_folder_binds_by_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, lines in (("drop-1/a.csv", FILE_A), ("drop-2/b.csv", FILE_B)):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(lines))
    _check(read_bar_csv_folder(spark, folder).collect())


def test_split_files_keep_line_numbers(spark):
    """Files read in many small splits still get exact per-file line numbers."""
    from barlake.sources.csv_drops import numbered_lines

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = ["date,ticker,open,high,low,close,volume"] + [f"2025-11-03,X{i:04d},1,2,0.5,1.5,{i}" for i in range(300)]
    with open(os.path.join(folder, "big.csv"), "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        numbered = numbered_lines(spark, folder)
        assert numbered.rdd.getNumPartitions() > 1
        got = {r["line_no"]: r["line"] for r in numbered.collect()}
        rows = read_bar_csv_folder(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: line for i, line in enumerate(lines)}
    assert sorted(r["volume"] for r in rows) == list(range(300))
    assert all(r["line_no"] == r["volume"] + 2 for r in rows)


def test_whole_file_rows_bind_headers(spark):
    from barlake.sources.csv_drops import parse_whole_files

    files = spark.createDataFrame(
        [("\n".join(FILE_A), "/drops/drop-1/a.csv"), ("\r\n".join(FILE_B), "/drops/drop-2/b.csv")],
        "value string, file_path string",
    )
    _check(parse_whole_files(files, "/drops").collect())
