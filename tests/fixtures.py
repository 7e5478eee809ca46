"""Small hand-made bar tables with known answers."""

from pyspark.sql import functions as F

from barlake.operators.bars import RAW_BAR_SCHEMA_DDL

# Two clean tickers, a zero open, a NULL close, a row without date, an
# all-NULL row (date only), and a junk date.
EDGE_ROWS = [
    ("2020-01-02", "AAA", 100.0, 111.0, 99.0, 110.0, 1000),
    ("2020-01-03", "AAA", 110.0, 112.0, 98.0, 99.0, 2000),
    ("2020-01-06", "AAA", 99.0, 100.0, 98.0, 99.0, 3000),
    ("2020-01-02", "BBB", 0.0, 1.0, 0.0, 0.0, 100),
    ("2020-01-03", "BBB", 50.0, 56.0, 49.0, 55.0, 200),
    ("2020-01-06", "BBB", 55.0, 56.0, 54.0, None, 300),
    (None, "CCC", 10.0, 12.0, 10.0, 12.0, None),
    ("2020-01-06", None, None, None, None, None, None),
]


def edge_bars(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_BAR_SCHEMA_DDL)


def ramp_bars(spark, tickers=5, days=25):
    """Tickers T1..Tk with close = 100 + k * d on consecutive days d = 1..days."""
    rows = []
    for k in range(1, tickers + 1):
        for d in range(1, days + 1):
            close = 100.0 + k * d
            rows.append((f"2021-01-{d:02d}" if d <= 31 else None, f"T{k}", close - 1, close + 1, close - 1, close, 1000))
    return spark.createDataFrame(rows, RAW_BAR_SCHEMA_DDL)


def with_parsed(df):
    from barlake.operators.bars import typed_bars

    return typed_bars(df)


def column(df, name):
    return [r[name] for r in df.select(name).collect()]


def by_key(df, key, value):
    return {r[key]: r[value] for r in df.select(key, value).collect()}


__all__ = ["F", "edge_bars", "ramp_bars", "with_parsed", "column", "by_key"]
