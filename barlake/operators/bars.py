"""The bar table and its typed form.

A raw bar feed carries ``date`` as text. ``typed_bars`` parses it strictly and
keeps the other six columns as delivered; it is a projection, so Catalyst
fuses it into the scan's code-generated stage and prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import parse_bar_date

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = ("ticker", "open", "high", "low", "close", "volume")
BAR_COLUMNS = ("date",) + VALUE_COLUMNS

BAR_SCHEMA_DDL = (
    "date date, ticker string, open double, high double, low double, close double, volume bigint"
)
RAW_BAR_FIELDS = (
    ("date", "string"),
    ("ticker", "string"),
    ("open", "double"),
    ("high", "double"),
    ("low", "double"),
    ("close", "double"),
    ("volume", "bigint"),
)
RAW_BAR_SCHEMA_DDL = (
    "date string, ticker string, open double, high double, low double, close double, volume bigint"
)


def typed_bars(raw: DataFrame) -> DataFrame:
    """Raw bars with ``date`` parsed strictly to DateType (junk -> NULL)."""
    return raw.select(
        parse_bar_date("date").alias("date"),
        F.col("ticker").cast("string").alias("ticker"),
        *[F.col(c).cast("double").alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("long").alias("volume"),
    )


def keyed_bars(bars: DataFrame) -> DataFrame:
    """Typed bars that can take part in a time series: date and ticker present."""
    return bars.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
