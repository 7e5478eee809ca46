"""A folder of tables.

Jobs read their inputs from a folder holding one Parquet dataset per table
(``<folder>/daily_bars.parquet``, ``<folder>/trade_prints.parquet``, ...).
Each reader is a lazy ``spark.read.parquet``, so projections and filters of
the job reach the scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.bars import typed_bars


class Tables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw_bars(self) -> DataFrame:
        """The daily bar feed as stored: date as text."""
        return self.read("daily_bars")

    def bars(self) -> DataFrame:
        """The daily bar feed with its date parsed strictly."""
        return typed_bars(self.raw_bars())

    def trade_prints(self) -> DataFrame:
        return self.read("trade_prints")

    def bar_corrections(self) -> DataFrame:
        return self.read("bar_corrections")

    def listings(self) -> DataFrame:
        return self.read("listings")

    def csv_bar_lines(self) -> DataFrame:
        return self.read("csv_bar_lines")
