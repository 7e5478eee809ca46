"""Streaming readers for landed files.

Streams read a landing folder with a fixed schema (no inference).
``maxFilesPerTrigger`` bounds each micro-batch; files are taken in
modification-time order, so a feed that lands files in arrival order is
replayed in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
