"""CSV bar files picked up as they land in a folder.

A text file stream with ``wholetext`` delivers each new file once as one
row (one session's lines); its header is bound within the row
(``parse_whole_files``, the same field rules as the batch loader, no join
and no state) and the rows are appended to a Parquet bar table by the file
sink. The sink's commit log and the source's file log in the checkpoint make
each file count exactly once, across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.sources.csv_drops import parse_whole_files


def bar_csv_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = reader.load(folder).select("value", F.col("_metadata.file_path").alias("file_path"))
    return parse_whole_files(files, folder)


def start_csv_landing(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        bar_csv_stream(spark, folder, max_files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
