"""Exact duplicates of whole texts, merged in steps that no large group can block.

Each task first merges the equal texts it holds. What is left of a text goes
to one of several salted groups of its digest, and only their winners meet in
one place. Every step groups by the text itself, so the digest decides where
rows meet and never whether they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.row_groups import keep_one_row, numbered_rows
from barlake.session import materialize_small

SALTS = 32

#: White-space runs that are not already a single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalized_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), UNEVEN_SPACE, " ")


def text_digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def repeated_texts(rows: DataFrame) -> DataFrame:
    """Of rows (doc_id, digest, content): digest, keep_id and group_size of texts found more than once."""
    smallest, size = F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    salted = (
        rows.withColumn("salt", F.spark_partition_id() % SALTS)
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    merged = salted.repartition("digest").groupBy("digest", "content").agg(smallest, size)
    clash = F.raise_error(F.lit("two different texts have the same digest"))
    return (
        merged.groupBy("digest")
        .agg(smallest, size, F.count("*").alias("texts"))
        .where("group_size > 1")
        .select("digest", F.when(F.col("texts") == 1, F.col("keep_id")).otherwise(clash).alias("keep_id"), "group_size")
    )


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose normalised texts are identical.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per input row: doc_id, keep_id (the smallest doc_id with the text),
    group_size, kept and text_sha256. Null texts equal empty ones. A null
    doc_id is never the smallest, so such a row is kept only where no row with
    that text has an id. Should two texts ever share a SHA-256 digest, the job
    fails instead of merging them.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), normalized_text(F.col("text")).alias("content")).withColumn(
        "digest", text_digest(F.col("content"))
    )
    repeated = materialize_small(repeated_texts(rows), "repeated-texts")
    grouped = rows.select("doc_id", "digest").join(repeated, "digest", "left")
    alone = F.col("group_size").isNull()
    return grouped.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    ).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once, with all their columns."""
    rows = numbered_rows(docs)
    texts = rows.select(F.col("row").alias("doc_id"), normalized_text(F.col("document.text")).alias("content")).withColumn("digest", text_digest(F.col("content")))
    repeated = materialize_small(repeated_texts(texts), "repeated-texts")
    groups = texts.select(F.col("doc_id").alias("row"), "digest").join(repeated, "digest").select("row", F.col("keep_id").alias("group"))
    return keep_one_row(rows, groups)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate groups of the documents table."""
    return exact_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
