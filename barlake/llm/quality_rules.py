"""Rules that reject poor texts: counts within a text, and lines common to a host.

A line that stands in many different documents of a host is page furniture.
Such lines are removed, and a document that loses most of its words with them
is rejected. Everything is a DataFrame expression; texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.expressions import SPACE, let, words
from barlake.session import materialize_small

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line in more different documents of a host than this is common.
MAX_DOCUMENTS = 10
#: A document must keep at least this share of its words.
MIN_SHARE_LEFT = 0.5
#: Parts into which the documents that share a common line are spread.
SALTS = 16


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{SPACE}]")


def _line_key(found: Column) -> Column:
    """Hash of a line's words in lower case."""
    return F.xxhash64(F.lower(F.array_join(found, " ")))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(_lines(text), _has_word), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _covered(starts: Column) -> Column:
    """Words covered by three-word windows at these sorted positions."""
    reach = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
    return F.aggregate(reach, F.lit(0), lambda total, n: total + n)


def word_windows(found: Column) -> Column:
    """Hashes of all runs of three words; none for fewer words."""
    starts = F.when(F.size(found) >= 3, F.sequence(F.lit(0), F.size(found) - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))


def repeated_words(found: Column) -> Column:
    """Words of an array that lie in a three-word window found twice or more."""

    def starts(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return let(
            placed,
            lambda rows: F.sort_array(
                F.transform(
                    F.filter(rows, lambda row, i: F.get(rows, i - 1)["key"].eqNullSafe(row["key"]) | F.get(rows, i + 1)["key"].eqNullSafe(row["key"])),
                    lambda row: row["at"],
                )
            ),
        )

    return let(word_windows(found), lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(let(starts(keys), _covered)))


def lines_with_context(text: Column) -> Column:
    """Per line with a word: its key, its number of words, and a hash that names the rest of the text.

    That hash is the smallest one of the three-word windows in all other
    lines, so most near copies of a text share it. It is 0 without other lines.
    """

    def line(found: Column) -> Column:
        key = _line_key(found)
        return F.struct(key.alias("line"), F.size(found).alias("n"), F.coalesce(F.array_min(word_windows(found)), key).alias("least"))

    def with_rest(lines: Column) -> Column:
        lowest = F.slice(F.array_sort(F.array_distinct(F.transform(lines, lambda one: one["least"]))), 1, 2)
        return let(
            lowest,
            lambda low: F.transform(
                lines,
                lambda one: F.struct(one["line"], one["n"], F.coalesce(F.when(one["least"] == F.get(low, F.lit(0)), F.get(low, F.lit(1))).otherwise(F.get(low, F.lit(0))), F.lit(0)).alias("rest")),
            ),
        )

    return let(F.transform(F.filter(_lines(text), _has_word), lambda one: let(words(one), line)), with_rest)


def common_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """The host and line of lines in more than ``max_documents`` different documents of their host.

    ``lines`` needs host, line and rest. Documents that are alike but for the
    line count once.
    """
    return lines.select("host", "line", "rest").distinct().groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).select("host", "line")


def apply_quality_rules(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS, texts: bool = True) -> DataFrame:
    """The counts of each document, its text without common lines, and the verdict.

    ``docs`` needs doc_id, text and the column named by ``host``. Returns
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words_left, base_failed, kept and clean_text, one row per input row,
    also where ids are missing or repeated. Without ``texts``, clean_text is
    left out and no text is stored. Null texts count as empty and fail. Rows
    without a host form a host of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    measures = let(
        words(F.col("text")),
        lambda found: F.struct(
            F.size(found).cast("bigint").alias("n_words"),
            F.length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
            repeated_words(found).cast("bigint").alias("n_repeat_words"),
        ),
    )
    measured = rows.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "host",
        measures.alias("of"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("bigint").alias("n_dup_lines"),
        lines_with_context(F.col("text")).alias("lines"),
        *(["text"] if texts else []),
    )
    measured = materialize_small(measured, "measured-documents")
    lines = measured.select("row", "host", F.inline("lines"))
    common = materialize_small(common_lines(lines, max_documents), "common-lines")
    # A line may stand in most documents of a host, so each common line is met in several parts.
    parts = common.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    removed = (
        lines.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int"))
        .join(parts, ["host", "line", "salt"])
        .groupBy("row")
        .agg(F.sum("n").alias("n_removed"), *([F.collect_set("line").alias("common")] if texts else []))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stay = F.filter(_lines(F.col("text")), lambda line: ~F.array_contains(F.col("common"), _line_key(words(line))))
    clean_text = F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n")).alias("clean_text")
    judged = (
        measured.join(removed, "row", "left")
        .select("*", "of.*", (F.col("of.n_words") - F.coalesce("n_removed", F.lit(0))).alias("n_words_left"))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words_left") >= MIN_SHARE_LEFT * F.col("n_words")))
    )
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_words_left", "base_failed", "kept"]
    return judged.select(*counts, *([clean_text] if texts else []))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for the documents table, with sources as hosts."""
    return apply_quality_rules(spark.read.parquet(f"{folder}/documents.parquet"), texts=False)
