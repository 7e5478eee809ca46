"""Language of web pages from several kinds of evidence, joined by Bayes' rule.

* The text: letter triples, with likelihoods counted over labelled documents.
* The markup: the language a page declares. How far declarations are to be
  trusted is learned from the pages themselves.
* The address: the host's usual languages, smoothed towards those of its
  registered domain, of the address suffix, and of all pages. Each level's
  counts are grouped sums of the pages' text evidence, the page's own share
  taken out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.expressions import let
from barlake.llm.html_text import main_text
from barlake.session import materialize_small

BUCKETS = 1 << 14
#: Triples overlap, so a text never counts as more than this many independent ones.
INDEPENDENT_TRIPLES = 100
#: Pages that a level's parent is worth when their languages are averaged.
PARENT_WEIGHT = 5.0
DECLARED = r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})"


def triple_buckets(text: str | None) -> np.ndarray:
    """A bucket for each run of three bytes of a text in lower case."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64)
    mixed = (data[:-2] * np.uint32(0x10001) + data[1:-1] * np.uint32(0x101) + data[2:]) * np.uint32(0x9E3779B1)
    return (mixed >> np.uint32(18)).astype(np.int64)


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            counts = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            counts += np.bincount(triple_buckets(text.as_py()), minlength=BUCKETS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "bucket", "n"])


def train_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and, per language, the log likelihood of every bucket.

    ``docs`` needs lang and text; rows without either are ignored. All rows
    are counted on the executors. Only the sums, one row of buckets for each
    language, reach the driver: 128 kB for each language that occurs.
    """
    labelled = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    counted = labelled.mapInArrow(_count_triples, "lang string, bucket bigint, n bigint")
    sums = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    languages = sorted(set(sums["lang"]))
    counts = np.full((len(languages), BUCKETS), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    counts[[place[lang] for lang in sums["lang"]], sums["bucket"]] += sums["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _normalised(scores: Column) -> Column:
    """Probabilities from log scores."""
    return let(
        F.transform(scores, lambda s: F.exp(s - F.array_max(scores))),
        lambda parts: F.transform(parts, lambda p: p / F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)),
    )


def _declared() -> Column:
    """The language a page's markup names, empty if none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col("html").cast("string"), F.lit("")), DECLARED, 1))


def _text_evidence(pages: DataFrame, likelihoods: np.ndarray) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for html in batch.column(2):
                found = triple_buckets(main_text(html.as_py()))
                weight = min(len(found), INDEPENDENT_TRIPLES) / max(len(found), 1)
                scores.append(weight * (likelihoods @ np.bincount(found, minlength=BUCKETS)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(scores, pa.list_(pa.float64()))], ["page_id", "url", "declared", "scores"])

    columns = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"), _declared().alias("declared"))
    return columns.mapInArrow(read, "page_id bigint, url string, declared string, scores array<double>")


def _add_level(pages: DataFrame, level: str, k: int) -> DataFrame:
    """Blend a level's language shares, without the page itself, into ``prior``."""
    sums = pages.groupBy(level).agg(F.array(*[F.sum(F.get("shares", F.lit(i))) for i in range(k)]).alias("sums"), F.count("*").alias("pages"))
    known = materialize_small(sums.withColumnRenamed(level, "of"), f"languages-by-{level}")
    others = F.zip_with(F.zip_with("sums", "shares", lambda total, own: F.greatest(total - own, F.lit(0.0))), "prior", lambda n, parent: (n + PARENT_WEIGHT * parent) / (F.col("pages") - 1 + PARENT_WEIGHT))
    return pages.join(known, F.col(level).eqNullSafe(F.col("of"))).withColumn("prior", others).drop("of", "sums", "pages")


def identify_languages(pages: DataFrame, languages: list[str], likelihoods: np.ndarray) -> DataFrame:
    """One row per page: page_id, url, declared, text_lang, lang and probability.

    ``pages`` needs page_id, url and html. text_lang is the language by text
    alone, and lang the one by all evidence. A page without text, declaration
    or address gets the language most pages have. Ties go to the language
    first in the alphabet. Without any known languages, text_lang, lang and
    probability are null.
    """
    k = len(languages)
    if not k:
        unknown = [F.lit(None).cast(t).alias(name) for name, t in [("text_lang", "string"), ("lang", "string"), ("probability", "double")]]
        return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.nullif(_declared(), F.lit("")).alias("declared"), *unknown)
    names = F.array(*[F.lit(lang) for lang in languages])
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    read = materialize_small(_text_evidence(pages, likelihoods).withColumn("shares", _normalised(F.col("scores"))), "page-languages")
    counts = [float(n or 0) + 1 for n in read.agg(*[F.sum(F.get("shares", F.lit(i))) for i in range(k)]).first()]
    totals = F.array(*[F.lit(n) for n in counts])
    placed = (
        read.withColumn("host", host)
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .withColumn("prior", F.transform(totals, lambda n: n / sum(counts)))
    )
    for level in ("suffix", "domain", "host"):
        placed = _add_level(placed, level, k)
    # chance of a declaration given the language, up to a factor that is the same for all languages
    said = read.groupBy("declared").agg(F.array(*[F.sum(F.get("shares", F.lit(i))) + 1.0 / k for i in range(k)]).alias("said"))
    trust = materialize_small(said.select(F.col("declared").alias("as"), F.zip_with("said", totals, lambda n, of: F.log(n / of)).alias("trust")), "declared-languages")
    evidence = F.zip_with(F.zip_with("scores", "trust", lambda a, b: a + b), "prior", lambda score, prior: score + F.log(prior))
    judged = placed.join(trust, F.col("declared") == F.col("as")).withColumn("shares", _normalised(F.col("scores"))).withColumn("evidence", evidence)
    judged = judged.withColumn("chances", _normalised(F.col("evidence")))

    def best(of: str) -> Column:
        return F.element_at(names, F.array_position(F.col(of), F.array_max(of)).cast("int"))

    return judged.select("page_id", "url", F.nullif("declared", F.lit("")).alias("declared"), best("shares").alias("text_lang"), best("chances").alias("lang"), F.array_max("chances").alias("probability"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the pages table, with likelihoods learned from the documents table."""
    languages, likelihoods = train_languages(spark.read.parquet(f"{folder}/documents.parquet"))
    return identify_languages(spark.read.parquet(f"{folder}/pages.parquet"), languages, likelihoods)
