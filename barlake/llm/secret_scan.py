"""Secrets in texts: known formats, and strings that look random.

Known formats are regular expressions. Everything else that is long enough to
be a key is judged by two character Markov models, one of random strings and
one of ordinary identifiers: a string is reported if its letters follow each
other far more as in the first than as in the second. Both models are trained
from labelled samples. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.expressions import let

#: Names that announce a secret, and the value after them.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 8
#: Access key ids of 16 characters or more, and runs of 32 hex digits or more.
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
#: What a key without a known format can look like.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

KINDS = ["assign", "access", "hex", "random"]

#: Character codes the models know: "+" to "z".
FIRST_CODE, CODES = 43, 80
SMOOTHING = 0.5
RANDOM_SAMPLES = 4000
#: The model of ordinary identifiers learns from so many words, the most frequent ones of all texts.
ORDINARY_WORDS = 20_000
RULED_LINES = 100
#: Words that identifiers are often made of, labelled as ordinary beside the words of the texts, so that a few texts are enough.
COMMON_WORDS = (
    "account action address application array average buffer button cache change channel check class client code color column command comment common"
    " component config connection content context control count create current data database date default delete description device directory document"
    " element email enable entry error event example exception export factory field file filter first format function global group handler header height"
    " image import index info input instance interface internal item label last length level library limit line link list load local location manager"
    " maximum memory message method minimum model module name network number object option order output package page parameter parent path pattern"
    " picture position previous process product profile project property provider query queue reader record reference region remote report request"
    " resource response result return route sample schema screen script search section select server service session setting shared simple size source"
    " start state status storage stream string style support switch system table target template test text thread time title total transaction type"
    " update user utility validate value variable vector version view widget width window with without world write year"
).split()
COMMON_WORD_COUNT = 20
#: How much likelier each character must be under the model of random strings, on average, as a natural logarithm.
MIN_MEAN_LOG_RATIO = 1.5
#: Long strings are scored in pieces, so that a megabyte of letters needs no array of as many entries.
PIECE = 4096
TOTALS_AT_ONCE = 1000


def _running(lengths: Column, start: Column) -> Column:
    """``start``, then the totals after each entry."""
    return F.aggregate(lengths, F.array(start), lambda totals, n: F.array_append(totals, F.element_at(totals, -1) + n))


def running_totals(lengths: Column) -> Column:
    """The sum of all entries before each one.

    Appending copies an array, so long ones are summed in parts.
    """
    zero = F.lit(0).cast("bigint")
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / TOTALS_AT_ONCE).cast("int")), lambda k: F.slice(lengths, k * TOTALS_AT_ONCE + 1, TOTALS_AT_ONCE))
    sums = F.transform(parts, lambda part: F.aggregate(part, zero, lambda total, n: total + n))
    totals = let(
        F.struct(parts.alias("parts"), _running(sums, zero).alias("before")),
        lambda x: F.flatten(F.transform(x["parts"], lambda part, k: F.slice(_running(part, F.get(x["before"], k)), 1, F.size(part)))),
    )
    return F.when(F.size(lengths) > 0, totals).otherwise(F.array().cast("array<bigint>"))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern: start and end (in characters, end excluded) and the matched text."""
    none = F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")

    def placed(found: Column) -> Column:
        # the texts between the matches and the matches themselves add up to the positions
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, match: F.array(F.length(gap), F.length(match)))
        return let(
            running_totals(F.flatten(steps).cast("array<bigint>")),
            lambda before: F.transform(
                found,
                lambda match, k: let(F.get(before, 2 * k + 1), lambda start: F.struct(start.alias("start"), (start + F.length(match)).alias("end"), match.alias("found"))),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(placed(found)))


def random_samples(spark: SparkSession) -> DataFrame:
    """Random strings in the alphabets that keys are written in, derived from digests."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    plain = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "")
    return spark.range(RANDOM_SAMPLES).select(F.explode(F.array(digest, F.upper(digest), F.base64(F.unhex(digest)), plain, F.lower(plain), F.upper(plain))).alias("sample"), F.lit(1).alias("n"))


def ordinary_samples(docs: DataFrame) -> DataFrame:
    """Identifiers as people write them, with their weights, and ruled lines.

    They are made from common words and from the most frequent words and
    numbers of all texts, among which a secret is unlikely.
    """
    found = F.explode(F.split(F.col("text"), "[^A-Za-z0-9]+")).alias("word")
    words = docs.select(found).where(F.col("word").rlike("^(?:[A-Za-z]{2,}|[0-9]{2,})$") & (F.length("word") < 20)).groupBy("word").agg(F.count("*").alias("n"))
    known = docs.sparkSession.range(1).select(F.explode(F.split(F.lit(" ".join(COMMON_WORDS)), " ")).alias("word"), F.lit(COMMON_WORD_COUNT).alias("n"))
    words = words.orderBy(F.desc("n"), "word").limit(ORDINARY_WORDS).unionByName(known)
    word, title = F.lower("word"), F.initcap("word")
    joined = [F.concat(word, F.lit(mark), word) for mark in "_-/"]
    made = words.select(F.explode(F.array(F.col("word"), *joined, F.upper(joined[0]), F.concat(word, title, title), F.concat(word, F.lit("_"), F.length("word")))).alias("sample"), "n")
    ruled = docs.sparkSession.range(1).select(F.explode(F.array(*[F.repeat(F.lit(mark), F.lit(80)) for mark in "-_=+/"])).alias("sample"), F.lit(RULED_LINES).alias("n"))
    return made.unionByName(ruled)


def _pair(letters: Column, k: Column) -> Column:
    """Number of the two characters at a place, as a row and a column of the models' tables."""
    return (F.ascii(F.get(letters, k)) - FIRST_CODE) * CODES + F.ascii(F.get(letters, k + 1)) - FIRST_CODE


def _pairs(sample: Column) -> Column:
    letters = F.split(sample, "")
    return F.when(F.length(sample) > 1, let(letters, lambda x: F.transform(F.sequence(F.lit(0), F.size(x) - 2), lambda k: _pair(x, k))))


def log_ratios(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """For each two characters, how much likelier the second follows the first in random strings.

    Both tables need sample, of characters from "+" to "z", and n, its weight.
    Returns natural logarithms, row by row of a table of fixed size.
    """
    logs = []
    for samples in (random, ordinary):
        counted = samples.select(F.explode(_pairs(F.col("sample"))).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n"))
        counts = {row["pair"]: float(row["n"]) for row in counted.collect()}
        rows = [[counts.get(a * CODES + b, 0.0) + SMOOTHING for b in range(CODES)] for a in range(CODES)]
        logs.append([math.log(n / sum(row)) for row in rows for n in row])
    return [a - b for a, b in zip(*logs, strict=True)]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier a string is under the model of random strings, as a natural logarithm."""
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in ratios)), " ").cast("array<double>")
    pieces = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    zero = F.lit(0.0)
    return F.aggregate(pieces, zero, lambda total, piece: total + F.aggregate(F.coalesce(_pairs(piece), F.array().cast("array<int>")), zero, lambda sum_, pair: sum_ + F.get(table, pair)))


def scan_secrets(docs: DataFrame, min_mean_log_ratio: float = MIN_MEAN_LOG_RATIO) -> DataFrame:
    """Where texts hold secrets.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id
    and spans, an array of (start, kind, end) in order, one row per input row.
    Kinds are numbered as in ``KINDS``: values assigned to names like
    password, access key ids, hex runs, and random strings. Positions count
    characters, the end excluded. Kinds may overlap. Null and empty texts have
    no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    ratios = log_ratios(random_samples(docs.sparkSession), ordinary_samples(rows))

    def spans(found: Column, kind: int) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    body = F.col("text")
    assigned = F.filter(matches(body, ASSIGNED), lambda m: F.length(F.regexp_extract(m["found"], ASSIGNED, 1)) >= MIN_ASSIGNED)
    random = F.filter(matches(body, CANDIDATE), lambda m: log_ratio(m["found"], ratios) >= min_mean_log_ratio * F.length(m["found"]))
    parts = [assigned, matches(body, ACCESS_KEY), matches(body, HEX_RUN), random]
    return rows.select("doc_id", F.array_sort(F.concat(*[spans(part, kind) for kind, part in enumerate(parts)])).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the documents table: counts and a digest of the known formats, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind: int) -> Column:
        # a second argument of the inner function would receive each span's place
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(len(KINDS))]
    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return found.select("doc_id", *counts[:3], F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"), counts[3])
