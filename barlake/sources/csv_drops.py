"""Raw CSV drops of daily bars.

Each file is one session's bars with a header line naming the seven bar
columns, in any order. Spark's CSV reader binds columns by position (or
checks the header against one schema), so files with differently ordered
headers cannot be read by it correctly in one pass. Instead the files are
read as numbered lines (splittable text, see ``numbered_lines``), and every
data line is bound to the header of its own file by name:

* a pattern splits a line into any number of fields (quotes removed, quoted
  commas kept), a line cut short gives NULL for the missing fields;
* the header row of each file is joined to that file's lines on the file
  name (one header row per file);
* each bar column takes the field at its header position, then is cast:
  date strictly as ``yyyy-MM-dd``, prices only from plain decimal text (or
  ``NaN``), volume only from integer text; anything else is NULL.

Everything after the read is built-in column expressions. A file stream
reads each new file whole instead and binds the header within the row
(``parse_whole_files``), which needs no join and no state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.dates import parse_bar_date
from barlake.session import materialize_small

# Names bound from each file's header, and the numeric text patterns accepted.
BAR_FIELDS = ("date", "ticker", "open", "high", "low", "close", "volume")
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# One field and the comma after it: quoted, with doubled quotes inside, or plain.
FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

BAR_CSV_SCHEMA_DDL = (
    "file_name string, line_no int, date date, ticker string, open double, high double, "
    "low double, close double, volume bigint"
)


def _fields(line: Column) -> Column:
    def value(text: Column) -> Column:
        inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.when(text.rlike(r'(?s)^".*"\z'), inner).otherwise(F.nullif(text, F.lit("")))

    return F.transform(F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD), F.lit(1)), value)


def _price(text: Column) -> Column:
    return (
        F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
        .when(text == "NaN", F.lit(float("nan")))
    )


def _volume(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("long"))


def _bind(rows: DataFrame) -> DataFrame:
    """Typed bars from ``(file_name, line_no, _fields, _header)`` rows."""

    def field(name: str) -> Column:
        pos = F.array_position("_header", name)
        return F.when(pos > 0, F.try_element_at("_fields", pos.cast("int")))

    return rows.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        parse_bar_date(field("date")).alias("date"),
        field("ticker").alias("ticker"),
        _price(field("open")).alias("open"),
        _price(field("high")).alias("high"),
        _price(field("low")).alias("low"),
        _price(field("close")).alias("close"),
        _volume(field("volume")).alias("volume"),
    )


def _header(line: Column) -> Column:
    return F.transform(_fields(line), lambda x: F.lower(F.trim(x)))


def parse_bar_csv_lines(lines: DataFrame, size_headers: bool = False) -> DataFrame:
    """Typed bars from numbered CSV lines ``(file_name, line_no, line)``.

    Line 1 of each file is its header; empty lines give no row; nothing is
    de-duplicated. One row per data line, keyed by (file_name, line_no).
    The header table has one row per file; with ``size_headers`` it is
    written out first so the join broadcasts it instead of shuffling the
    lines by file (which would put a whole file in one task).
    """
    clean = lines.select("file_name", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    headers = clean.where(F.col("line_no") == 1).select("file_name", _header(F.col("line")).alias("_header"))
    if size_headers:
        headers = materialize_small(headers, "csv_headers")
    data = clean.where((F.col("line_no") > 1) & (F.length("line") > 0)).select(
        "file_name", "line_no", _fields(F.col("line")).alias("_fields")
    )
    return _bind(data.join(headers, "file_name", "inner"))


def _relative_name(path: Column, folder: str) -> Column:
    root = folder.rstrip("/")
    for scheme in ("file://", "file:"):
        if root.startswith(scheme):
            root = root[len(scheme) :]
    return F.substring_index(path, root + "/", -1)


def parse_whole_files(files: DataFrame, folder: str) -> DataFrame:
    """Typed bars from whole-file rows ``(value, file_path)``.

    Each row is one file, so its header is bound within the row: no join and
    no state, which suits a file stream (one session's file per row).
    """
    lines = F.split(F.col("value"), "\n")
    per_file = files.select(
        _relative_name(F.col("file_path"), folder).alias("file_name"),
        _header(F.regexp_replace(F.element_at(lines, 1), "\r$", "")).alias("_header"),
        F.posexplode(lines).alias("_pos", "line"),
    )
    data = per_file.select(
        "file_name",
        (F.col("_pos") + 1).alias("line_no"),
        "_header",
        F.regexp_replace("line", "\r$", "").alias("line"),
    ).where((F.col("line_no") > 1) & (F.length("line") > 0))
    return _bind(data.select("file_name", "line_no", "_header", _fields(F.col("line")).alias("_fields")))


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the CSV files under ``folder`` as ``(file_name, line_no, line)``.

    Files are read as splittable text, so a large file is spread over tasks.
    Within a split the lines keep file order and consecutive
    ``monotonically_increasing_id`` values; a small table of the splits (one
    row per file split: first id, line count, lines before it in its file)
    turns them into 1-based line numbers per file. How Spark splits files may
    change while a cluster grows, so the lines are stored once with their
    splits, and both sides read that copy.
    """
    scanned = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .text(folder)
        .select(
            F.col("value").alias("line"),
            _relative_name(F.col("_metadata.file_path"), folder).alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    raw = materialize_small(scanned, "csv_lines")
    blocks = raw.groupBy("file_name", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize_small(
        blocks.select("file_name", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")),
        "csv_blocks",
    )
    return raw.join(offsets, ["file_name", "_block"], "inner").select(
        "file_name",
        (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_bar_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file under ``folder`` into typed bars bound by header name."""
    return parse_bar_csv_lines(numbered_lines(spark, folder), size_headers=True)


# Types tried for a scanned column, narrowest first; text is what remains.
INFERRED_TYPES = ("int", "bigint", "double", "date")


def scan_bar_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files with a header, bound by its names, and types inferred from the data.

    A column gets the first type that reads all its non-null values. The
    inference is one aggregation over the bound text columns.
    """
    clean = numbered_lines(spark, folder).withColumn("line", F.regexp_replace("line", "\r$", ""))
    headers = materialize_small(clean.where("line_no = 1").select("file_name", _header(F.col("line")).alias("_header")), "csv_headers")
    data = clean.where((F.col("line_no") > 1) & (F.length("line") > 0)).withColumn("_fields", _fields(F.col("line"))).join(headers, "file_name")

    def field(name: str) -> Column:
        pos = F.array_position("_header", name)
        return F.when(pos > 0, F.try_element_at("_fields", pos.cast("int")))

    text = data.select(*[field(name).alias(name) for name in BAR_FIELDS])
    fits = text.agg(*[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(f"{c} {t}") for c in BAR_FIELDS for t in INFERRED_TYPES]).first()
    types = {c: next((t for t in INFERRED_TYPES if fits[f"{c} {t}"] == 0), "string") for c in BAR_FIELDS}
    return text.select(*[F.col(c).cast(types[c]).alias(c) for c in BAR_FIELDS])
