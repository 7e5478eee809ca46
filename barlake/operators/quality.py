"""Data-quality operators for the bar feed: null audits, profiles,
correlations, defect counts, duplicate-key quarantine and referential checks.

All counts are single aggregations (map-side combined). The duplicate checks
group by the key and join the small "offending keys" table back, instead of
a window over the key, so one key repeated a very large number of times is
still combined map-side rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import parse_bar_date
from barlake.operators.bars import PRICE_COLUMNS, VALUE_COLUMNS

NUMERIC_PROFILE_COLUMNS = ("open", "high", "low", "close", "volume")
TEXT_PROFILE_COLUMNS = ("date", "ticker")
PROFILE_STATISTICS = ("count", "mean", "stddev", "min", "max")
CORRELATION_COLUMNS = ("open", "high", "low", "volume")


def _all_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def _any_null(cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _any_nan(cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.isnan(c)
    return cond


def parse_dates(raw: DataFrame) -> DataFrame:
    """raw_date as stored beside its strict parse, with the ticker."""
    return raw.select(
        F.col("date").alias("raw_date"), parse_bar_date("date").alias("date"), "ticker"
    )


def drop_null_dates(bars: DataFrame) -> DataFrame:
    return bars.where(F.col("date").isNotNull())


def null_rows(bars: DataFrame, how: str = "all") -> DataFrame:
    """Rows whose ticker, open, high, low, close and volume are all (or any) NULL.

    The date is not looked at. NaN is not NULL.
    """
    if how == "all":
        return bars.where(_all_null(VALUE_COLUMNS))
    if how == "any":
        return bars.where(_any_null(VALUE_COLUMNS))
    raise ValueError("how must be 'all' or 'any'")


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any column or a NaN price."""
    return bars.na.drop(how="any")


def for_ticker(bars: DataFrame, ticker: str) -> DataFrame:
    """Exact, case- and space-sensitive ticker match; the value is a literal, never SQL text."""
    return bars.where(F.col("ticker") == F.lit(ticker))


def describe_bars(raw: DataFrame) -> DataFrame:
    """Typed, long-form profile: (column_name, statistic, value, text_value).

    One aggregation computes every statistic; ``stack`` then turns the single
    wide row into 35 rows. Numbers go to ``value``; the date (as text) and
    ticker get count in ``value`` and min / max in ``text_value``.
    """
    aggs = []
    for c in NUMERIC_PROFILE_COLUMNS:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).cast("double").alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    for c in TEXT_PROFILE_COLUMNS:
        t = F.col(c).cast("string")
        aggs += [
            F.count(c).cast("double").alias(f"{c}__count"),
            F.min(t).alias(f"{c}__min"),
            F.max(t).alias(f"{c}__max"),
        ]
    wide = raw.agg(*aggs)
    entries = []
    for c in NUMERIC_PROFILE_COLUMNS:
        for s in PROFILE_STATISTICS:
            entries.append(f"'{c}', '{s}', `{c}__{s}`, CAST(NULL AS STRING)")
    for c in TEXT_PROFILE_COLUMNS:
        entries.append(f"'{c}', 'count', `{c}__count`, CAST(NULL AS STRING)")
        entries.append(f"'{c}', 'mean', CAST(NULL AS DOUBLE), CAST(NULL AS STRING)")
        entries.append(f"'{c}', 'stddev', CAST(NULL AS DOUBLE), CAST(NULL AS STRING)")
        entries.append(f"'{c}', 'min', CAST(NULL AS DOUBLE), `{c}__min`")
        entries.append(f"'{c}', 'max', CAST(NULL AS DOUBLE), `{c}__max`")
    stacked = f"stack({len(entries)}, {', '.join(entries)}) AS (column_name, statistic, value, text_value)"
    return wide.selectExpr(stacked)


def row_counts(raw: DataFrame, sma: DataFrame) -> DataFrame:
    """Total rows, all-NULL rows and rows of the moving-average table, as one row."""
    first = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(_all_null(VALUE_COLUMNS), 1)).alias("all_null_rows"),
    )
    return first.select(
        F.col("total_rows").cast("long"),
        F.col("all_null_rows").cast("long"),
        sma.agg(F.count(F.lit(1))).scalar().cast("long").alias("sma_rows"),
    )


def correlation_matrix(bars: DataFrame, cols=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson matrix of ``cols`` pooled over all rows, long form (x, y, pearson).

    Rows with a NULL or NaN in any of the columns are left out. One pass
    computes the sample standard deviations and co-moments; a constant
    column (or fewer than two rows) gives NULL instead of an error.
    """
    clean = bars.where(~_any_null(cols) & ~_any_nan(cols)).select(
        *[F.col(c).cast("double").alias(c) for c in cols]
    )
    aggs = [F.stddev_samp(c).alias(f"sd__{c}") for c in cols]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    aggs += [F.covar_samp(a, b).alias(f"cov__{a}__{b}") for a, b in pairs]
    wide = clean.agg(*aggs)

    def pearson(a: str, b: str) -> str:
        if a == b:
            return f"CASE WHEN `sd__{a}` > 0 THEN 1.0D END"
        x, y = (a, b) if f"cov__{a}__{b}" in wide.columns else (b, a)
        return f"CASE WHEN `sd__{a}` > 0 AND `sd__{b}` > 0 THEN `cov__{x}__{y}` / (`sd__{a}` * `sd__{b}`) END"

    entries = [f"'{a}', '{b}', {pearson(a, b)}" for a in cols for b in cols]
    return wide.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) AS (x, y, pearson)")


def bar_quality_report(raw: DataFrame) -> DataFrame:
    """One row of defect counts over the raw feed, in one job.

    The feed is grouped by all seven columns (NULLs equal, NaN equal), then
    those groups by the key (ticker, parsed date), then everything into one
    row. Each level is combined map-side, so a very large group of copies or
    a crowded key costs one partial row per partition. Per key the job keeps
    the row count, the number of distinct rows and the defect counts; the last
    level sums them, counting repeated rows as rows minus distinct rows and
    repeated-key rows over keys (both parts present) held by several rows.
    """
    cols = list(raw.columns)
    w = F.col("_copies")
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, w).otherwise(0))

    per_key = (
        groups.withColumn("_date", parse_bar_date("date"))
        .groupBy("ticker", "_date")
        .agg(
            F.sum(w).alias("_rows"),
            F.count(F.lit(1)).alias("_distinct"),
            weighted(_all_null(VALUE_COLUMNS)).alias("_all_null"),
            weighted(_any_null(cols) | _any_nan(PRICE_COLUMNS)).alias("_incomplete"),
            weighted(F.col("_date").isNull()).alias("_bad_date"),
            weighted(F.col("open") == 0).alias("_zero_open"),
        )
    )
    repeated_key = F.col("ticker").isNotNull() & F.col("_date").isNotNull() & (F.col("_rows") > 1)
    totals = per_key.agg(
        F.sum("_rows").alias("total_rows"),
        F.sum("_all_null").alias("all_null_rows"),
        F.sum("_incomplete").alias("incomplete_rows"),
        F.sum("_bad_date").alias("bad_date_rows"),
        F.sum("_zero_open").alias("zero_open_rows"),
        F.sum(F.col("_rows") - F.col("_distinct")).alias("duplicate_rows"),
        F.sum(F.when(repeated_key, F.col("_rows")).otherwise(0)).alias("duplicate_key_rows"),
    )
    out = [
        "total_rows",
        "all_null_rows",
        "incomplete_rows",
        "bad_date_rows",
        "zero_open_rows",
        "duplicate_rows",
        "duplicate_key_rows",
    ]
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in out])


def duplicate_key_stats(bars: DataFrame) -> DataFrame:
    """Keys (ticker, date), both present, held by more than one row, with
    ``copies`` (rows) and ``distinct_versions`` (distinct value tuples)."""
    keyed = bars.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    versions = keyed.groupBy("ticker", "date", *PRICE_COLUMNS, "volume").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        versions.groupBy("ticker", "date")
        .agg(F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("distinct_versions"))
        .where(F.col("copies") > 1)
    )


def with_key_counts(bars: DataFrame) -> DataFrame:
    """Bars with ``copies`` and ``distinct_versions`` of their key, NULL unless it is repeated,
    and ``quarantined``, whether it is."""
    marked = bars.join(duplicate_key_stats(bars), ["ticker", "date"], "left")
    return marked.select(*bars.columns, "copies", "distinct_versions", F.col("copies").isNotNull().alias("quarantined"))


def split_duplicate_keys(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): rows of repeated keys go apart with their key counts."""
    marked = with_key_counts(bars)
    return marked.where(~F.col("quarantined")).select(*bars.columns), marked.where("quarantined").drop("quarantined")


def split_unknown_tickers(bars: DataFrame, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(listed, unknown): bars whose ticker is NULL or not a listed symbol go apart.

    Anti / semi joins against the listing master's ticker column (one row per
    symbol); a NULL ticker never matches, so it is unknown.
    """
    symbols = listings.select("ticker").distinct()
    listed = bars.join(symbols, "ticker", "left_semi").select(*bars.columns)
    unknown = bars.join(symbols, "ticker", "left_anti").select(*bars.columns)
    return listed, unknown


def session_gaps(bars: DataFrame) -> DataFrame:
    """Sessions each ticker is missing between its first and last bar.

    The market calendar is the set of dates on which any ticker has a bar.
    Each calendar date gets its position (a ranking over one row per date,
    which the calendar bounds); a ticker's span in sessions is the difference
    of the positions of its first and last dates plus one. Missing sessions
    are the span minus the distinct dates the ticker has a bar on: halts and
    feed gaps that the per-ticker lag windows step over silently.
    """
    dated = bars.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    calendar = dated.select("date").distinct()
    position = calendar.withColumn("_pos", F.row_number().over(Window.orderBy("date")))
    spans = dated.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("sessions_with_bars"),
    )
    first = position.select(F.col("date").alias("first_date"), F.col("_pos").alias("_first"))
    last = position.select(F.col("date").alias("last_date"), F.col("_pos").alias("_last"))
    return (
        spans.join(first, "first_date", "inner")
        .join(last, "last_date", "inner")
        .select(
            "ticker",
            "first_date",
            "last_date",
            (F.col("_last") - F.col("_first") + 1).cast("long").alias("sessions"),
            F.col("sessions_with_bars").cast("long"),
            (F.col("_last") - F.col("_first") + 1 - F.col("sessions_with_bars")).cast("long").alias("missing_sessions"),
        )
    )
