"""Per-ticker time series: previous close, lagged closes, trailing moving
average, direction labels and the current moving average.

A ticker's rows are ordered by date; offsets count rows, not calendar days.
Rows sharing a (ticker, date) key are ordered by their values (close, open,
high, low, volume) so that every run gives the same answer.

Partitioning. The plain plan is one window partitioned by ticker, which
sends every row of a ticker to one task. ``ordered_lags`` instead splits each
ticker's history into calendar buckets (years by default) and computes the
window per (ticker, bucket). The rows a bucket needs from before its start
are its "context": the last ``n`` rows of earlier buckets. They come from a
small side table holding the last ``n`` rows of every (ticker, bucket), found
with a per-partition top-n (``WindowGroupLimit``) before any shuffle, and
attached to the following buckets by an equi-join. A heavily traded symbol is
thus spread over as many tasks as it has buckets, and the side table grows
with ``n`` times the number of buckets, not with the data.

Repeats. A bucket cannot split one (ticker, date) key, and one key may hold a
large group of identical copies. Copies are counted first (combined map-side),
the windows see only as many as can matter, and the others are added
afterwards, in chunks spread over tasks (``_collapsed_lags``).

The same plan runs at every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.labels import price_direction
from barlake.functions.returns import RETURN_SCALE, round_half_away
from barlake.operators.bars import BAR_COLUMNS, PRICE_COLUMNS, keyed_bars
from barlake.session import materialize_small

# Row order inside a ticker: the date, then the bar's own values as tie-breaks.
ORDER_COLUMNS = ("date", "close", "open", "high", "low", "volume")
SMA_WINDOW = 10

# Identical copies beyond the window length are generated this many per task.
COPY_CHUNK = 1_000_000

_BUCKETS = {
    "year": lambda: F.year("date"),
    "month": lambda: F.year("date") * 100 + F.month("date"),
}


def _order(columns: list[str], desc: bool = False) -> list[Column]:
    present = [c for c in ORDER_COLUMNS if c in columns]
    return [F.desc_nulls_last(c) if desc else F.asc_nulls_first(c) for c in present]


def _window_lags(
    bars: DataFrame, value: str, n: int, prefix: str, bucket: str | None, marker: str | None
) -> DataFrame:
    """Lags of ``value`` over every row of ``bars`` (one row per position)."""
    if bucket is None:
        w = Window.partitionBy("ticker").orderBy(*_order(bars.columns))
        out = bars.select(
            "*",
            *[F.lag(value, k).over(w).alias(f"{prefix}{k}") for k in range(1, n + 1)],
            *([F.lag(F.lit(True), 1).over(w).isNotNull().alias(marker)] if marker else []),
        )
        return out
    if bucket not in _BUCKETS:
        raise ValueError(f"bucket must be None or one of {sorted(_BUCKETS)}")

    cols = bars.columns
    own = bars.withColumn("_bucket", _BUCKETS[bucket]()).withColumn("_context", F.lit(False))

    # Last n rows of every (ticker, bucket): a group limit, evaluated partially
    # before the shuffle.
    w_tail = Window.partitionBy("ticker", "_bucket").orderBy(*_order(cols, desc=True))
    tails = (
        own.withColumn("_from_end", F.row_number().over(w_tail))
        .where(F.col("_from_end") <= n)
        .drop("_from_end")
    )
    # Number the tail rows of each ticker in series order; a bucket's context
    # is the n tail rows just before its own first tail row.
    w_pos = Window.partitionBy("ticker").orderBy("_bucket", *_order(cols))
    numbered = tails.withColumn("_pos", F.row_number().over(w_pos))
    starts = numbered.groupBy("ticker", "_bucket").agg(F.min("_pos").alias("_start"))
    context = (
        numbered.drop("_bucket")
        .withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(n))))
        .withColumn("_start", F.col("_pos") + F.col("_step"))
        .join(starts, ["ticker", "_start"], "inner")
        .select(*cols, "_bucket", F.lit(True).alias("_context"))
    )
    both = own.unionByName(context)
    w = Window.partitionBy("ticker", "_bucket").orderBy(*_order(cols))
    out = both.select(
        "*",
        *[F.lag(value, k).over(w).alias(f"{prefix}{k}") for k in range(1, n + 1)],
        *([F.lag(F.lit(True), 1).over(w).isNotNull().alias(marker)] if marker else []),
    )
    return out.where(~F.col("_context")).drop("_bucket", "_context")


def repeat_rows(rows: DataFrame, times: Column) -> DataFrame:
    """Every keyed bar of ``rows`` as often as ``times`` says, in chunks spread over tasks."""
    chunks = (
        rows.withColumn("_times", times.cast("long"))
        .where(F.col("_times") > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((F.col("_times") - 1) / F.lit(COPY_CHUNK)).cast("long"))))
        .repartition("ticker", "date", "_chunk")
    )
    in_chunk = F.least(F.lit(COPY_CHUNK).cast("long"), F.col("_times") - F.col("_chunk") * COPY_CHUNK)
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk))).select(*rows.columns)


def _collapsed_lags(
    bars: DataFrame, value: str, n: int, prefix: str, bucket: str | None, marker: str | None
) -> DataFrame:
    """Lags computed over at most ``n`` copies of each row; the others are added after.

    Identical rows are adjacent in series order. A lag reaches back n rows, so
    n copies of a row look the same to whatever follows as any larger number,
    and from the n-th copy on, all lags are the row's own value. Those further
    copies need no window; they are generated in chunks spread over tasks, so
    no task holds a large group of copies.
    """
    cols = bars.columns
    # Stored once: the bucket ends, the windows and the further copies all read it.
    distinct = materialize_small(bars.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")), "counted-bars")
    first = distinct.select(*cols, F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(n)).cast("int")))).select(*cols)
    lagged = _window_lags(first, value, n, prefix, bucket, marker)

    further = repeat_rows(distinct, F.col("_copies") - n).select(
        *cols,
        *[F.col(value).alias(f"{prefix}{k}") for k in range(1, n + 1)],
        *([F.lit(True).alias(marker)] if marker else []),
    )
    return lagged.unionByName(further)


def ordered_lags(
    bars: DataFrame,
    value: str,
    n: int,
    prefix: str = "lag_",
    bucket: str | None = "year",
    marker: str | None = None,
    collapse: bool = True,
) -> DataFrame:
    """Add ``{prefix}1 .. {prefix}n``: ``value`` k rows earlier in the ticker.

    ``bars`` must have non-NULL ``ticker`` and ``date``. A lag with no row
    that far back is NULL; ``marker``, when given, names a boolean column that
    is true when the row has a previous row at all (so a NULL value and "no
    previous row" can be told apart). ``bucket=None`` uses a single window per
    ticker; "year" or "month" split each ticker's series as described in the
    module notes. ``collapse=True`` keeps large groups of
    copies out of the windows. Every choice gives the same rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    lags = _collapsed_lags if collapse else _window_lags
    return lags(bars, value, n, prefix, bucket, marker)


def prev_close(bars: DataFrame, bucket: str | None = "year", columns: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """Keyed bars plus ``prev_close``: the previous row's close, 0 on a ticker's first row.

    ``columns`` names the bar columns to keep, date, ticker and close among them.

    A NULL or NaN previous close is kept as it is; only "no previous row" is 0.
    """
    keyed = keyed_bars(bars).select(*columns)
    lagged = ordered_lags(keyed, "close", 1, prefix="_prev_", bucket=bucket, marker="_has_prev")
    return lagged.select(
        *columns,
        F.when(F.col("_has_prev"), F.col("_prev_1")).otherwise(F.lit(0.0)).alias("prev_close"),
    )


def require_prev_close(with_prev: DataFrame) -> DataFrame:
    """Rows whose previous close is usable: not NULL and not 0 (NaN is kept)."""
    return with_prev.where(F.col("prev_close").isNotNull() & (F.col("prev_close") != 0))


def label_directions(with_prev: DataFrame) -> DataFrame:
    """Rows with a usable previous close and their UP / DOWN / UNCHANGED label."""
    return require_prev_close(with_prev).withColumn("direction", price_direction("close", "prev_close"))


def labelled_bars(bars: DataFrame, bucket: str | None = "year", columns: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """Bars with a usable previous close and their label."""
    return label_directions(prev_close(bars, bucket, columns))


def close_lags(bars: DataFrame, n: int = SMA_WINDOW, bucket: str | None = "year") -> DataFrame:
    """Each bar with its n preceding closes; only complete rows are kept.

    A row needs its date, ticker, close and all n lags non-NULL and not NaN,
    so each ticker loses its first n rows and one NULL close removes up to
    n + 1 rows.
    """
    keyed = keyed_bars(bars).select("date", "ticker", "close")
    lagged = ordered_lags(keyed, "close", n, bucket=bucket)
    needed = ["close"] + [f"lag_{k}" for k in range(1, n + 1)]
    complete = F.lit(True)
    for c in needed:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    return lagged.where(complete).select("date", "ticker", *needed)


def sma_rows(bars: DataFrame, n: int = SMA_WINDOW, bucket: str | None = "year") -> DataFrame:
    """The moving-average table: complete lag rows plus ``sma``, the mean of the n lags.

    The current close is excluded from its own average.
    """
    lags = close_lags(bars, n, bucket)
    total = F.col("lag_1")
    for k in range(2, n + 1):
        total = total + F.col(f"lag_{k}")
    return lags.withColumn("sma", total / F.lit(float(n)))


def current_sma(sma: DataFrame, n: int = SMA_WINDOW) -> DataFrame:
    """Per ticker, the mean close of its n latest moving-average rows (or all).

    ``row_number() <= n`` over a per-ticker window is planned as a group
    limit, so each partition keeps at most n rows per ticker before the
    shuffle.
    """
    w = Window.partitionBy("ticker").orderBy(F.desc("date"), F.desc_nulls_last("close"))
    latest = sma.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return latest.groupBy("ticker").agg(F.avg("close").alias("current_sma"))


def current_sma_global(sma: DataFrame, n: int = SMA_WINDOW) -> DataFrame:
    """The n newest moving-average rows across all tickers, averaged per ticker.

    This is the literal "latest n rows of the whole table" reading of the
    current average; tickers outside those rows get no row.
    """
    newest = sma.orderBy(F.desc("date"), F.asc_nulls_last("ticker"), F.desc_nulls_last("close")).limit(n)
    return newest.groupBy("ticker").agg(F.avg("close").alias("current_sma"))


def direction_counts(bars: DataFrame, bucket: str | None = "year") -> DataFrame:
    """UP / DOWN / UNCHANGED counts per ticker over rows with all four prices."""
    labelled = labelled_bars(bars, bucket)
    priced = labelled.where(
        F.col("open").isNotNull()
        & F.col("high").isNotNull()
        & F.col("low").isNotNull()
        & F.col("close").isNotNull()
    )
    return priced.groupBy("ticker", "direction").agg(F.count(F.lit(1)).alias("n"))


def close_to_close_return(bars: DataFrame, bucket: str | None = "year") -> DataFrame:
    """Each keyed bar's return against the previous row's close, in percent.

    ``(close - prev_close) / prev_close * 100`` rounded half away from zero
    to four places; NULL on a ticker's first row, after a NULL or zero close,
    or when the close is NULL; NaN propagates. The companion of the
    open-to-close daily return.
    """
    with_prev = prev_close(bars, bucket, ("date", "ticker", "close"))
    prev = F.when(F.col("prev_close") != 0, F.col("prev_close"))
    raw = F.try_divide(F.col("close") - prev, prev) * F.lit(100.0)
    return with_prev.select(
        "ticker", "date", "close", "prev_close", round_half_away(raw, RETURN_SCALE).alias("close_return")
    )


def next_session_labels(bars: DataFrame) -> DataFrame:
    """Bars with all four prices, the ticker's next date, and where its close goes from here.

    ``next_date`` and ``direction`` are NULL on a ticker's last date. The next
    date's highest close is compared if it has several.
    """
    priced = keyed_bars(bars).select("ticker", "date", *PRICE_COLUMNS)
    for price in PRICE_COLUMNS:
        priced = priced.where(F.col(price).isNotNull() & ~F.isnan(price))
    following = Window.partitionBy("ticker").orderBy("date")  # one row per date
    sessions = priced.groupBy("ticker", "date").agg(F.max("close").alias("_close"))
    ahead = sessions.select("ticker", "date", F.lead("date").over(following).alias("next_date"), F.lead("_close").over(following).alias("_next"))
    return priced.join(ahead, ["ticker", "date"]).withColumn("direction", price_direction("_next", "close")).drop("_next")
