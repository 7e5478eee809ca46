"""The bar history against the other feeds: a trusted history with corrections
applied, gaps filled from CSV drops, the effect of restatements, and the check
of bars against trades.

Every comparison is an equi-join of per-key aggregates, so a key repeated very
often is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import date_text, parse_bar_date
from barlake.functions.returns import RETURN_SCALE, daily_return, round_half_away
from barlake.operators.bars import keyed_bars
from barlake.operators.corrections import VALUE_FIELDS, winning_corrections
from barlake.operators.trades import distinct_prices

#: Dates as delivered: year, month and day with dashes, slashes or nothing between.
DELIVERED_DATE = r"^([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2})\z"


def delivered_date(text: Column) -> Column:
    """The date of yyyy-MM-dd, yyyy/MM/dd or yyyyMMdd text with spaces around it; NULL for junk."""
    return parse_bar_date(F.regexp_replace(F.trim(text), DELIVERED_DATE, "$1-$3-$4"))


def judge_feed_rows(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Raw bars with their listed symbol, session date, and the reason they cannot be used, if any.

    ``reason`` is no_date, else unlisted, else NULL.
    """
    listed = listings.select(F.col("ticker").alias("listed")).distinct()
    read = raw.withColumns({"session": delivered_date(F.col("date")), "symbol": F.upper(F.trim("ticker"))})
    reason = F.when(F.col("session").isNull(), "no_date").when(F.col("listed").isNull(), "unlisted")
    return read.join(listed, F.col("symbol") == F.col("listed"), "left").withColumn("reason", reason).drop("listed")


def settle_history(judged: DataFrame, corrections: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per listed (ticker, date): its values and where they come from.

    ``source`` is correction for a winning upsert, feed where all the feed's
    rows agree, and conflict where they do not and no correction settles it.
    A winning delete leaves no row.
    """
    usable = judged.where(F.col("reason").isNull()).select(F.col("symbol").alias("ticker"), F.col("session").alias("date"), *VALUE_FIELDS)
    feed = usable.distinct().groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("versions"), F.first(F.struct(*VALUE_FIELDS)).alias("fed"))
    winners = winning_corrections(corrections.join(listings.select("ticker").distinct(), "ticker", "left_semi"))
    settled = feed.join(winners.select("ticker", "date", "action", F.struct(*VALUE_FIELDS).alias("corrected")), ["ticker", "date"], "full")
    source = F.when(F.col("action").isNotNull(), "correction").when(F.col("versions") == 1, "feed").otherwise("conflict")
    return (
        settled.where(F.col("action").isNull() | (F.col("action") == "upsert"))
        .withColumn("source", source)
        .withColumn("bar", F.when(F.col("source") == "correction", F.col("corrected")).otherwise(F.col("fed")))
        .select("ticker", "date", "bar.*", "source")
    )


def quarantined_rows(judged: DataFrame, settled: DataFrame) -> DataFrame:
    """Feed rows that are not in the history, as delivered, with their reason."""
    conflicts = settled.where("source = 'conflict'").select(F.col("ticker").alias("symbol"), F.col("date").alias("session"), F.lit(True).alias("conflict"))
    reason = F.coalesce("reason", F.when(F.col("conflict"), F.lit("conflict")))
    return (
        judged.join(conflicts, ["symbol", "session"], "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .drop("symbol", "session", "conflict")
    )


def latest_dropped_bars(dropped: DataFrame) -> DataFrame:
    """Per (ticker, date) of the typed CSV lines, the bar of the last file and line."""
    last = F.max(F.struct("file_name", "line_no", *VALUE_FIELDS)).alias("last")
    return keyed_bars(dropped).groupBy("date", "ticker").agg(last).select("date", "ticker", *[f"last.{c}" for c in (*VALUE_FIELDS, "file_name", "line_no")])


def bars_missing_from(bars: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``dropped`` whose ticker and date no bar has.

    The drops cover few sessions, so the bars are first cut down to their keys.
    """
    keys = ["ticker", "date"]
    held = bars.select(*keys).join(dropped.select(*keys), keys, "left_semi").distinct()
    return dropped.join(held, keys, "left_anti").select(*dropped.columns)


def as_feed_rows(bars: DataFrame, raw: DataFrame) -> DataFrame:
    """Typed bars in the columns of the raw feed, their dates as text."""
    return bars.withColumn("date", date_text("date")).select(*raw.columns)


def average_return(returns: Column) -> Column:
    """The mean of rounded returns, rounded like them.

    Returns are summed as whole units of the last place, which is exact, so the
    order of the rows never tips a value that lies between two results.
    """
    unit = 10.0**RETURN_SCALE
    return round_half_away(F.avg(round_half_away(returns * unit, 0)), 0) / unit


def restatement_impact(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """The market's average return before and after the corrections, per date that has any.

    One aggregation over the bars and the winning corrections: a corrected bar
    counts before only, an upsert after only, and any other bar on both sides.
    """
    winners = winning_corrections(corrections)
    keys = winners.select("ticker", "date", F.lit(True).alias("replaced"))
    r, none = daily_return(), F.lit(None).cast("double")
    fed = bars.where(F.col("date").isNotNull()).join(keys, ["ticker", "date"], "left").select(
        "date", F.lit(0).alias("corrected"), r.alias("before"), F.when(F.col("replaced").isNull(), r).alias("after")
    )
    restated = winners.select("date", F.lit(1).alias("corrected"), none.alias("before"), F.when(F.col("action") == "upsert", r).alias("after"))
    per_date = fed.unionByName(restated).groupBy("date").agg(
        F.sum("corrected").alias("corrected_keys"),
        average_return(F.col("before")).alias("avg_before"),
        average_return(F.col("after")).alias("avg_after"),
    )
    return per_date.where("corrected_keys > 0")


def traded_ranges(trades: DataFrame) -> DataFrame:
    """Per (ticker, UTC date): distinct priced trades and their lowest and highest price."""
    return distinct_prices(trades).groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("trades"), F.min("price").alias("trade_low"), F.max("price").alias("trade_high")
    )


def reconcile_with_trades(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every (ticker, date) of the traded period with a bar or a trade, and whether they agree.

    ``ranges`` comes from ``traded_ranges``. ``status`` is the first that fits
    of missing_bar, missing_trades, no_close, out_of_range and agrees.
    """
    first, last = ranges.agg(F.min("date"), F.max("date")).first()
    within = F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    close = F.when(~F.isnan("close"), F.col("close"))
    per_key = keyed_bars(bars).where(within).groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("bar_rows"), F.min(close).alias("lowest"), F.max(close).alias("highest")
    )
    status = (
        F.when(F.col("bar_rows").isNull(), "missing_bar")
        .when(F.col("trades").isNull(), "missing_trades")
        .when(F.col("lowest").isNull(), "no_close")
        .when((F.col("lowest") < F.col("trade_low")) | (F.col("highest") > F.col("trade_high")), "out_of_range")
        .otherwise("agrees")
    )
    none = F.lit(0).cast("long")
    return per_key.join(ranges, ["ticker", "date"], "full").select(
        "ticker", "date", F.coalesce("bar_rows", none).alias("bar_rows"), F.coalesce("trades", none).alias("trades"), "trade_low", "trade_high", status.alias("status")
    )
