"""One value per ticker and session, and what follows from their order.

A feed may repeat a bar or carry several versions of it. Here each ticker has
one close, or one return, per date: the highest of its rows. That is combined
before the shuffle, so afterwards a ticker has at most one row per calendar
day, however many rows the feed held, and a window over a ticker is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.returns import daily_return
from barlake.operators.bars import keyed_bars
from barlake.session import materialize_small

DECAY = 0.94


def _number(value: Column) -> Column:
    """The value, or NULL for NaN."""
    return F.when(~F.isnan(value), value)


def session_closes(bars: DataFrame, positive: bool = False) -> DataFrame:
    """ticker, date, close: the highest close of each session that is a number (and above 0, if ``positive``)."""
    closes = keyed_bars(bars).select("ticker", "date", _number(F.col("close")).alias("close")).where("close is not null")
    return closes.where("close > 0" if positive else "true").groupBy("ticker", "date").agg(F.max("close").alias("close"))


def session_returns(bars: DataFrame) -> DataFrame:
    """ticker, date, daily_return: the highest open-to-close return of each session, in percent."""
    returns = keyed_bars(bars).select("ticker", "date", _number(daily_return()).alias("daily_return")).where("daily_return is not null")
    return returns.groupBy("ticker", "date").agg(F.max("daily_return").alias("daily_return"))


def last_closes_before(closes: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each wanted (ticker, date), the latest close of an earlier date: last_date and last_close.

    Both are NULL where there is none. ``wanted`` may repeat its keys; they are
    combined before the shuffle.
    """
    asked = wanted.select("ticker", "date", F.lit(None).cast("double").alias("close"), F.lit(True).alias("asked"))
    days = closes.select("ticker", "date", "close", F.lit(False).alias("asked")).unionByName(asked)
    days = days.groupBy("ticker", "date").agg(F.max("close").alias("close"), F.max("asked").alias("asked"))
    earlier = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("close").isNotNull(), F.struct("date", "close"))
    return days.withColumn("_last", F.last(known, ignorenulls=True).over(earlier)).where("asked").select(
        "ticker", "date", F.col("_last.date").alias("last_date"), F.col("_last.close").alias("last_close")
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Each ticker's deepest fall from a close to a later one, in percent of the earlier close.

    Returns ticker, max_drawdown_pct, peak_date and trough_date. Of equal falls
    the one that ended first counts, then the one that began first. A ticker
    that never fell has 0 and no dates.
    """
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # earlier dates are larger when negated, so the first of equal closes wins
    peak = F.max(F.struct("close", (-F.unix_date("date")).alias("day"))).over(so_far)
    falls = session_closes(bars, positive=True).select("ticker", "date", "close", peak.alias("peak")).select(
        "ticker",
        F.struct(
            ((F.col("peak.close") - F.col("close")) / F.col("peak.close") * 100.0).alias("fall"),
            (-F.unix_date("date")).alias("trough"),
            F.col("peak.day").alias("peak"),
        ).alias("fall"),
    )
    deepest = falls.groupBy("ticker").agg(F.max("fall").alias("worst"))
    fell = F.col("worst.fall") > 0
    return deepest.select(
        "ticker",
        F.col("worst.fall").alias("max_drawdown_pct"),
        F.when(fell, F.date_from_unix_date(-F.col("worst.peak"))).alias("peak_date"),
        F.when(fell, F.date_from_unix_date(-F.col("worst.trough"))).alias("trough_date"),
    )


def ewma_volatility(bars: DataFrame, decay: float = DECAY) -> DataFrame:
    """Exponentially weighted volatility of daily returns, per ticker and date, in percent.

    The variance starts as the first return squared; each later date keeps
    ``decay`` of it and adds ``1 - decay`` times its own return squared. Dates
    without a return are skipped.

    A recursion over years of dates is split by month. Within a month the
    weighted sum is a window; each ticker's months are then chained, one row
    for each, and every date adds what its month began with.
    """
    if not 1e-6 <= decay < 1:
        raise ValueError("decay must be at least 0.000001 and below 1")
    keep = F.lit(decay)
    in_month = Window.partitionBy("ticker", "month").orderBy("date")
    months = session_returns(bars).select("ticker", "date", F.trunc("date", "month").alias("month"), (F.col("daily_return") * F.col("daily_return")).alias("square"))
    placed = months.withColumn("place", F.row_number().over(in_month))
    own = F.pow(keep, "place") * F.sum((1 - keep) * F.col("square") / F.pow(keep, "place")).over(in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dates = materialize_small(placed.withColumn("own", own), "monthly-variances")

    totals = dates.groupBy("ticker", "month").agg(F.count("*").alias("dates"), F.max_by("own", "place").alias("own"), F.min_by("square", "place").alias("first"))
    chained = totals.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("month", "dates", "own", "first"))).alias("months"))
    begun = F.aggregate(
        "months",
        F.array(F.get("months", F.lit(0))["first"]),
        lambda variances, month: F.array_append(variances, F.element_at(variances, -1) * F.pow(keep, month["dates"]) + month["own"]),
    )
    carried = chained.select("ticker", "months", begun.alias("begun")).select(
        "ticker", F.inline(F.transform("months", lambda month, k: F.struct(month["month"].alias("month"), F.get("begun", k).alias("before"))))
    )
    variance = F.col("before") * F.pow(keep, "place") + F.col("own")
    return dates.join(materialize_small(carried, "months-begun"), ["ticker", "month"]).select("ticker", "date", F.sqrt(variance).alias("ewma_volatility"))
