"""An index of the most traded tickers, its members chosen anew each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.bars import keyed_bars

MEMBERS = 50
START_LEVEL = 100.0


def traded_sessions(bars: DataFrame) -> DataFrame:
    """ticker, date, close, volume: the highest close above 0 and the highest volume of each session."""
    usable = keyed_bars(bars).where((F.col("close") > 0) & ~F.isnan("close"))
    return usable.groupBy("ticker", "date").agg(F.max("close").alias("close"), F.max(F.coalesce("volume", F.lit(0))).alias("volume"))


def monthly_members(sessions: DataFrame, n: int = MEMBERS) -> DataFrame:
    """month, ticker, rank, traded_value: the ``n`` tickers most traded in the calendar month before, smaller tickers first among equals."""
    value = F.sum(F.col("close") * F.col("volume")).alias("traded_value")
    traded = sessions.groupBy("ticker", F.add_months(F.trunc("date", "month"), 1).alias("month")).agg(value)
    most = Window.partitionBy("month").orderBy(F.desc("traded_value"), "ticker")
    return traded.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= n).select("month", "ticker", "rank", "traded_value")


def index_levels(sessions: DataFrame, members: DataFrame) -> DataFrame:
    """date, members, index_return and index_level: the members' mean return since their previous session, and what it adds up to.

    Levels are chained over one row for each date.
    """
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    returns = sessions.withColumn("change", F.col("close") / previous - 1).where("change is not null").withColumn("month", F.trunc("date", "month"))
    daily = returns.join(members.select("month", "ticker"), ["month", "ticker"]).groupBy("date").agg(F.count("*").alias("members"), F.avg("change").alias("index_return"))
    return daily.withColumn("index_level", START_LEVEL * F.product(1 + F.col("index_return")).over(Window.orderBy("date")))
