"""Does it pay to hold a ticker only while it trades above its moving average?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.series import SMA_WINDOW

#: A close must exceed its average by this share of it, so that rounding decides nothing.
MARGIN = 1e-9


def trend_returns(sessions: DataFrame, n: int = SMA_WINDOW) -> DataFrame:
    """date, ticker, change and held: each return to the ticker's next close, dated as that one.

    ``sessions`` has one row for each ticker and date, with a close above 0.
    Only closes with ``n`` earlier ones count. ``held`` says whether the close
    before the return was above the mean of the ``n`` closes before it.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")  # one row for each date
    before = by_date.rowsBetween(-n, -1)
    known = sessions.select(
        "ticker",
        F.lead("date").over(by_date).alias("date"),
        (F.lead("close").over(by_date) / F.col("close") - 1).alias("change"),
        (F.col("close") > F.avg("close").over(before) * (1 + MARGIN)).alias("held"),
        F.count("close").over(before).alias("earlier"),
    )
    return known.where((F.col("earlier") == n) & F.col("date").isNotNull()).drop("earlier")


def compare_with_market(returns: DataFrame) -> DataFrame:
    """Per date: the mean return of all tickers and of the held ones, and what 1 invested in each has become.

    On dates without a held ticker the strategy earns nothing. Values are
    chained over one row for each date.
    """
    daily = returns.groupBy("date").agg(
        F.count("*").alias("tickers"),
        F.count_if("held").alias("held"),
        F.avg("change").alias("market_return"),
        F.coalesce(F.avg(F.when(F.col("held"), F.col("change"))), F.lit(0.0)).alias("strategy_return"),
    )
    so_far = Window.orderBy("date")
    return daily.withColumns({f"{side}_value": F.product(1 + F.col(f"{side}_return")).over(so_far) for side in ("market", "strategy")})
