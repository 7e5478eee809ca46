"""Approximate statistics with bounded error, all mergeable aggregates.

``percentile_approx`` keeps a Greenwald-Khanna summary per group and
``approx_count_distinct`` a HyperLogLog++ sketch; both are combined map-side
and merged after the shuffle, so memory per group is fixed by the error
bound, not by the group's size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.returns import daily_return

QUANTILES = (0.25, 0.5, 0.75)


def return_quantiles(bars: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate quartiles and median of each ticker's daily returns.

    Each value is an actual return whose rank is within
    ``relative_error * n`` of the exact rank. NULL and NaN returns are left out.
    """
    if not 0 < relative_error < 1:
        raise ValueError("relative_error must lie in (0, 1)")
    # Merged summaries can miss the asked accuracy by a small factor.
    accuracy = int(math.ceil(4.0 / relative_error))
    r = daily_return("open", "close")
    returns = bars.select("ticker", r.alias("r")).where(F.col("r").isNotNull() & ~F.isnan("r"))
    q = F.percentile_approx("r", list(QUANTILES), accuracy)
    return (
        returns.groupBy("ticker")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
        .select(
            "ticker",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
            "n",
        )
    )


def tickers_per_day(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tickers per date (market breadth) and exact row counts."""
    return bars.groupBy("date").agg(
        F.approx_count_distinct("ticker", rsd).cast("long").alias("tickers"),
        F.count(F.lit(1)).alias("rows"),
    )
