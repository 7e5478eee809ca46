"""Backtest of the next-day close forecast, month by month.

The model of a month is the least-squares fit of close on its moving average,
with an offset per ticker, over all earlier months. It is never refitted: the
sums that the shared slope needs grow by what each (ticker, month) adds to
them, so one pass over the rows and running sums over small tables give every
month's model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.bars import keyed_bars

#: Moving averages that differ by less than this share of their size are equal but for rounding.
ROUNDING = 1e-9


def one_close_per_date(bars: DataFrame) -> DataFrame:
    """Per (ticker, date), the highest close; NULL if none is a number."""
    close = F.when(~F.isnan("close"), F.col("close"))
    return keyed_bars(bars).groupBy("ticker", "date").agg(F.max(close).alias("close"))


def monthly_models(sma: DataFrame) -> DataFrame:
    """Per (ticker, month) with rows: the model fitted on earlier months.

    ``sma`` needs ticker, month, sma and close. Returns ticker, month, slope,
    and the means of the ticker's earlier rows, mean_x and mean_y, through
    which its line runs; both are NULL for a ticker without earlier rows.
    """
    n = F.count(F.lit(1))
    per_month = sma.groupBy("ticker", "month").agg(
        n.alias("n"),
        F.avg("sma").alias("x"),
        F.avg("close").alias("y"),
        (F.covar_pop("sma", "close") * n).alias("xy"),
        (F.var_pop("sma") * n).alias("xx"),
        F.min("sma").alias("lowest"),
        F.max("sma").alias("highest"),
    )
    months = Window.partitionBy("ticker").orderBy("month")
    earlier, so_far = months.rowsBetween(Window.unboundedPreceding, -1), months.rowsBetween(Window.unboundedPreceding, 0)

    def earlier_mean(value: str) -> Column:
        return F.sum(F.col("n") * F.col(value)).over(earlier) / F.sum("n").over(earlier)

    spread = F.max("highest").over(so_far) - F.min("lowest").over(so_far)
    known = per_month.select(
        "*",
        F.sum("n").over(earlier).alias("before"),
        earlier_mean("x").alias("mean_x"),
        earlier_mean("y").alias("mean_y"),
        (spread > ROUNDING * F.abs(F.max("highest").over(so_far))).alias("varies"),
    )
    # What a month adds to a ticker's centred sums: its own, and the shift of the mean.
    weight = F.col("n") * F.col("before") / (F.col("n") + F.col("before"))
    shift_x, shift_y = F.col("x") - F.col("mean_x"), F.col("y") - F.col("mean_y")
    added = known.groupBy("month").agg(
        F.sum(F.col("xy") + F.coalesce(weight * shift_x * shift_y, F.lit(0.0))).alias("xy"),
        F.sum(F.col("xx") + F.coalesce(weight * shift_x * shift_x, F.lit(0.0))).alias("xx"),
        F.max("varies").alias("varies"),
    )
    calendar = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # one row per month
    slope = F.when(F.max("varies").over(calendar), F.try_divide(F.sum("xy").over(calendar), F.sum("xx").over(calendar)))
    slopes = added.select("month", F.coalesce(slope, F.lit(0.0)).alias("slope"))
    return known.join(slopes, "month").select("ticker", "month", "slope", "mean_x", "mean_y")


def backtest_errors(sma: DataFrame, fitted: DataFrame) -> DataFrame:
    """Per month: rows predicted and not, and the errors of the model and of repeating the last close."""
    predicted = F.col("mean_y") + F.col("slope") * (F.col("sma") - F.col("mean_x"))
    seen = F.col("mean_x").isNotNull()
    scored = sma.join(fitted, ["ticker", "month"]).select(
        "month", seen.alias("seen"), (F.col("close") - predicted).alias("error"), F.when(seen, F.col("close") - F.col("lag_1")).alias("naive_error")
    )
    return scored.groupBy("month").agg(
        F.count_if("seen").alias("test_rows"),
        F.count_if(~F.col("seen")).alias("unseen_rows"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.sqrt(F.avg(F.col("naive_error") * F.col("naive_error"))).alias("naive_rmse"),
    )
