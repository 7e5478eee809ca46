"""Market statistics: returns, the market's average return, traded value and
volatility, and the top-k reports built on them.

Every aggregate here is a single-key ``groupBy`` whose functions (sum, count,
avg, stddev) have partial forms, so Spark combines map-side before the
shuffle and a hot key costs one small partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.returns import RETURN_SCALE, daily_return, round_half_away
from barlake.session import materialize_small

MARKET_AVG_SCALE = 4
TRADED_VALUE_SCALE = 2


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return``: open-to-close percent, rounded to four places."""
    return bars.withColumn("daily_return", daily_return("open", "close"))


def avg_daily_return(bars: DataFrame) -> DataFrame:
    """Equal-weighted mean of the rounded daily returns per date, rounded again.

    The NULL date is a group of its own. Result is sorted by date (one row per
    date, so the final sort handles a calendar's worth of rows).
    """
    return (
        with_daily_return(bars)
        .groupBy("date")
        .agg(round_half_away(F.avg("daily_return"), MARKET_AVG_SCALE).alias("avg_daily_return"))
        .orderBy(F.asc_nulls_first("date"))
    )


def returns_with_market_avg(bars: DataFrame) -> DataFrame:
    """Each bar's own return beside the market's average return of its date.

    Rows without a date are dropped. Written as a per-date aggregate joined
    back on date rather than a window partitioned by date: the aggregate is
    combined map-side and holds one row per calendar date; it is written out
    first so the planner sees its real size and broadcasts it, and the bar
    table itself is never shuffled by date (a crowded date would otherwise
    land in one task).
    """
    dated = with_daily_return(bars.where(F.col("date").isNotNull())).select(
        "date", "ticker", "daily_return"
    )
    per_date = materialize_small(
        dated.groupBy("date").agg(
            round_half_away(F.avg("daily_return"), MARKET_AVG_SCALE).alias("avg_daily_return")
        ),
        "market_avg_per_date",
    )
    return (
        dated.join(per_date, "date", "inner")
        .select("date", "ticker", "daily_return", "avg_daily_return")
        .orderBy("date", F.asc_nulls_last("ticker"))
    )


def avg_traded_value(bars: DataFrame) -> DataFrame:
    """Mean traded value per ticker in thousands, highest first.

    ``sum(close * volume) / count(volume) / 1000`` to two places: a bar with a
    volume but no close still counts in the divisor. NULL when no volume.
    """
    return (
        bars.groupBy("ticker")
        .agg(
            round_half_away(
                F.try_divide(F.sum(F.col("close") * F.col("volume")), F.count("volume")) / 1000.0,
                TRADED_VALUE_SCALE,
            ).alias("avg_traded_value_k")
        )
        .orderBy(F.desc_nulls_last("avg_traded_value_k"), F.asc_nulls_last("ticker"))
    )


def trading_days(bars: DataFrame) -> DataFrame:
    """Number of distinct non-NULL session dates in the whole table."""
    return bars.agg(F.count_distinct("date").cast("long").alias("trading_days"))


def annualized_volatility(bars: DataFrame, periods: int | None = None) -> DataFrame:
    """Sample standard deviation of daily returns times ``sqrt(N)`` per ticker.

    N is ``periods`` when given, else the number of distinct dates in the
    whole table, evaluated once as a scalar subquery (no join). NULL below two
    returns, NaN when a return is NaN.
    """
    if periods is None:
        n_periods = trading_days(bars).scalar()
    else:
        n_periods = F.lit(float(periods))
    return (
        with_daily_return(bars)
        .groupBy("ticker")
        .agg((F.stddev_samp("daily_return") * F.sqrt(n_periods)).alias("annualized_volatility"))
    )


def most_traded(bars: DataFrame, k: int = 1) -> DataFrame:
    """The k tickers with the highest mean traded value; NULLs last, ties by ticker."""
    return avg_traded_value(bars).orderBy(
        F.desc_nulls_last("avg_traded_value_k"), F.asc_nulls_last("ticker")
    ).limit(k)


def most_volatile(bars: DataFrame, k: int = 1, periods: int | None = None) -> DataFrame:
    """The k tickers with the highest annualised volatility; NaN and NULL last."""
    vol = annualized_volatility(bars, periods)
    undefined = F.col("annualized_volatility").isNull() | F.isnan("annualized_volatility")
    return (
        vol.orderBy(undefined.asc(), F.desc("annualized_volatility"), F.asc_nulls_last("ticker"))
        .limit(k)
        .select("ticker", "annualized_volatility")
    )


def latest_bars(bars: DataFrame, n: int = 10) -> DataFrame:
    """The n newest dated bars across all tickers, ties by ticker (NULLs last)."""
    return (
        bars.where(F.col("date").isNotNull())
        .orderBy(F.desc("date"), F.asc_nulls_last("ticker"))
        .limit(n)
    )


def bars_by_date(bars: DataFrame) -> DataFrame:
    """Bars sorted by date then ticker, NULLs first (a range-partitioned sort)."""
    return bars.orderBy(F.asc_nulls_first("date"), F.asc_nulls_first("ticker"))


def avg_daily_return_by_exchange(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Average daily return and bar count per listing exchange and date.

    Bars join the listing master on the exact ticker; unlisted bars drop out.
    The listing side is one row per symbol, so adaptive execution broadcasts
    it when its measured size is under the broadcast threshold and falls back
    to a shuffle join otherwise.
    """
    listed = listings.select("ticker", "exchange")
    return (
        with_daily_return(bars)
        .join(listed, "ticker", "inner")
        .groupBy("exchange", "date")
        .agg(
            round_half_away(F.avg("daily_return"), MARKET_AVG_SCALE).alias("avg_daily_return"),
            F.count(F.lit(1)).alias("bars"),
        )
    )


def ticker_summary(bars: DataFrame, current_sma: DataFrame) -> DataFrame:
    """One profile row per non-NULL ticker.

    Bar count, first and last date, mean traded value and annualised
    volatility come from a single aggregation over the table; the current
    moving average (one row per ticker) is joined on.
    """
    n_periods = trading_days(bars).scalar()
    r = daily_return("open", "close")
    profile = (
        bars.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            round_half_away(
                F.try_divide(F.sum(F.col("close") * F.col("volume")), F.count("volume")) / 1000.0,
                TRADED_VALUE_SCALE,
            ).alias("avg_traded_value_k"),
            (F.stddev_samp(r) * F.sqrt(n_periods)).alias("annualized_volatility"),
        )
    )
    return profile.join(current_sma, "ticker", "left").select(
        "ticker",
        "bars",
        "first_date",
        "last_date",
        "avg_traded_value_k",
        "annualized_volatility",
        "current_sma",
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One open, high, low, close and volume bar per ticker and calendar month.

    Of rows sharing a (ticker, date) the greatest counts. NULL and NaN values
    are passed over; ``sessions`` is the number of dates.
    """
    prices = ("open", "high", "low", "close")
    usable = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in prices]
    days = (
        bars.where("date is not null and ticker is not null")
        .groupBy("ticker", "date")
        .agg(F.max(F.struct("close", "open", "high", "low", "volume")).alias("bar"))
        .select("ticker", "date", "bar.*")
        .select("ticker", "date", *usable, "volume")
    )
    return days.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("sessions"),
    )


def market_beta(bars: DataFrame) -> DataFrame:
    """Beta, alpha and correlation of each ticker's daily returns with the market's mean return.

    All three are NULL for a single row or a constant market, and the
    correlation also for a constant ticker.
    """
    returns = with_daily_return(bars).where("date is not null and daily_return is not null and not isnan(daily_return)")
    returns = returns.select("date", "ticker", F.col("daily_return").alias("r"))
    # whole steps of the returns' last digit add up exactly, so equal means are equal numbers
    steps = F.round(F.col("r") * 10**RETURN_SCALE)
    per_date = materialize_small(returns.groupBy("date").agg((F.avg(steps) / 10**RETURN_SCALE).alias("m")), "market_mean_per_date")
    sums = (
        returns.where("ticker is not null")
        .join(per_date, "date")
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_samp("r", "m").alias("cov"),
            F.var_samp("m").alias("var"),
            F.avg("r").alias("mean_r"),
            F.avg("m").alias("mean_m"),
            (F.stddev_samp("r") * F.stddev_samp("m")).alias("spread"),
            (F.min("m") < F.max("m")).alias("market_moves"),
            (F.min("r") < F.max("r")).alias("ticker_moves"),
        )
    )
    beta = F.when(F.col("market_moves"), F.try_divide("cov", "var"))
    return sums.withColumn("beta", beta).select(
        "ticker",
        "n",
        "beta",
        (F.col("mean_r") - F.col("beta") * F.col("mean_m")).alias("alpha"),
        F.when(F.col("market_moves") & F.col("ticker_moves"), F.try_divide("cov", "spread")).alias("correlation"),
    )
