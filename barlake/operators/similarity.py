"""Tickers whose returns move alike.

Each ticker becomes one row holding its dated returns, no longer than the
calendar. Tickers are dealt into blocks, and each pair of blocks is compared in
a task of its own: matrix products give the sums behind all correlations of
the pair at once, some days at a time, so that a long calendar needs no more memory. A task returns only the best partners of each of its
tickers, so the pairs themselves are never written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.returns import RETURN_SCALE
from barlake.operators.sessions import session_returns
from barlake.session import materialize_small

PARTNERS = 10
MIN_SHARED_DATES = 60
TICKERS_PER_BLOCK = 1024
DAYS_AT_ONCE = 512
#: Below this share of the squares, what is left of a variance is rounding.
ROUNDING = 1e-15

FOUND_SCHEMA = "ticker string, similar_ticker string, correlation double, shared_dates bigint"


def _aligned(side: list[tuple[np.ndarray, np.ndarray]], axis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by ticker and day of the axis, 0 where there is none, and where there is one."""
    values, there = np.zeros((2, len(side), len(axis)))
    for row, (days, returns) in enumerate(side):
        first, end = np.searchsorted(days, axis[0]), np.searchsorted(days, axis[-1], side="right")
        at = np.searchsorted(axis, days[first:end])
        values[row, at], there[row, at] = returns[first:end], 1
    return values, there


def correlations(left: list[tuple[np.ndarray, np.ndarray]], right: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of all pairs over their shared days, NaN if one side is constant there, and the number of days.

    Each side lists the days of its tickers, in order, and their returns.
    """
    axis = np.unique(np.concatenate([np.unique(np.concatenate([days for days, _ in side])) for side in (left, right)]))
    n, sum_x, sum_y, squares_x, squares_y, products = np.zeros((6, len(left), len(right)))
    for start in range(0, len(axis), DAYS_AT_ONCE):
        (x, in_x), (y, in_y) = [_aligned(side, axis[start : start + DAYS_AT_ONCE]) for side in (left, right)]
        n += in_x @ in_y.T
        sum_x += x @ in_y.T
        sum_y += in_x @ y.T
        squares_x += (x * x) @ in_y.T
        squares_y += in_x @ (y * y).T
        products += x @ y.T
    squares_x *= n
    squares_y *= n
    spread_x, spread_y = squares_x - sum_x**2, squares_y - sum_y**2
    varied = (spread_x > ROUNDING * squares_x) & (spread_y > ROUNDING * squares_y)
    scale = np.sqrt(np.where(varied, spread_x, 1)) * np.sqrt(np.where(varied, spread_y, 1))
    return np.where(varied, (n * products - sum_x * sum_y) / scale, np.nan), n


def _comparer(partners: int, min_dates: int):
    def best(names: np.ndarray, others: np.ndarray, found: np.ndarray, dates: np.ndarray) -> list[tuple]:
        usable = (dates >= min_dates) & ~np.isnan(found) & (names[:, None] != others)
        by_name = np.argsort(others)
        order = by_name[np.argsort(np.where(usable, -found, np.inf)[:, by_name], axis=1, kind="stable")[:, :partners]]
        return [(names[i], others[j], found[i, j], int(dates[i, j])) for i, row in enumerate(order) for j in row if usable[i, j]]

    def compare(table: pa.Table) -> pa.Table:
        first, second = table["pair"][0].as_py().values()
        block = table["block"].to_numpy()
        sides = [table.filter(pa.array(block == side)) for side in (first, second)]
        names = [np.array(side["ticker"].to_pylist(), dtype=object) for side in sides]
        rows = []
        if len(names[0]) and len(names[1]):
            found, dates = correlations(*[[(d.values.to_numpy(), r.values.to_numpy()) for d, r in zip(side["days"], side["returns"], strict=True)] for side in sides])
            rows = best(*names, found, dates)
            if first != second:
                rows += best(names[1], names[0], found.T, dates.T)
        columns = list(zip(*rows, strict=True)) or [()] * 4
        types = [pa.string(), pa.string(), pa.float64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["ticker", "similar_ticker", "correlation", "shared_dates"])

    return compare


def similar_tickers(bars: DataFrame, k: int = PARTNERS, min_dates: int = MIN_SHARED_DATES, block_size: int = TICKERS_PER_BLOCK) -> DataFrame:
    """Each ticker's ``k`` partners with the highest correlation of daily returns.

    Only dates on which both have a return count, and a pair needs
    ``min_dates`` of them. Returns ticker, rank (from 1), similar_ticker,
    correlation and shared_dates.
    """
    # whole steps of the returns' last digit, whose sums are exact
    dated = F.struct(F.unix_date("date").alias("day"), F.round(F.col("daily_return") * 10**RETURN_SCALE).alias("steps"))
    rows = session_returns(bars).groupBy("ticker").agg(F.sort_array(F.collect_list(dated)).alias("dated"))
    rows = materialize_small(rows.select("ticker", F.col("dated.day").alias("days"), F.col("dated.steps").alias("returns")), "returns-by-ticker")
    blocks = max(1, -(-rows.count() // block_size))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = dealt.withColumn("pair", F.struct(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))).drop("other")
    found = pairs.groupBy("pair").applyInArrow(_comparer(k, min_dates), FOUND_SCHEMA)
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "similar_ticker")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("ticker", "rank", "similar_ticker", "correlation", "shared_dates")
