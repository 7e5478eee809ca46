"""Daily returns.

The daily return of a bar is open-to-close within the session, in percent:
``(close - open) / open * 100`` rounded half away from zero to four places.
It is NULL when open or close is NULL or open is zero; a NaN price gives NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RETURN_SCALE = 4


def round_half_away(col: Column, scale: int) -> Column:
    """Round half away from zero (Spark's ``round`` on doubles does exactly that)."""
    return F.round(col, scale)


def daily_return(open_col: Column | str = "open", close_col: Column | str = "close") -> Column:
    """Open-to-close return in percent, rounded to four places."""
    o = F.col(open_col) if isinstance(open_col, str) else open_col
    c = F.col(close_col) if isinstance(close_col, str) else close_col
    # try_divide gives NULL for a zero open instead of an ANSI error.
    raw = F.try_divide(c - o, o) * F.lit(100.0)
    return round_half_away(raw, RETURN_SCALE)
