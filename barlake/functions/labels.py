"""Direction labels.

A bar is ``DOWN`` when its close is below the previous close, ``UP`` when it is
above and ``UNCHANGED`` otherwise. A NaN difference is ``UNCHANGED`` (Spark
orders NaN above every number, so it must be tested before ``> 0``). A NULL
close or previous close gives a NULL label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three direction labels.
DIRECTIONS = ("UP", "DOWN", "UNCHANGED")


def price_direction(close: Column | str = "close", prev_close: Column | str = "prev_close") -> Column:
    c = F.col(close) if isinstance(close, str) else close
    p = F.col(prev_close) if isinstance(prev_close, str) else prev_close
    diff = c - p
    return (
        F.when(diff.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(diff), F.lit("UNCHANGED"))
        .when(diff < 0, F.lit("DOWN"))
        .when(diff > 0, F.lit("UP"))
        .otherwise(F.lit("UNCHANGED"))
    )
