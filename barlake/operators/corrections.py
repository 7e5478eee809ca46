"""Bar corrections: pick the winning revision per key and apply it.

For each (ticker, date) the winner has the highest revision, then the latest
``published_at``, then the highest ``correction_id``. ``max`` of a struct
ordered that way picks it in one map-side combined aggregation; a redelivered
correction is an identical row, so it cannot change the maximum and counts
once without a separate de-duplication shuffle. Taking the maximum is also
idempotent and order-free, so replaying a correction (after a restart, or
arriving late with a lower revision) never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_FIELDS = ("open", "high", "low", "close", "volume")
WINNER_ORDER = ("revision", "published_at", "correction_id")


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """One row per (ticker, date): the winning correction's action and values."""
    best = F.max(F.struct(*WINNER_ORDER, "action", *VALUE_FIELDS)).alias("_w")
    return corrections.groupBy("ticker", "date").agg(best).select(
        "ticker", "date", *[F.col(f"_w.{c}").alias(c) for c in WINNER_ORDER + ("action",) + VALUE_FIELDS]
    )


def apply_corrections(bars: DataFrame, winners: DataFrame) -> DataFrame:
    """Bars with the winning corrections applied.

    Bars whose key has no correction stay as they are (NULL keys and repeats
    included); an upsert winner becomes the key's only row, inserted if the
    key had none; a delete winner removes the key.
    """
    cols = list(bars.columns)
    keys = winners.select("ticker", "date")
    untouched = bars.join(keys, ["ticker", "date"], "left_anti")
    upserts = winners.where(F.col("action") == "upsert").select(*cols)
    return untouched.select(*cols).unionByName(upserts)


def merge_bar_corrections(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    return apply_corrections(bars, winning_corrections(corrections))
