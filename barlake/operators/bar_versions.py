"""Every version of a bar with the time it stood.

The feed's bar stands until the first correction of its key is published. From
then on the correction in force is the published one with the highest
revision. A correction can only come into force when it is published, and once
a better one is out it never returns, so each stands for a single period.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.bars import BAR_COLUMNS
from barlake.operators.corrections import VALUE_FIELDS, WINNER_ORDER


def correction_periods(corrections: DataFrame) -> DataFrame:
    """The corrections that ever came into force, with known_from and known_to (NULL if still in force).

    Redelivered corrections count once. Of several published at the same
    moment only the winner comes into force.
    """
    once = corrections.select("ticker", "date", "action", *WINNER_ORDER, *VALUE_FIELDS).distinct()
    published = Window.partitionBy("ticker", "date").orderBy("published_at")
    best = F.max(F.struct(*WINNER_ORDER)).over(published)  # those of the same moment included
    in_force = once.withColumn("_best", best).where(F.col("_best") == F.struct(*WINNER_ORDER)).drop("_best")
    return in_force.select("*", F.col("published_at").alias("known_from"), F.lead("published_at").over(published).alias("known_to"))


def bar_versions(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """All versions of all bars: the bar columns, correction_id, known_from (inclusive) and known_to (exclusive).

    Feed bars have neither correction_id nor known_from, and bars without a
    ticker or a date always stand. A period without a bar (a deletion) has no row.
    """
    periods = correction_periods(corrections)
    first = corrections.groupBy("ticker", "date").agg(F.min("published_at").alias("known_to"))
    delivered = bars.join(first, ["ticker", "date"], "left").select(
        *BAR_COLUMNS, F.lit(None).cast("bigint").alias("correction_id"), F.lit(None).cast("timestamp").alias("known_from"), "known_to"
    )
    restated = periods.where("action = 'upsert'").select(*BAR_COLUMNS, F.col("correction_id").cast("bigint"), "known_from", "known_to")
    columns = ["ticker", "date", *VALUE_FIELDS, "correction_id", "known_from", "known_to"]
    return delivered.unionByName(restated).select(*columns)


def known_at(versions: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The bars as they were known at a moment."""
    at = F.lit(moment)
    begun = F.col("known_from").isNull() | (F.col("known_from") <= at)
    return versions.where(begun & (F.col("known_to").isNull() | (F.col("known_to") > at))).select(*BAR_COLUMNS)
