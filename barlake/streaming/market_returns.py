"""The market's average daily return, maintained while bars stream in.

Every bar counts, however late it arrives, so there is no watermark: the
state is one running sum and count per session date, which a calendar
bounds. Each micro-batch emits the dates it changed (update mode) and they
are upserted into the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.functions.returns import round_half_away
from barlake.operators.bars import typed_bars
from barlake.operators.market import MARKET_AVG_SCALE, with_daily_return
from barlake.streaming.upsert_log import COMPACT_EVERY, UpsertLog


def avg_return_updates(raw_bars: DataFrame) -> DataFrame:
    bars = with_daily_return(typed_bars(raw_bars))
    return bars.groupBy("date").agg(
        round_half_away(F.avg("daily_return"), MARKET_AVG_SCALE).alias("avg_daily_return")
    )


def start_avg_returns(
    raw_bars: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    log = UpsertLog(table_path, ["date"], compact_every)
    writer = (
        avg_return_updates(raw_bars)
        .writeStream.outputMode("update")
        .foreachBatch(log.write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_avg_returns(spark, table_path: str) -> DataFrame:
    return UpsertLog(table_path, ["date"]).current(spark).select("date", "avg_daily_return")
