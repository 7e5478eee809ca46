"""Streams over files landed in two waves, restarted from their checkpoints,
end equal to the batch jobs over the same rows."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from barlake.operators import market, series
from barlake.operators.bars import typed_bars
from barlake.operators.corrections import merge_bar_corrections
from barlake.operators.trades import daily_bars_from_trades
from barlake.plans.catalog import Tables
from barlake.streaming import corrections, direction, market_returns, trade_bars
from barlake.streaming.sources import parquet_stream
from compare import assert_same_rows, spark_rows


def _land_in_waves(df, order, start, waves=2, chunks=4):
    """Write ``df`` in ``order`` as chunk files, landing them in waves; run
    ``start(landing)`` to completion after each wave."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(work, "staged")
    df.repartitionByRange(chunks, order).sortWithinPartitions(order).drop("_seq").write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    per_wave = max(1, len(parts) // waves)
    stamp = time.time() - 1000
    for w in range(0, len(parts), per_wave):
        for i, name in enumerate(parts[w : w + per_wave], start=w):
            target = os.path.join(landing, f"chunk-{i:03d}.parquet")
            os.rename(os.path.join(staged, name), target)
            os.utime(target, (stamp + i, stamp + i))
        start(landing, work).awaitTermination()
    return work


def test_avg_return_stream_equals_batch(spark, sf_tiny):
    raw = Tables(spark, sf_tiny).raw_bars()
    ordered = raw.withColumn("_seq", F.monotonically_increasing_id())

    def start(landing, work):
        stream = parquet_stream(spark, landing, raw.schema, 1)
        return market_returns.start_avg_returns(stream, os.path.join(work, "t"), os.path.join(work, "c"))

    work = _land_in_waves(ordered, "_seq", start)
    got = market_returns.current_avg_returns(spark, os.path.join(work, "t"))
    assert_same_rows(spark_rows(got), spark_rows(market.avg_daily_return(typed_bars(raw))), max_bad=2)


def test_direction_stream_handles_late_rows(spark, sf_tiny):
    raw = Tables(spark, sf_tiny).raw_bars()
    # Deliver the newest dates first so that most rows arrive out of order.
    ordered = raw.withColumn("_seq", -F.monotonically_increasing_id())

    def start(landing, work):
        stream = parquet_stream(spark, landing, raw.schema, 1)
        return direction.start_direction_labels(stream, os.path.join(work, "t"), os.path.join(work, "c"))

    work = _land_in_waves(ordered, "_seq", start)
    got = direction.current_direction_labels(spark, os.path.join(work, "t"))
    want = series.labelled_bars(typed_bars(raw)).select("ticker", "date", "close", "prev_close", "direction")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_trade_bar_stream_drops_late_trades(spark, sf_tiny):
    trades = Tables(spark, sf_tiny).trade_prints()

    def start(landing, work):
        stream = parquet_stream(spark, landing, trades.schema, 1)
        return trade_bars.start_trade_bars(stream, os.path.join(work, "t"), os.path.join(work, "c"))

    work = _land_in_waves(trades, "received_at", start)
    got = trade_bars.current_trade_bars(spark, os.path.join(work, "t"))
    on_time = trades.where(F.col("received_at") <= F.col("ts") + F.expr("INTERVAL 1 HOUR"))
    assert_same_rows(spark_rows(got), spark_rows(daily_bars_from_trades(on_time)))


def test_correction_stream_equals_batch(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    fixes = t.bar_corrections()

    bars = t.bars()
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "bars")
    corrections.initialise_bar_table(bars, table)

    def start(landing, work):
        stream = parquet_stream(spark, landing, fixes.schema, 1)
        return corrections.start_correction_stream(
            stream, os.path.join(work, "w"), os.path.join(work, "c"), table_path=table
        )

    # Publication order reversed: late lower revisions must not win.
    work = _land_in_waves(fixes.withColumn("_seq", -F.unix_micros("published_at")), "_seq", start)
    want = spark_rows(merge_bar_corrections(bars, fixes))
    assert_same_rows(spark_rows(corrections.corrected_bars(spark, bars, os.path.join(work, "w"))), want)
    assert_same_rows(spark_rows(corrections.read_bar_table(spark, table).select(*bars.columns)), want)


def test_direction_stream_with_copies(spark):
    # Made-up bars: copies of one bar across waves, a late bar before them,
    # a NaN close and a NULL close.
    ddl = "date string, ticker string, open double, high double, low double, close double, volume bigint"
    rows = [(f"2020-02-{d:02d}", "T", 1.0, 1.0, 1.0, float(d), 1) for d in range(3, 12)]
    rows += [("2020-02-12", "T", 1.0, 1.0, 1.0, 12.0, 1)] * 6
    rows += [("2020-02-13", "T", 1.0, 1.0, 1.0, float("nan"), 1), ("2020-02-14", "T", 1.0, 1.0, 1.0, None, 1)]
    rows += [("2020-02-01", "T", 1.0, 1.0, 1.0, 0.5, 1), ("2020-02-12", "T", 1.0, 1.0, 1.0, 12.0, 1)]
    raw = spark.createDataFrame(rows, ddl).withColumn("_seq", F.monotonically_increasing_id())

    def start(landing, work):
        stream = parquet_stream(spark, landing, raw.drop("_seq").schema, 1)
        return direction.start_direction_labels(stream, os.path.join(work, "t"), os.path.join(work, "c"))

    work = _land_in_waves(raw, "_seq", start, waves=3, chunks=3)
    got = direction.current_direction_labels(spark, os.path.join(work, "t"))
    want = series.labelled_bars(typed_bars(raw.drop("_seq")), bucket=None).select(
        "ticker", "date", "close", "prev_close", "direction"
    )
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_direction_labels_survive_replays_and_empty_batches(spark):
    # Made-up bars: months apart, delivered newest first, every batch written
    # twice and compacted, with one batch that has no usable bar.
    ddl = "date string, ticker string, open double, high double, low double, close double, volume bigint"
    batches = [
        [("no date", "T", 1.0, 1.0, 1.0, 1.0, 1), ("2020-05-04", None, 1.0, 1.0, 1.0, 1.0, 1)],
        [("2020-05-04", "T", 1.0, 1.0, 1.0, 5.0, 1), ("2020-05-05", "T", 1.0, 1.0, 1.0, 4.0, 1), ("2020-05-05", "U", 1.0, 1.0, 1.0, 4.0, 1)],
        [("2020-01-31", "T", 1.0, 1.0, 1.0, 6.0, 1)] * 3,
        [("2020-03-02", "T", 1.0, 1.0, 1.0, None, 1), ("2020-01-31", "T", 1.0, 1.0, 1.0, 6.0, 1)],
        [("2020-03-03", "T", 1.0, 1.0, 1.0, 5.0, 1)],
    ]
    labels = direction.DirectionLabels(tempfile.mkdtemp(prefix="run-", dir="/tmp"), compact_every=2)
    for number, rows in enumerate(batches):
        for _ in range(2):
            labels.write_batch(spark.createDataFrame(rows, ddl), number)
    bars = typed_bars(spark.createDataFrame([row for rows in batches for row in rows], ddl))
    want = series.labelled_bars(bars).select("ticker", "date", "close", "prev_close", "direction")
    assert_same_rows(spark_rows(labels.current(spark)), spark_rows(want))


def test_upsert_log_replay_is_idempotent(spark):
    from barlake.streaming.upsert_log import UpsertLog

    log = UpsertLog(os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "log"), ["k"])
    ddl = "k string, v bigint"
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], ddl), 0)
    log.write_batch(spark.createDataFrame([("b", 2)], ddl), 1)
    # A batch replayed after a failure writes the same version again.
    log.write_batch(spark.createDataFrame([("b", 2)], ddl), 1)
    log.write_batch(spark.createDataFrame([("c", 3)], ddl), 2)
    assert sorted(tuple(r) for r in log.current(spark).collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_upsert_log_compaction(spark):
    from barlake.streaming.upsert_log import UpsertLog

    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "log")
    log = UpsertLog(path, ["k"], compact_every=3)
    ddl = "k string, v bigint"
    expected = {}
    for batch_id in range(8):
        rows = [(f"k{batch_id % 4}", batch_id), (f"n{batch_id}", batch_id)]
        log.write_batch(spark.createDataFrame(rows, ddl), batch_id)
        expected.update(dict(rows))
        if batch_id == 5:
            # Replaying a batch (and its compaction) changes nothing.
            log.write_batch(spark.createDataFrame(rows, ddl), batch_id)
    assert os.path.isdir(os.path.join(path, "_snapshot", "upto=5"))
    assert dict(tuple(r) for r in log.current(spark).collect()) == expected
    assert dict(tuple(r) for r in UpsertLog(path, ["k"]).current(spark).collect()) == expected


def test_stream_with_compaction_equals_batch(spark, sf_tiny):
    raw = Tables(spark, sf_tiny).raw_bars()
    ordered = raw.withColumn("_seq", F.monotonically_increasing_id())

    def start(landing, work):
        stream = parquet_stream(spark, landing, raw.schema, 1)
        return market_returns.start_avg_returns(
            stream, os.path.join(work, "t"), os.path.join(work, "c"), compact_every=2
        )

    work = _land_in_waves(ordered, "_seq", start, waves=2, chunks=6)
    assert os.path.isdir(os.path.join(work, "t", "_snapshot"))
    got = market_returns.current_avg_returns(spark, os.path.join(work, "t"))
    assert_same_rows(spark_rows(got), spark_rows(market.avg_daily_return(typed_bars(raw))), max_bad=2)
