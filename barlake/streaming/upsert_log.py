"""A keyed table updated by micro-batches, without a table format.

Each micro-batch of an update-mode stream is written to its own folder,
``<path>/batch_id=<n>``. Writing a batch replaces that folder, so when Spark
replays a batch after a failure (it re-runs ``foreachBatch`` with the same
id) the result is the same files, not a second copy. The current table is
the newest version of each key across batches: one ``groupBy`` over the key
with ``max_by(row, batch_id)``, combined map-side.

Compaction keeps reads from growing with the number of batches: ``compact``
writes the current table as a snapshot ``<path>/_snapshot/upto=<n>`` (a
folder Spark's file listing skips when reading the batches), and readers
then take the newest snapshot plus only the batch folders after it, both
selected by partition pruning. Nothing is deleted; older folders are simply
no longer read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
# Streams compact their upsert tables after every this many micro-batches.
COMPACT_EVERY = 100
SNAPSHOT_FOLDER = "_snapshot"
SNAPSHOT_COLUMN = "upto"


class UpsertLog:
    def __init__(self, path: str, keys: Sequence[str], compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: store this batch's rows as version ``batch_id``."""
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={int(batch_id)}")
        if self.compact_every and (int(batch_id) + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession, int(batch_id))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows a batch wrote, without computing it again."""
        return spark.read.parquet(f"{self.path}/{BATCH_COLUMN}={int(batch_id)}")

    def _snapshot(self, spark: SparkSession) -> tuple[DataFrame, int] | None:
        try:
            snapshots = spark.read.parquet(f"{self.path}/{SNAPSHOT_FOLDER}")
        except AnalysisException:
            return None
        upto = snapshots.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
        if upto is None:
            return None
        rows = snapshots.where(F.col(SNAPSHOT_COLUMN) == upto).drop(SNAPSHOT_COLUMN)
        return rows.withColumn(BATCH_COLUMN, F.lit(int(upto))), int(upto)

    def _versions(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        log = spark.read.parquet(self.path)
        if before is not None:
            log = log.where(F.col(BATCH_COLUMN) < before)
        snap = self._snapshot(spark)
        if snap is None:
            return log
        rows, upto = snap
        newer = log.where(F.col(BATCH_COLUMN) > upto)
        return rows.unionByName(newer.select(*rows.columns))

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest row of every key, or the newest that batches ``before`` one wrote.

        Only a snapshot may hold later rows: those of that batch's own earlier attempt.
        """
        log = self._versions(spark, before)
        values = [c for c in log.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the current table, as of batch ``upto``, as the newest snapshot.

        A snapshot that already covers ``upto`` (a replayed batch) is kept as
        it is, so a snapshot is never rewritten while it is being read.
        """
        existing = self._snapshot(spark)
        if existing is not None and existing[1] >= upto:
            return
        state = self._versions(spark).where(F.col(BATCH_COLUMN) <= upto)
        values = [c for c in state.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = state.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
        )
        snapshot = latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
        snapshot.write.mode("overwrite").parquet(
            f"{self.path}/{SNAPSHOT_FOLDER}/{SNAPSHOT_COLUMN}={int(upto)}"
        )
