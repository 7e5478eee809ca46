"""Session helpers.

Jobs take the caller's ``SparkSession``; nothing here is required to use the
operators. ``build_session`` is a convenience for command-line runs and
tests. ``work_root`` gives jobs that must write (sinks, streaming checkpoints)
a folder on the shared file system the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Partitions by size, not by core count: small tables need few tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "barlake",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh folder under the
    system temp directory, set on the Spark context; on a cluster the setting
    is required, since a machine-local folder is not shared.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = context.getCheckpointDir()
        if current:
            return current
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="barlake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def work_root(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the checkpoint root.

    Spark's writers create it, on whatever file system the root names.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/barlake-work/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from it.

    Used where one expensive intermediate table (the labelled bars, the
    moving-average table) feeds several jobs: it is computed once, later jobs
    read the checkpoint, and a lost executor re-reads files instead of
    recomputing the windows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_small(df: DataFrame, job: str) -> DataFrame:
    """Write a small derived table (per date, per ticker) and read it back.

    An aggregate's size is unknown to the planner until it runs, so a join
    against it would be planned as a shuffle join of the large side. Read
    back from files, its real size is known: the planner broadcasts it when
    it is under ``spark.sql.autoBroadcastJoinThreshold`` and keeps a shuffle
    join otherwise, so nothing unbounded is ever broadcast.
    """
    path = f"{work_root(df.sparkSession, job)}/table"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
