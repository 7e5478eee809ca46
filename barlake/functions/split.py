"""Repeatable train/test splits.

``DataFrame.randomSplit`` with a seed still depends on how rows are
partitioned and ordered, so a rerun on a different cluster gives another
split. Here each row is placed by a hash of the seed and its key instead:
the first eight hex digits of ``md5(seed|key...)`` modulo 10,000 give a
bucket in [0, 10000); rows below ``fraction * 10000`` train. The result
depends only on the seed and the key values, never on partitioning, and is a
plain projection (no shuffle, no sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_BUCKETS = 10_000


def split_bucket(seed: int, keys: Sequence[str]) -> Column:
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(SPLIT_BUCKETS))


def split_label(seed: int, keys: Sequence[str], train_fraction: float) -> Column:
    """'train' for a ``train_fraction`` share of keys, 'test' for the rest."""
    cut = int(round(train_fraction * SPLIT_BUCKETS))
    return F.when(split_bucket(seed, keys) < cut, F.lit("train")).otherwise(F.lit("test"))
