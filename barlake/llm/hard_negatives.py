"""Hard negatives: rows of another label that score close to an anchor's positives.

Scores are exact inner products of whole-number vectors, computed with fast
single-precision matrix products. Both sides are taken modulo several small
primes, so small that no sum passes 2**24, where single precision stops being
exact. The remainders then give back each signed score (Chinese remainder
theorem).

Anchors and rows are dealt into groups of bounded size, and every pair of
groups is multiplied in a task of its own, which returns its best few rows for
each anchor. Windows over those pick the best overall.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.vectors import is_finite_vector, levels, matrix, of_common_length
from barlake.session import materialize_small

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these percentages of the positive's.
LOW_PERCENT, HIGH_PERCENT = 50, 95

#: Rows in a group: at least the first, at most the second, and between them a 64th of all.
GROUP_ROWS = (2048, 65536)
SCORES_AT_ONCE = 1 << 22
COLUMNS_AT_ONCE = 1024
EXACT_FLOAT = 1 << 24
NONE = np.iinfo(np.int64).min

FOUND_SCHEMA = "anchor bigint, slot int, row bigint, id bigint, score bigint"


def moduli(width: int, largest_score: int) -> list[int]:
    """Primes whose products of remainders stay exact in single precision and that tell all scores apart."""
    width = min(width, COLUMNS_AT_ONCE)
    found, product = [], 1
    candidate = 2 * int((EXACT_FLOAT / width) ** 0.5)
    while product <= 2 * largest_score:
        if all(candidate % d for d in range(2, int(candidate**0.5) + 1)):
            found.append(candidate)
            product *= candidate
        candidate -= 1
    return found


def remainders(x: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """``x`` modulo each prime, as the remainders nearest to zero."""
    return [((x + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products of two stacks of vectors, given as their remainders."""
    scores, modulus = np.zeros((len(left[0]), len(right[0])), dtype=np.int64), 1
    for a, b, p in zip(left, right, primes, strict=True):
        rest = -scores
        for first in range(0, a.shape[1], COLUMNS_AT_ONCE):
            rest += (a[:, first : first + COLUMNS_AT_ONCE] @ b[:, first : first + COLUMNS_AT_ONCE].T).astype(np.int64)
        rest %= p
        scores += modulus * (rest * pow(modulus, -1, p) % p)
        modulus *= p
    scores[scores > modulus // 2] -= modulus
    return scores


def _best(scores: np.ndarray, count: int):
    """Per row the places of its highest scores, in order; earlier places first among equals. ``scores`` is used up."""
    at = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        place = scores.argmax(axis=1)
        best = scores[at, place]
        scores[at, place] = NONE
        yield at[best > NONE], place[best > NONE], best[best > NONE]


def _searcher(primes: list[int], positives: int, negatives: int):
    """Finds, for each anchor of a group, the best positives or, where it has windows, the best negatives in each."""

    def wanted(part: pa.Table, same: np.ndarray, itself: np.ndarray, scores: np.ndarray):
        """Each slot of an anchor with the rows allowed there and how many of them to find."""
        if "positive_scores" not in part.column_names:
            yield 0, same & ~itself, positives
            return
        known = part["positive_scores"].to_pylist()
        for slot in range(positives):
            score = np.array([w[slot] if slot < len(w) else 0 for w in known])[:, None]
            there = np.array([slot < len(w) for w in known])[:, None]
            yield slot, there & ~same & (LOW_PERCENT * score <= 100 * scores) & (100 * scores <= HIGH_PERCENT * score), negatives

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, dtype=np.int64),) * 4]
        if len(anchors) and len(rows):
            ids = rows["id"].combine_chunks()
            rows = rows.take(np.lexsort([rows["row"].to_numpy(), ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)]))
            row, label, right = rows["row"].to_numpy(), rows["label"].to_numpy(), remainders(matrix(rows["x"]), primes)
            step = max(1, SCORES_AT_ONCE // len(rows))
            for first in range(0, len(anchors), step):
                part = anchors.slice(first, step)
                own, scores = part["anchor"].to_numpy(), exact_scores(remainders(matrix(part["anchor_x"]), primes), right, primes)
                same = part["anchor_label"].to_numpy()[:, None] == label
                for slot, allowed, count in wanted(part, same, own[:, None] == row, scores):
                    found += [(own[at], np.full(len(at), slot), place, score) for at, place, score in _best(np.where(allowed, scores, NONE), count)]
        anchor, slot, place, score = (np.concatenate(column) for column in zip(*found, strict=True))
        return pa.table({"anchor": anchor, "slot": slot.astype(np.int32), "row": rows["row"].take(place), "id": rows["id"].take(place), "score": score})

    return search


def _ranked(found: DataFrame, by: list[str], count: int) -> DataFrame:
    """The best rows of each anchor (and window): higher scores first, then smaller ids; rows without an id last."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, scale: int = SCALE) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``rows`` needs vec_id, label (a whole number) and embedding; other columns
    are ignored. Each entry c of a vector counts as ``floor(scale * c)``. An anchor's
    positives are the rows of its label, itself excepted, with the highest
    inner products. Its negatives are the best rows of other labels whose
    score is between 50% and 95% of the positive's. Ties go to the smaller
    vec_id. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows without a label, and those whose vector is null, empty, of an unusual
    length or not finite, take no part. Repeated rows each count. A row without
    an id can be found and comes last among equals. Scores must fit a long.
    """
    vector = F.col("embedding")
    usable = rows.where(F.col("label").isNotNull() & is_finite_vector(vector)).select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("label").cast("bigint"),
        levels(vector, scale).alias("x"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    numbered = materialize_small(of_common_length(usable, "x").withColumn("row", F.monotonically_increasing_id()), "labelled-vectors")
    square = F.aggregate("x", F.lit(0).cast("bigint"), lambda total, c: total + c * c)
    size = numbered.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"), F.max(square).alias("square"), F.max(F.size("x")).alias("width")).first()
    primes = moduli(size["width"] or 1, size["square"] or 0)
    group_rows = min(GROUP_ROWS[1], max(GROUP_ROWS[0], size["n"] // 64))
    row_groups, anchor_groups = max(1, -(-size["n"] // group_rows)), max(1, -(-size["anchors"] // GROUP_ROWS[1]))

    def dealt(table: DataFrame, number: str, own: str, own_groups: int, other: str, other_groups: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64(number), F.lit(own_groups)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_groups - 1))))

    def search(anchors: DataFrame) -> DataFrame:
        right = dealt(numbered.select("row", "id", "label", "x"), "row", "row_group", row_groups, "anchor_group", anchor_groups)
        left = dealt(anchors, "anchor", "anchor_group", anchor_groups, "row_group", row_groups)
        keys = ["anchor_group", "row_group"]
        # few bytes but much work, so the number of tasks follows the groups and not their size
        left, right = (side.repartition(2 * row_groups * anchor_groups, *keys) for side in (left, right))
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_searcher(primes, positives, negatives), FOUND_SCHEMA)

    # both sides of a cogroup come from one table, so the anchors' columns need names of their own
    anchors = numbered.where("is_anchor").select(F.col("row").alias("anchor"), F.col("label").alias("anchor_label"), F.col("x").alias("anchor_x"))
    best = materialize_small(_ranked(search(anchors), ["anchor"], positives).select("anchor", "rank", "id", "score"), "positives")
    windows = best.groupBy("anchor").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("positive_scores"))
    near = _ranked(search(anchors.join(windows, "anchor")), ["anchor", "slot"], negatives)
    names = numbered.where("is_anchor").select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    chosen = best.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        near.select("anchor", "slot", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        .join(chosen, ["anchor", "slot"])
        .join(names, "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
