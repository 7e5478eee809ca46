import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm.hard_negatives import exact_scores, mine_hard_negatives, moduli, remainders
from barlake.llm.whitening import cross_products, whiten

# Made-up vectors with columns whose names clash with those the operators use inside.
SCHEMA = "vec_id bigint, label int, embedding array<float>, x string, row int, anchor double, n int"


def vector_rows(seed: int = 3) -> list[tuple]:
    random = np.random.default_rng(seed)
    vectors = (random.normal(size=(90, 6)) * 0.4 + 0.3).astype(np.float32).tolist()
    rows = [(i, i % 3, v) for i, v in enumerate(vectors)]
    rows += [(i + 90, 1, vectors[0]) for i in range(40)]  # a third of all rows is one vector
    rows += [(5, 2, vectors[5]), (None, 1, vectors[7]), (200, None, vectors[8])]
    bad = [None, [], [1.0], [0.1, None, 0.2, 0.3, 0.1, 0.0], [0.1, float("nan"), 0, 0, 0, 0], [float("inf"), 0.0, 0.0, 0.0, 0.0, 0.0]]
    return rows + [(300 + i, 1, v and [None if c is None else float(c) for c in v]) for i, v in enumerate(bad)]


@pytest.fixture(scope="session")
def vectors(spark):
    return spark.createDataFrame([(*row, "x", 1, 2.0, 3) for row in vector_rows()], SCHEMA).repartition(5)


def whole(rows: list[tuple], scale: int) -> list[tuple]:
    good = [(i, label, v) for i, label, v in rows if v and len(v) == 6 and all(c is not None and np.isfinite(c) for c in v)]
    return [(i, label, np.floor(scale * np.array(v, dtype=np.float32).astype(float)).astype(np.int64)) for i, label, v in good]


@pytest.mark.parametrize("top", [1, 90, 1 << 20, 1 << 40])
def test_cross_products_are_exact(top):
    x = np.random.default_rng(top).integers(-top, top, size=(131, 4)) + 1_000_000
    sums, products = cross_products(x)
    exact = x.astype(object)
    assert sums.tolist() == exact.sum(axis=0).tolist()
    assert products.tolist() == (exact.T @ exact).tolist()


def test_whitening_equals_numpy(vectors):
    got = whiten(vectors, components=4).collect()
    rows = whole(vector_rows(), 64)
    distinct = np.unique([v for _, _, v in rows], axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    assert sorted((r.vec_id is None, r.vec_id or 0, int(r.deviation)) for r in got) == sorted((i is None, i or 0, int(((n * v - sums) ** 2).sum())) for i, _, v in rows)
    at = {i: v for i, _, v in rows}
    for r in got:
        wanted = (at[r.vec_id] - sums / n) @ directions / np.sqrt(values)
        assert np.allclose(np.abs(r.whitened), np.abs(wanted), atol=1e-9)
        assert r.n == n and r.identity_error < 1e-9
        assert np.allclose(r.explained, values / np.trace(np.cov(distinct.T, bias=True)))


def test_vectors_without_spread_have_no_components(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id bigint, embedding array<float>")
    assert [(r.n, r.whitened) for r in whiten(same).collect()] == [(1, []), (1, [])]
    assert whiten(same.where("vec_id < 0")).collect() == []


@pytest.mark.parametrize(("width", "top"), [(3, 300), (64, 260), (1500, 5000)])
def test_scores_from_remainders_are_exact(width, top):
    random = np.random.default_rng(width)
    left, right = random.integers(-top, top, size=(5, width)), random.integers(-top, top, size=(7, width))
    primes = moduli(width, int(max((left**2).sum(axis=1).max(), (right**2).sum(axis=1).max())))
    assert (exact_scores(remainders(left, primes), remainders(right, primes), primes) == left @ right.T).all()


def brute_force_negatives(rows: list[tuple]) -> list[tuple]:
    rows = [(i, label, v) for i, label, v in whole(rows, 256) if label is not None]
    out = []
    for a, (anchor, label, v) in enumerate(rows):
        if anchor is None or anchor % 10:
            continue
        scores = sorted(((-int(v @ w), i is None, i or 0, other) for b, (i, other, w) in enumerate(rows) if b != a))
        for minus, no_id, positive, _ in [s for s in scores if s[3] == label][:5]:
            near = [s for s in scores if s[3] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus][:3]
            out += [(anchor, None if no_id else positive, rank, None if s[1] else s[2], -minus, -s[0]) for rank, s in enumerate(near, 1)]
    return out


def test_hard_negatives_equal_brute_force(vectors):
    def order(found):
        return sorted(map(str, found))

    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert order(map(tuple, got.collect())) == order(brute_force_negatives(vector_rows()))
    assert mine_hard_negatives(vectors.where("vec_id < 0"), F.lit(True)).collect() == []
