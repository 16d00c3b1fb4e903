import numpy as np
import pytest

from eventlens.llm import collision_search as c

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute_force(ids, x, queries, k):
    out = {}
    for q in queries:
        scores = (x * x[ids == q][0]).sum(1)
        others = np.flatnonzero(ids != q)
        first = others[np.lexsort((ids[others], -scores[others]))[:k]]
        out[q] = list(zip(ids[first].tolist(), scores[first].tolist()))
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("block_rows", [8192, 100])
def test_recall_against_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(c, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    x = rng.standard_normal((1500, 24)) * rng.uniform(0.2, 2, (1500, 1))
    x[700:900] = x[3]
    x = x.astype(np.float32).astype(np.float64)
    ids = rng.permutation(len(x))
    odd = [None, [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, []]
    rows = [(int(i), v.tolist(), 0) for i, v in zip(ids, x)] + [(5000 + 20 * i, v, 0) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = found(c.nearest(vectors, vectors.where("vec_id % 20 = 0")))
    expected = brute_force(ids, x, [q for q in range(0, 1500, 20)], 20)
    assert got.keys() == expected.keys() and all(len(v) == 20 for v in got.values())
    assert sum(len(set(got[q]) & set(expected[q])) for q in got) > 0.95 * 20 * len(got)


def test_few_vectors_and_ties(spark):
    vectors = spark.createDataFrame([(9, [1.0, 0.0], 0), (4, [1.0, 0.0], 0), (7, [-1.0, 0.0], 0), (1, [1.0, 0.0], 0), (3, [1.0, 2.0, 3.0], 0)], SCHEMA)
    assert found(c.nearest(vectors, vectors.where("vec_id in (1, 3)"))) == {1: [(4, 1.0), (9, 1.0), (7, -1.0)]}
    assert c.nearest(vectors, vectors.where("false")).collect() == []
    assert c.nearest(vectors.where("false"), vectors).collect() == []
