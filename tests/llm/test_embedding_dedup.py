import numpy as np

from eventlens.llm import embedding_dedup as e


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(0)
    x = rng.normal(0, 2, (300, 8))
    point = e.nearest_e8(x)
    assert ((point.sum(1) % 2 == 0) & ((2 * point) % 1 == 0).all(1)).all()
    best = ((x - point) ** 2).sum(1)
    for step in e.shortest_vectors():
        assert (best <= ((x - point - step) ** 2).sum(1) + 1e-9).all()
    assert len(e.shortest_vectors()) == 240


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 32))
    near = np.repeat(centres, 5, axis=0) + rng.normal(0, 0.12, (300, 32))
    vectors = [v.astype(np.float32).tolist() for v in np.concatenate([near, near[:40], 3 * near[40:50]])]
    odd = [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [None] + [1.0] * 31, [], [1.0, 2.0]]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in e.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int"), group_rows=50).collect()}
    x = np.array(vectors, np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    expected = close.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= expected).all() and found.sum() >= 0.97 * expected.sum() > 500
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(len(x), len(rows)))
    assert all(got[r.component_id].kept for r in got.values())


def test_no_rows(spark):
    assert e.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
