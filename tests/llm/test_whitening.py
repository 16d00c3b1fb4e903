import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import whitening as w


@pytest.mark.parametrize("rank", [1, 4, 7])
def test_factorisation_equals_the_eigenvalues(rank):
    rng = np.random.default_rng(rank)
    x = rng.standard_normal((7, rank)) * 10.0 ** -np.arange(rank)
    a = x @ x.T
    factor = w.pivoted_cholesky(a)
    assert factor.shape == (7, rank) and np.allclose(factor @ factor.T, a, atol=1e-14)
    columns = w.orthogonal_columns(factor)
    assert np.allclose(np.sort((columns**2).sum(0))[-rank:], np.sort(np.linalg.eigvalsh(a))[-rank:], rtol=1e-6)
    assert np.allclose(columns @ columns.T, a, atol=1e-14)


def test_equals_dense_whitening(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((400, 9)) * np.arange(1, 10) * 8).astype(np.int64) + 1_000_000
    odd = [None, [], [None] + [1] * 8, [1, 2]]
    rows = [(i, v.tolist(), "en") for i, v in enumerate([*x, *x[:50]])] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, lang string")
    model = w.fit(vectors, 5)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.sum(0) / len(distinct)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    expected = (x - distinct.mean(0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert model.n == len(distinct) and model.sums == distinct.sum(0).tolist() and model.identity_error < 1e-9
    assert np.allclose(model.eigenvalues / model.trace, values[::-1][:5] / values.sum(), rtol=1e-9)
    got = {r[0]: r[1] for r in vectors.select("vec_id", w.whitened(F.col("vector"), model)).collect()}
    assert all(got[1000 + i] is None for i in range(len(odd)))
    found = np.array([got[i] for i in range(len(x))])
    assert np.allclose(found * np.sign(found[0] * expected[0]), expected, atol=1e-8)


def test_nothing_to_fit(spark):
    schema = "vec_id long, vector array<double>"
    assert w.fit(spark.createDataFrame([(1, None), (2, [float("nan")])], schema)) is None
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    model = w.fit(equal)
    assert model.n == 1 and len(model.eigenvalues) == 0
    assert [r[0] for r in equal.select(w.whitened(F.col("vector"), model)).collect()] == [[], []]
