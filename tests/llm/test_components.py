import random

from eventlens.llm.components import connected_components


def test_chains_stars_and_odd_edges(spark):
    random.seed(5)
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1300)]
    odd = [(7, 7), (9, 8), (8, 9), (9, 8), (None, 5), (50_000, 1299)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(random.sample(chain + star + odd, len(chain + star + odd)), "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 401)} | {i: 1000 for i in range(1000, 1300)} | {8: 8, 9: 8, 50_000: 1000}
    assert got == expected


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
