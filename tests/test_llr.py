"""Dunning's log-likelihood ratio as a Column expression."""

import math

from pyspark.sql import functions as F

from eventlens.functions.stats import llr


def _py_llr(k11, k12, k21, k22):
    def xlx(x):
        return 0.0 if x == 0 else x * math.log(x)

    def h(*xs):
        return xlx(sum(xs)) - sum(xlx(x) for x in xs)

    r = h(k11 + k12, k21 + k22) + h(k11 + k21, k12 + k22) - h(k11, k12, k21, k22)
    return 0.0 if r < 0 else 2 * r


def test_llr_matches_formula_and_is_symmetric(spark):
    # Made-up contingency tables.
    cases = [(2, 0, 0, 2), (1, 1, 1, 1), (4, 0, 0, 0), (3, 1, 0, 0), (1, 2, 3, 100), (10, 5, 7, 1000)]
    df = spark.createDataFrame(cases, "a long, b long, c long, d long")
    got = df.select(llr(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"), llr(F.col("a"), F.col("c"), F.col("b"), F.col("d")).alias("t")).collect()
    for (a, b, c, d), row in zip(cases, got):
        assert abs(row.x - _py_llr(a, b, c, d)) < 1e-9
        assert abs(row.x - row.t) < 1e-9
        assert row.x >= 0


def test_pair_shared_by_everyone_scores_zero(spark):
    df = spark.createDataFrame([(4, 0, 0, 0)], "a long, b long, c long, d long")
    assert df.select(llr(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] == 0.0


def test_two_by_two_example(spark):
    df = spark.createDataFrame([(2, 0, 0, 2)], "a long, b long, c long, d long")
    assert abs(df.select(llr(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] - 5.545) < 1e-3
