"""The best correlated ids of each item."""

from eventlens.operators import cco
from eventlens.plans import training
from eventlens.settings import Indicator, Indicators

INDICATORS = Indicators((Indicator("purchase", 0, ("purchase",), max_correlators=3), Indicator("view", 1, ("view",), max_correlators=3, min_llr=2.0)))


def test_pairs_below_the_limit_take_no_place(spark):
    scores = [("purchase", "a", "b", 0.0), ("purchase", "a", "c", 1.0), ("purchase", "a", "d", 1.0)]
    scores += [("view", "a", "b", 2.0), ("view", "a", "a", 2.0 - 1e-10), ("view", "a", "c", 3.0), ("other", "a", "b", 9.0)]
    got = cco.correlators(spark.createDataFrame(scores, "indicator string, item_id string, other_id string, llr double"), INDICATORS)
    rows = sorted((r.indicator, r.position, r.correlated_id) for r in got.collect())
    assert rows == [("purchase", 1, "c"), ("purchase", 2, "d"), ("view", 1, "c"), ("view", 2, "b")]


def test_the_joins_that_make_the_pairs_do_not_score_them(spark):
    pairs = spark.createDataFrame([("purchase", "u", "a"), ("purchase", "u", "b"), ("view", "u", "a")], "indicator string, user_id string, target_id string")
    plan = cco.train_correlators(pairs, INDICATORS)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Join " in line or "Filter " in line]
    assert filters and not any("ln(" in line.lower() or "log(" in line.lower() for line in filters)


def test_model_columns_make_their_pairs_once(spark, data_root, monkeypatch):
    given = []
    monkeypatch.setattr(training.cco, "train_correlators", lambda pairs, _: given.append(pairs) or pairs)
    training.model_columns(spark, str(data_root / "sf0.001"))
    assert given and not given[0].inputFiles()
