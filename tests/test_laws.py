"""Laws the jobs promise, checked on the small tables."""

from collections import defaultdict

from pyspark.sql import functions as F

from eventlens.plans import bandit, serving, training
from eventlens.session import cut_lineage


def test_downsample_keeps_min_of_count_and_cap(spark, data_root):
    folder = str(data_root / "sf0.001")
    pairs = training.limit_to_primary_users(spark, folder)
    kept = training.downsample_pairs(spark, folder)
    assert kept.subtract(pairs).count() == 0
    a = dict(((r[0], r[1]), r[2]) for r in pairs.groupBy("indicator", "user_id").count().collect())
    b = dict(((r[0], r[1]), r[2]) for r in kept.groupBy("indicator", "user_id").count().collect())
    assert all(b[k] == min(v, 500) for k, v in a.items())


def test_correlator_positions_have_no_gaps(spark, data_root):
    corr = training.correlators(spark, str(data_root / "sf0.001"))
    per = defaultdict(list)
    for r in corr.collect():
        per[(r.indicator, r.item_id)].append(r.position)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per.values())


def test_bandit_probabilities_sum_to_one_and_one_choice(spark, data_root):
    d = bandit.bandit_decisions(spark, str(data_root / "sf0.01"))
    agg = d.groupBy("query_id").agg(F.sum("probability").alias("p"), F.sum(F.col("chosen").cast("int")).alias("c"), F.countDistinct("probability").alias("v"))
    for r in agg.collect():
        assert abs(r.p - 1.0) < 1e-9 and r.c == 1 and r.v <= 2
    assert d.where("chosen AND probability <= 0").count() == 0


def test_cost_models_beat_the_baseline(spark, data_root):
    folder = str(data_root / "sf0.01")
    models = bandit.train_bandit_models(spark, folder)
    ex = bandit.bandit_examples(spark, folder)
    var = ex.groupBy("group_id", "variant").agg(F.var_pop("cost").alias("var"))
    for r in models.join(var, ["group_id", "variant"]).collect():
        assert r.model_mse <= r["var"] + 1e-6


def test_pages_concatenate_to_the_full_order(spark, data_root):
    m = serving.load_model(spark, str(data_root / "sf0.001"))
    full = cut_lineage(serving._backfill(m, serving.REFERENCE_NOW))
    queries = m.queries

    def page(start, size):
        m.queries = queries.withColumns({"from_index": F.lit(start), "num": F.lit(size)})
        return {(r.query_id, r.position): r.item_id for r in serving._page(m, full).collect()}

    first, second, both = page(0, 3), page(3, 4), page(0, 7)
    assert first and second and not first.keys() & second.keys() and first | second == both


def test_bounded_pages_equal_pages_of_all_candidates(spark, data_root):
    folder = str(data_root / "sf0.01")
    m = serving.load_model(spark, folder)
    full = serving._page(m, serving._backfill(m, serving.REFERENCE_NOW)).collect()
    bounded = serving._page(m, serving._page_candidates(m, serving.REFERENCE_NOW)).collect()
    assert len(full) > 0
    assert sorted((r.query_id, r.position, r.item_id, round(r.score, 9)) for r in bounded) == sorted(
        (r.query_id, r.position, r.item_id, round(r.score, 9)) for r in full
    )
