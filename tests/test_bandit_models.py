"""Bandit cost models: error, choice of the best variant, retraining and saved models."""

import pytest
from pyspark.sql import functions as F

from eventlens.operators import bandit_model as bm
from eventlens.plans import bandit
from eventlens.sources.models import read_current

from row_compare import rows_equal

LOG = "event_id string, event string, entity_type string, entity_id string, target_entity_type string, target_entity_id string, properties string, event_time string, creation_time string"


def _log(clear_users=60):
    """Made-up log: in group 'clear' variant a nearly always converts and b never does; 'quiet' has no usage, 'none' no variants."""
    time = "2026-02-01T{:02d}:{:02d}:00Z"
    group = '{{"testPeriodStart":"2026-01-01T00:00:00Z","testPeriodEnd":null,"pageVariants":{}}}'
    events = [("$set", "group", g, None, group.format(v)) for g, v in (("clear", '["a","b"]'), ("other", '["x","y","z"]'), ("quiet", '["p","q"]'), ("none", "[]"))]
    events += [("$set", "user", f"u{k}", None, f'{{"plan":["{"free" if k % 2 else "paid"}"]}}') for k in range(clear_users)]
    for k in range(clear_users):
        shown = "b" if k % 5 == 0 else "a"
        converted = "true" if shown == "a" and k != 7 else "false"
        events.append(("page-view", "user", f"u{k}", shown, f'{{"testGroupId":"clear","converted":{converted}}}'))
    events += [("page-view", "user", f"u{k}", "xyz"[k % 3], f'{{"testGroupId":"other","converted":{"true" if k % 4 else "false"}}}') for k in range(30)]
    return [(f"{i:05d}", ev, et, eid, "variant", target, p, time.format(i // 60, i % 60), time.format(i // 60, i % 60)) for i, (ev, et, eid, target, p) in enumerate(events)]


def _folder(spark, path, log):
    spark.createDataFrame(log, LOG).write.parquet(f"{path}/bandit_events.parquet")
    users = [(i, ("clear", "other", "quiet", "none", "unknown")[i % 5], f"u{i}") for i in range(200)]
    queries = spark.createDataFrame(users, "query_id long, group_id string, user_id string")
    queries.withColumn("query_time", F.expr("timestamp'2026-02-02'")).write.parquet(f"{path}/bandit_queries.parquet")
    return str(path)


def test_models_beat_the_mean_cost_and_pick_the_clear_winner(spark, tmp_path):
    folder, store = _folder(spark, tmp_path / "in", _log()), str(tmp_path / "models")
    models = bandit.train_bandit_models(spark, folder, store=store).collect()
    assert {(r.group_id, r.variant): r.examples for r in models} == {("clear", "a"): 60, ("clear", "b"): 60} | {("other", v): 30 for v in "xyz"}
    costs = {(r.group_id, r.variant): r.v for r in bandit.bandit_examples(spark, folder).groupBy("group_id", "variant").agg(F.var_pop("cost").alias("v")).collect()}
    assert all(r.model_mse <= costs[r.group_id, r.variant] + 1e-6 for r in models)
    best = bandit.bandit_greedy(spark, folder, model_root=store).collect()
    clear = [r.best_variant for r in best if r.query_id % 5 == 0]
    assert len(best) == 80 and clear.count("a") >= 0.9 * len(clear)

    saved = bandit.bandit_decisions(spark, folder, model_root=store).collect()
    assert rows_equal(saved, bandit.bandit_decisions(spark, folder).collect())
    assert {r.query_id % 5 for r in saved} == {0, 1, 2}
    assert sum(r.chosen for r in saved) == 120
    assert {r.probability for r in saved if r.query_id % 5 == 2} == {0.5}


def test_only_groups_with_new_usage_are_trained_again(spark, tmp_path, monkeypatch):
    log, store = _log(), str(tmp_path / "models")
    bandit.train_bandit_models(spark, _folder(spark, tmp_path / "first", log), store=store)
    before = read_current(spark, store).where("group_id = 'other'").collect()
    trained, fit = [], bm.fit
    monkeypatch.setattr(bm, "fit", lambda rows: trained.append({r.group_id for r in rows.collect()}) or fit(rows))
    late = "2026-02-03T00:00:00Z"
    more = log + [("99999", "page-view", "user", "new", "variant", "a", '{"testGroupId":"clear","converted":true}', late, late)]
    folder = _folder(spark, tmp_path / "second", more)
    examples = {r.group_id: r.examples for r in bandit.train_bandit_models(spark, folder, store=store).collect()}
    assert trained == [{"clear"}] and examples == {"clear": 61, "other": 30}
    assert rows_equal(read_current(spark, store).where("group_id = 'other'").collect(), before)
    again = bandit.train_bandit_models(spark, folder, store=store).collect()
    assert trained[1:] == [set()] and {r.group_id: r.examples for r in again} == examples


@pytest.mark.parametrize("block_examples", [1000, 7])
def test_a_group_cut_into_blocks_learns_the_same_preference(spark, block_examples):
    """Made-up examples: the cost depends on one token only."""
    rows = [("g", f"u{k}", [f"user_u{k}", "testGroupId_g", f"plan_{k % 2}_g"], ["a", "b"], [2.0 * (k % 2), 1.0]) for k in range(100)]
    model = bm.fit(spark.createDataFrame(rows, "group_id string, user_id string, tokens array<string>, variants array<string>, costs array<double>"), block_examples=block_examples)
    unseen = spark.createDataFrame([(k, "g", ["user_new", "testGroupId_g", f"plan_{k}_g"]) for k in range(2)], "query_id int, group_id string, tokens array<string>")
    cost = {(r.query_id, r.variant): r.prediction for r in bm.predict(model, unseen).collect()}
    assert cost[0, "a"] < 0.6 and cost[1, "a"] > 1.4 and abs(cost[0, "b"] - 1) < 1e-6
