"""Serving from a published model, and users with long histories."""

from eventlens.operators.cco import cooccurrence_counts
from eventlens.plans import navigation, serving, training
from eventlens.settings import AnswerSettings
from eventlens.sources.models import publish_model

from row_compare import rows_equal


def test_answers_from_a_published_model_equal_trained_ones(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    publish_model(training.model_rows(spark, folder), str(tmp_path))
    got = serving.recommend_batch(spark, folder, model_root=str(tmp_path)).collect()
    assert got and rows_equal(got, serving.recommend_batch(spark, folder).collect())


def test_queries_without_item_matching_train_nothing(spark, data_root, monkeypatch):
    def trained(*_):
        raise AssertionError("trained a model")

    monkeypatch.setattr(serving.cco, "train_correlators", trained)
    for job in (serving.user_history, serving.blacklist, serving.rule_boost, serving.date_filters):
        assert job(spark, str(data_root / "sf0.001")).count() > 0


def test_pages_start_from_few_of_the_scored_items(spark, data_root):
    folder = str(data_root / "sf0.01")
    model = serving.load_model(spark, folder, settings=AnswerSettings(backfill=False))
    candidates = serving._page_candidates(model, serving.REFERENCE_NOW).where("score > 0")
    assert 0 < candidates.count() < serving.mixed_query(spark, folder).count() / 3


def test_pages_read_the_log_of_events_once(spark, data_root):
    model = serving.load_model(spark, str(data_root / "sf0.001"))
    serving._page_candidates(model, serving.REFERENCE_NOW)
    assert model.events.count() > 0 and not model.events.inputFiles()


def test_heavy_users_count_the_same_when_split(spark):
    rows = [("buy", "u", f"i{k}") for k in range(3)] + [("view", "u", f"v{k}") for k in range(200)]
    rows += [("buy", "w", f"i{k}") for k in range(30)] + [("view", "w", "v1"), ("buy", "x", "i1")]
    pairs = spark.createDataFrame(rows, "indicator string, user_id string, target_id string")
    whole, split = (cooccurrence_counts(pairs, "buy", n).collect() for n in (10_000, 7))
    assert len(whole) > 1000 and rows_equal(split, whole)


def test_journey_answers_end_with_pages_that_match_nothing(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = navigation.journey_hint_queries(spark, folder).collect()
    wanted = {r.query_id: min(r.num or 1, len({x for x in r.eligible_nav_ids if x is not None})) for r in spark.read.parquet(f"{folder}/nav_queries.parquet").collect()}
    by_query = {}
    for r in sorted(rows, key=lambda r: r.position):
        by_query.setdefault(r.query_id, []).append(r.score)
    assert {q: len(s) for q, s in by_query.items()} == {q: n for q, n in wanted.items() if n > 0}
    assert all(s == sorted(s, reverse=True) for s in by_query.values()) and any(s[-1] == 0 for s in by_query.values())


def test_journey_queries_score_only_their_eligible_pages(spark, data_root, monkeypatch):
    def every_page(*_, **__):
        raise AssertionError("scored pages that no query may show")

    monkeypatch.setattr(navigation.sc, "term_score", every_page)
    assert navigation.journey_hint_queries(spark, str(data_root / "sf0.001")).where("score > 0").count() > 0


def test_engine_settings_reach_the_answers(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    publish_model(training.model_rows(spark, folder), str(tmp_path))

    def answer(**settings):
        rows = serving.recommend_batch(spark, folder, model_root=str(tmp_path), settings=AnswerSettings(**settings)).collect()
        return {(r.query_id, r.item_id): r for r in rows}

    default = answer()
    queries = {q.query_id: q for q in spark.read.parquet(f"{folder}/rec_queries.parquet").collect()}
    matched = answer(backfill=False)
    assert matched and matched == {k: r for k, r in default.items() if r.score > 0}

    rule = {"name": "inStock", "values": ["true"]}
    included = answer(rules=(rule | {"bias": -1},), ranking="price")
    changed = answer(rules=(rule | {"bias": 0},), user_bias=2.0, blacklist_indicators=("view",), backfill=False)
    unruled = {q for q, row in queries.items() if not row.rules}
    assert {q for q, _ in included} & unruled and not {k for k in included if k[0] in unruled} & set(changed)

    prices = {r.item_id: r["rank"] for r in training.rank_user_defined(spark, folder, "price").collect()}
    by_price = sorted(included.values(), key=lambda r: (r.query_id, r.position))
    ties = [(a, b) for a, b in zip(by_price, by_price[1:]) if a.query_id == b.query_id and a.score == b.score == 0]
    assert ties and all(prices.get(a.item_id, -1) >= prices.get(b.item_id, -1) for a, b in ties)

    viewed = {(r.query_id, r.target_id) for r in serving.user_history(spark, folder).where("indicator = 'view'").collect()}
    assert viewed & set(matched) and not viewed & set(changed)

    only_user = {q for q in unruled if queries[q].item_id is None and not queries[q].item_set and queries[q].user_bias is None}
    same = {k for k in set(matched) & set(changed) if k[0] in only_user}
    assert same and all(abs(changed[k].score - 2 * matched[k].score) < 1e-9 for k in same)
