"""Scores made block by block equal plain sums."""

import random

from eventlens.operators import scoring


def _made_up(spark):
    draw = random.Random(5)
    listed = {(t, f"i{draw.randrange(60)}") for t in range(30) for _ in range(12)}
    asked = {q: {draw.randrange(35): draw.choice([0.5, 1.0, 2.0]) for _ in range(6)} for q in range(25)}
    left_out = {q: [f"i{q}", "unknown"] for q in asked}
    requests = [(q, [*terms.items()], left_out[q]) for q, terms in asked.items()]
    sums = {q: {} for q in asked}
    for q, terms in asked.items():
        for t, item in listed:
            if t in terms and item not in left_out[q]:
                sums[q][item] = sums[q].get(item, 0.0) + terms[t]
    schema = "key long, terms array<struct<term_id:long,weight:double>>, without array<string>"
    return spark.createDataFrame(requests, schema), spark.createDataFrame([*listed], "term_id long, item_id string"), sums


def test_terms_that_match_few_items_are_joined(spark, monkeypatch):
    def product(*_):
        raise AssertionError("tested every request against every item")

    monkeypatch.setattr(scoring, "block_scores", product)
    corr = spark.createDataFrame([("buy", f"i{k}", f"i{k + d}") for k in range(100) for d in (1, 2)], "indicator string, item_id string, correlated_id string")
    terms = spark.createDataFrame([(q, "set", "buy", f"i{q + 2}", 2.0) for q in range(5)], "query_id long, clause string, indicator string, term string, boost double")
    got = {(r.query_id, r.item_id) for r in scoring.term_score(terms, corr, 100).collect()}
    assert got == {(q, f"i{q + d}") for q in range(5) for d in (0, 1)}


def test_given_pairs_get_the_scores_they_have_among_all(spark):
    draw = random.Random(7)
    corr = spark.createDataFrame([(n, f"i{k}", f"t{t}") for n in ("buy", "view") for k in range(40) for t in draw.sample(range(20), 5)], "indicator string, item_id string, correlated_id string")
    asked = [(q, draw.choice(["user", "set"]), draw.choice(["buy", "view"]), f"t{draw.randrange(25)}", 2.0) for q in range(10) for _ in range(6)]
    terms = spark.createDataFrame(asked, "query_id long, clause string, indicator string, term string, boost double")
    pairs = [(q, f"i{k}") for q in range(10) for k in draw.sample(range(45), 15)]
    every = {(r.query_id, r.item_id): r.score for r in scoring.term_score(terms, corr, 40).collect()}
    got = {(r.query_id, r.item_id): r.score for r in scoring.pair_scores(spark.createDataFrame(pairs, "query_id long, item_id string"), terms, corr, 40).collect()}
    assert got.keys() == every.keys() & set(pairs) and len(got) < len(every)
    assert all(abs(got[p] - every[p]) < 1e-9 for p in got)


def test_a_boost_counts_once_per_clause_and_indicator(spark):
    draw = random.Random(8)
    corr = [(n, f"i{k}", f"t{t}") for n in ("buy", "view") for k in range(40) for t in draw.sample(range(20), 5)]
    asked = [(q, c, n, f"t{draw.randrange(25)}", 1.5 + q if c == "user" else 1.0) for q in range(10) for c in ("user", "item") for n in ("buy", "view") for _ in range(4)]
    terms = spark.createDataFrame(asked, "query_id long, clause string, indicator string, term string, boost double")
    scores = scoring.constant_score(terms, spark.createDataFrame(corr, "indicator string, item_id string, correlated_id string"))
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert not any(step in plan[: plan.index("MapInArrow")] for step in ("Aggregate", "Join"))

    hits = {(q, i, c, n, b) for q, c, n, t, b in asked for m, i, u in corr if (m, u) == (n, t)}
    expected = {}
    for q, i, _, _, b in hits:
        expected[q, i] = expected.get((q, i), 0.0) + b
    assert {(r.query_id, r.item_id): r.score for r in scores.collect()} == expected
