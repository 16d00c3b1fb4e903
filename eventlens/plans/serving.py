"""Serving jobs: answer batches of recommendation queries with one plan each.

Queries are rows of ``rec_queries``; every step (history, clause terms, rule
matches, blacklist, date limits, backfill, paging) is a join or an aggregation
keyed by query, so a batch of any size is one distributed job. The correlators
come from a published model or are trained once per job.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators import cco
from eventlens.operators import items as it
from eventlens.operators import ranks as rk
from eventlens.operators import rules as ru
from eventlens.operators import scoring as sc
from eventlens.plans.common import REFERENCE_NOW, recommender_indicators, routed_log, stored_events
from eventlens.session import cut_lineage, work_dir
from eventlens.settings import DEFAULT_NUM_RESULTS, DEFAULT_POPULARITY_WINDOW, AnswerSettings, Indicators
from eventlens.sources.models import read_current, replace_table
from eventlens.sources.tables import read_table


class Model:
    """What queries need, each part computed when it is first used.

    With ``model_root`` the correlators and items come from the model published
    there; without it they are trained from the log, once, and only for queries
    that match items.
    """

    def __init__(self, spark: SparkSession, folder: str, model_root: str | None = None, settings: AnswerSettings = AnswerSettings()):
        self.spark, self.folder, self.model_root, self.settings = spark, folder, model_root, settings
        biases = {b: F.coalesce(b, F.lit(getattr(settings, b)).cast("double")) for b in ("user_bias", "item_bias", "item_set_bias")}
        self.queries = read_table(spark, folder, "rec_queries").withColumns(biases)

    @cached_property
    def indicators(self) -> Indicators:
        return recommender_indicators(self.spark, self.folder)

    @property
    def blacklist_indicators(self) -> tuple[str, ...]:
        chosen = self.settings.blacklist_indicators
        return (self.indicators.primary,) if chosen is None else chosen

    @cached_property
    def events(self) -> DataFrame:
        return stored_events(self.spark, self.folder, self.indicators)

    @cached_property
    def pairs(self) -> DataFrame:
        return cut_lineage(cco.limit_to_primary_users(cco.scrub_pairs(self.events), self.indicators.primary))

    @cached_property
    def published(self) -> DataFrame | None:
        return read_current(self.spark, self.model_root) if self.model_root else None

    @cached_property
    def corr(self) -> DataFrame:
        if self.published is None:
            return cut_lineage(cco.train_correlators(self.pairs, self.indicators))
        lists = F.array(*(F.struct(F.lit(n).alias("indicator"), F.col(n.replace("-", "_")).alias("ids")) for n in self.indicators.names))
        return self.published.select("item_id", F.inline(lists)).select("indicator", "item_id", F.explode("ids").alias("correlated_id"))

    @cached_property
    def items(self) -> DataFrame:
        if self.published is not None:
            return self.published.select("item_id")
        return cut_lineage(self.pairs.where(F.col("indicator") == self.indicators.primary).select(F.col("target_id").alias("item_id")).distinct())

    @cached_property
    def n_items(self) -> int:
        return self.items.count()

    @cached_property
    def folded(self) -> DataFrame:
        return cut_lineage(it.folded_item_properties(routed_log(self.spark, self.folder, self.indicators)))


def load_model(spark: SparkSession, folder: str, model_root: str | None = None, settings: AnswerSettings = AnswerSettings()) -> Model:
    return Model(spark, folder, model_root, settings)


def _history(m: Model) -> DataFrame:
    return sc.user_history(m.events, m.queries, m.indicators)


def _model_terms(m: Model) -> DataFrame:
    """Text terms of the properties of model items."""
    return it.property_terms(m.folded.join(m.items, "item_id", "left_semi"))


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history(load_model(spark, folder))


def term_score(spark: SparkSession, folder: str) -> DataFrame:
    """History terms of each query (boost 1) scored against the model."""
    m = load_model(spark, folder)
    terms = _history(m).select("query_id", F.lit("user").alias("clause"), "indicator", F.col("target_id").alias("term"), F.lit(1.0).alias("boost"))
    return sc.term_score(terms, m.corr, m.n_items)


def recommend_users(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return sc.term_score(sc.user_terms(_history(m), m.queries), m.corr, m.n_items)


def similar_items(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    q = m.queries.join(m.items, "item_id", "left_semi")
    return sc.term_score(sc.item_terms(q, m.corr), m.corr, m.n_items)


def item_set_recs(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return sc.term_score(sc.item_set_terms(m.queries, m.indicators.primary), m.corr, m.n_items)


def _all_terms(m: Model, history: DataFrame) -> DataFrame:
    q_items = m.queries.join(m.items, "item_id", "left_semi")
    return (
        sc.user_terms(history, m.queries)
        .unionByName(sc.item_terms(q_items, m.corr))
        .unionByName(sc.item_set_terms(m.queries, m.indicators.primary))
    )


def mixed_query(spark: SparkSession, folder: str) -> DataFrame:
    """User, item and set clauses of each query added up."""
    m = load_model(spark, folder)
    return sc.term_score(_all_terms(m, _history(m)), m.corr, m.n_items)


def constant_score(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return sc.constant_score(sc.user_terms(_history(m), m.queries), m.corr)


def merge_rules(spark: SparkSession, folder: str, configured: list[dict] | None = None) -> DataFrame:
    return ru.merge_rules(read_table(spark, folder, "rec_queries"), configured)


def rule_boost(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return ru.boost_scores(ru.merge_rules(m.queries), _model_terms(m), m.n_items)


def blacklist(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return ru.blacklist(m.queries, _history(m), m.blacklist_indicators)


def date_filters(spark: SparkSession, folder: str, now: datetime = REFERENCE_NOW) -> DataFrame:
    m = load_model(spark, folder)
    return ru.date_filter(m.queries, m.folded, m.items, now)


def _backfill(m: Model, now: datetime) -> DataFrame:
    """Allowed candidates of every query with score and item_rank.

    Candidates are model items alive at the query's now (interval join), then
    narrowed by inclusion rules, exclusion rules and the blacklist (semi and
    anti joins). score = clause score + rule boost, 0 when neither matches.
    """
    history = cut_lineage(_history(m))
    rules = ru.merge_rules(m.queries, list(m.settings.rules))
    terms = _model_terms(m)
    cand = ru.date_filter(m.queries, m.folded, m.items, now)
    cand = ru.include_filter(cand, rules, terms)
    cand = cand.join(ru.exclusions(rules, terms), ["query_id", "item_id"], "left_anti")
    cand = cand.join(ru.blacklist(m.queries, history, m.blacklist_indicators), ["query_id", "item_id"], "left_anti")
    scores = sc.term_score(_all_terms(m, history), m.corr, m.n_items)
    boosts = ru.boost_scores(rules, terms, m.n_items)
    out = cand.join(scores, ["query_id", "item_id"], "left").join(boosts, ["query_id", "item_id"], "left")
    out = out.join(_ranking(m, now), "item_id", "left")
    score = F.coalesce(F.col("score"), F.lit(0.0)) + F.coalesce(F.col("boost_score"), F.lit(0.0))
    return out.select("query_id", "item_id", score.alias("score"), "item_rank")


def _ranking(m: Model, now: datetime) -> DataFrame:
    """(item_id, item_rank) by the ranking that orders items of equal score."""
    name = m.settings.ranking
    if name == "random":
        ranks = rk.rank_random(m.items)
    elif name in ("popular", "trending", "hot"):
        counts = rk.window_counts(m.events.where(F.col("indicator") == m.indicators.primary), now, DEFAULT_POPULARITY_WINDOW)
        ranks = {"popular": rk.rank_popular, "trending": rk.rank_trending, "hot": rk.rank_hot}[name](counts)
    else:
        ranks = rk.rank_user_defined(m.folded, name)
    return ranks.withColumnRenamed("rank", "item_rank")


def _page_candidates(m: Model, now: datetime) -> DataFrame:
    """Candidates that can reach a query's page, without listing every scored or alive item.

    * The best items that a query scores and allows, rules and dates included.
    * Where these don't fill the page, items without a score: of queries with
      inclusion rules those that pass them, of the others the first in ranking
      order (``first_alive_items``).
    """
    # The history, the model, the ranking and the returned rank values all read the events.
    m.events = cut_lineage(m.events)
    history = cut_lineage(_history(m))
    rules = cut_lineage(ru.merge_rules(m.queries, list(m.settings.rules)))
    terms = cut_lineage(_model_terms(m))
    ranking = cut_lineage(_ranking(m, now))
    listed = cut_lineage(ru.blacklist(m.queries, history, m.blacklist_indicators))
    depth = F.greatest(F.coalesce("from_index", F.lit(0)), F.lit(0)) + F.coalesce("num", F.lit(DEFAULT_NUM_RESULTS))
    scored = cut_lineage(
        sc.term_score(
            _all_terms(m, history).unionByName(ru.score_terms(rules)),
            m.corr.select("indicator", "item_id", "correlated_id").unionByName(ru.property_postings(rules, terms)),
            m.n_items,
            best=max(1, int(m.queries.agg(F.max(depth)).first()[0] or 0)),
            without=listed,
            needs=ru.needed_terms(rules),
            ranges=ru.date_ranges(m.queries, now),
            facts=ru.item_facts(m.folded, m.items, ranking),
        )
    )
    if not m.settings.backfill:
        return scored.join(ranking, "item_id", "left")

    # Scores that round to 0 are ordered among the items without one.
    n_scored = scored.where(F.round("score", 9) > 0).groupBy("query_id").agg(F.count(F.lit(1)).alias("n_scored"))
    lacking = m.queries.join(n_scored, "query_id", "left").withColumn("n", depth - F.coalesce("n_scored", F.lit(0))).where("n > 0")
    lacking = cut_lineage(lacking.withColumn("now", ru.query_now(m.queries, now)))
    rules = cut_lineage(rules.join(lacking, "query_id", "left_semi"))
    banned = cut_lineage(ru.exclusions(rules, terms).unionByName(listed.join(lacking, "query_id", "left_semi")).distinct())
    dates = cut_lineage(ru.item_dates(m.folded, m.items))

    def permitted(pairs: DataFrame) -> DataFrame:
        new = pairs.join(banned, ["query_id", "item_id"], "left_anti").join(scored, ["query_id", "item_id"], "left_anti")
        return ru.in_date_range(new, lacking, m.folded)

    included = permitted(ru.alive_among(ru.inclusions(rules, terms), lacking, dates))
    free = lacking.join(rules.where(F.col("bias") < 0), "query_id", "left_anti")
    others = ru.first_alive_items(
        free.select("query_id", "now", "n"),
        dates.join(ranking, "item_id", "left"),
        [F.col("item_rank").desc_nulls_last(), F.col("item_id")],
        permitted,
    )
    return scored.unionByName(included.unionByName(others).withColumn("score", F.lit(0.0))).join(ranking, "item_id", "left")


def backfill(spark: SparkSession, folder: str, now: datetime = REFERENCE_NOW) -> DataFrame:
    return _backfill(load_model(spark, folder), now).withColumnRenamed("item_rank", "pop_rank")


def _page(m: Model, cands: DataFrame) -> DataFrame:
    """Cut each query's page; the deepest page asked for bounds the per-query sort.

    That bound is a literal, so Spark keeps only that many rows per query and
    partition before the shuffle; the exact per-query cut follows.
    """
    # Scores are sums of logarithms; ordering on 9 decimals makes equal scores
    # tie (and fall back to the ranking, then id) whatever the summation order.
    order = Window.partitionBy("query_id").orderBy(
        F.round("score", 9).desc(), F.col("item_rank").desc_nulls_last(), F.col("item_id")
    )
    q = m.queries.select(
        "query_id",
        F.greatest(F.coalesce(F.col("from_index"), F.lit(0)), F.lit(0)).alias("skip"),
        F.coalesce(F.col("num"), F.lit(DEFAULT_NUM_RESULTS)).alias("take"),
    )
    deepest = q.agg(F.max(F.col("skip") + F.col("take"))).first()[0] or 0
    ranked = cands.withColumn("position", F.row_number().over(order)).where(F.col("position") <= F.lit(int(deepest)))
    paged = ranked.join(q, "query_id").where((F.col("position") > F.col("skip")) & (F.col("position") <= F.col("skip") + F.col("take")))
    return paged.select("query_id", "item_id", "score", F.col("position").cast("int"), "item_rank")


def rank_page(spark: SparkSession, folder: str, now: datetime = REFERENCE_NOW) -> DataFrame:
    m = load_model(spark, folder)
    return _page(m, _page_candidates(m, now)).select("query_id", "item_id", "score", "position")


def _with_ranks(m: Model, page: DataFrame, now: datetime) -> DataFrame:
    counts = rk.window_counts(m.events.where(F.col("indicator") == m.indicators.primary), now, DEFAULT_POPULARITY_WINDOW)
    ranks = rk.merge_ranks(m.items, counts)
    return page.join(ranks, "item_id", "left")


def with_ranks(spark: SparkSession, folder: str, now: datetime = REFERENCE_NOW) -> DataFrame:
    m = load_model(spark, folder)
    page = _page(m, _page_candidates(m, now))
    return _with_ranks(m, page, now).select("query_id", "item_id", "pop_rank", "trend_rank", "hot_rank")


def recommend_batch(
    spark: SparkSession, folder: str, now: datetime = REFERENCE_NOW, model_root: str | None = None, settings: AnswerSettings = AnswerSettings()
) -> DataFrame:
    """Full answer of every query: one page of (item, score, position) with rank values."""
    m = load_model(spark, folder, model_root, settings)
    page = _page(m, _page_candidates(m, now))
    out = _with_ranks(m, page, now)
    return out.select("query_id", "position", "item_id", "score", "pop_rank", "trend_rank", "hot_rank")


def recommend_all_users(spark: SparkSession, folder: str, k: int = 10, model_root: str | None = None, store: str | None = None) -> DataFrame:
    """Top k per user with primary history, excluding the user's primary items; no backfill.

    The table under ``store`` is replaced; it is sorted by user, so that a
    lookup reads few row groups.
    """
    m = load_model(spark, folder, model_root)
    users = m.events.where(F.col("indicator") == m.indicators.primary).select("user_id").distinct()
    history = sc.user_history(m.events, users, m.indicators, key="user_id")
    terms = history.select("user_id", F.lit("user").alias("clause"), "indicator", F.col("target_id").alias("term"), F.lit(1.0).alias("boost"))
    # The history is cut to the newest events; what a user owns is not.
    owned = m.events.where(F.col("indicator") == m.indicators.primary).select("user_id", F.col("target_id").alias("item_id")).distinct()
    scores = sc.term_score(terms, m.corr, m.n_items, key="user_id", best=k, without=owned)
    w = Window.partitionBy("user_id").orderBy(F.round("score", 9).desc(), F.col("item_id"))
    top = scores.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    top = top.select("user_id", "item_id", "score", F.col("position").cast("int"))
    by_user = top.repartitionByRange("user_id").sortWithinPartitions("user_id", "position")
    return replace_table(by_user, store or work_dir(spark, "user_recommendations"))
