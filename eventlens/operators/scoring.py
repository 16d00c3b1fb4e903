"""Scoring recommendation queries against the correlator model, as batch joins.

A model document is an item with one list of correlated ids per indicator. A
query becomes a table of terms (clause, indicator, id, boost); the score of an
item is the sum over the query's matched terms of boost x idf, where
idf = ln(1 + (n - df + 0.5) / (df + 0.5)), n = model items and df = items
whose list of that indicator holds the id. Terms meet the inverted model
(indicator, id) -> item in blocks, which add up their scores without a shuffle,
or in a join if they match few items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators.score_blocks import block_scores
from eventlens.session import cut_lineage
from eventlens.settings import DEFAULT_HISTORY_PER_INDICATOR, Indicators

# Blocks test every request against every item; with fewer than one match in so many tests, a plain join does less.
SPARSE = 16


def effective_bias(bias: Column) -> Column:
    """A query bias counts when > 0 and != 1; otherwise the boost is 1."""
    return F.when((bias > 0) & (bias != 1), bias).otherwise(F.lit(1.0))


def user_history(
    events: DataFrame,
    requests: DataFrame,
    indicators: Indicators,
    key: str = "query_id",
    per_indicator: int = DEFAULT_HISTORY_PER_INDICATOR,
) -> DataFrame:
    """(key, indicator, target_id): each requesting user's recent distinct targets.

    ``requests`` has ``key``, ``user_id`` and optionally ``indicator_names``.
    Per user the newest sum-of-caps x 10 events are read (event time desc, then
    ingest_seq desc), then restricted to the request's indicators (null = all),
    then the newest ``per_indicator`` per indicator are kept.
    """
    read_cap = per_indicator * len(indicators.items) * 10
    ok = F.col("target_id").isNotNull() & (F.col("target_id") != "")
    users = requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    ev = events.where(ok).join(users, "user_id", "left_semi")
    w_user = Window.partitionBy("user_id").orderBy(F.col("event_time").desc(), F.col("ingest_seq").desc())
    recent = ev.withColumn("rn", F.row_number().over(w_user)).where(F.col("rn") <= read_cap).drop("rn")
    names = F.col("indicator_names") if "indicator_names" in requests.columns else F.lit(None).cast("array<string>")
    req = requests.where(F.col("user_id").isNotNull()).select(key, "user_id", names.alias("names"))
    joined = recent.join(req, "user_id")
    allowed = F.col("names").isNull() | F.array_contains(F.col("names"), F.col("indicator"))
    joined = joined.where(allowed & F.col("indicator").isin(*indicators.names))
    w_ind = Window.partitionBy(key, "indicator").orderBy(F.col("event_time").desc(), F.col("ingest_seq").desc())
    top = joined.withColumn("rn", F.row_number().over(w_ind)).where(F.col("rn") <= per_indicator)
    return top.select(key, "indicator", "target_id").distinct()


def inverted_model(corr: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(indicator, term, item_id) postings and (indicator, term, df) frequencies."""
    postings = corr.select("indicator", F.col("correlated_id").alias("term"), "item_id")
    df = postings.groupBy("indicator", "term").agg(F.count(F.lit(1)).alias("df"))
    return postings, df


def idf(n_items: int) -> Column:
    n = F.lit(float(n_items))
    df = F.col("df").cast("double")
    return F.log(F.lit(1.0) + (n - df + F.lit(0.5)) / (df + F.lit(0.5)))


def term_score(
    terms: DataFrame,
    corr: DataFrame,
    n_items: int,
    key: str = "query_id",
    best: int | None = None,
    without: DataFrame | None = None,
    needs: DataFrame | None = None,
    ranges: DataFrame | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """(key, item_id, score) summing boost x idf over matched terms.

    ``terms``: (key, clause, indicator, term, boost); duplicates within a clause
    count once, the same term in two clauses counts twice, and a boost of minus
    infinity bars the term's items. With ``best``, a key's lower scores may be missing.

    Pairs (key, item_id) of ``without`` are left out. ``needs``: (key, need,
    indicator, term), of each need of its key an item must have a term. ``ranges``:
    (key, ranges) that its dates must lie in; ``facts`` has these dates and the
    ranking of equal scores (see ``block_scores``).
    """
    postings, freq = inverted_model(corr)
    freq = cut_lineage(freq.withColumn("term_id", F.monotonically_increasing_id()))
    t = terms.dropDuplicates([key, "clause", "indicator", "term"]).join(freq, ["indicator", "term"])
    weight = (F.col("boost") * idf(n_items)).alias("weight")
    if best is None and all(x is None for x in (without, needs, ranges)):
        t = cut_lineage(t)
        n_keys, matches = t.agg(F.countDistinct(key), F.sum("df")).first()
        if (matches or 0) * SPARSE < n_keys * n_items:
            scored = t.select(key, "indicator", "term", weight).join(postings, ["indicator", "term"]).groupBy(key, "item_id").agg(F.sum("weight").alias("score"))
            return scored.where(F.col("score") > 0)
    weighted = F.struct("term_id", weight)
    requests = t.groupBy(F.col(key).alias("key")).agg(F.collect_list(weighted).alias("terms"))
    if without is not None:
        left_out = without.groupBy(F.col(key).alias("key")).agg(F.collect_set("item_id").alias("without"))
        requests = requests.join(left_out, "key", "left")
    if needs is not None:
        # Terms that no item has leave an empty list, which nothing meets.
        one = needs.join(freq, ["indicator", "term"], "left").groupBy(F.col(key).alias("key"), "need").agg(F.collect_set("term_id").alias("any"))
        requests = requests.join(one.groupBy("key").agg(F.collect_list("any").alias("needs")), "key", "left")
    if ranges is not None:
        requests = requests.join(ranges.select(F.col(key).alias("key"), "ranges"), "key", "left")
    listed = postings.join(freq, ["indicator", "term"]).select("term_id", "item_id")
    return block_scores(requests, listed, best, facts).withColumnRenamed("key", key)


def pair_scores(pairs: DataFrame, terms: DataFrame, corr: DataFrame, n_items: int, key: str = "query_id") -> DataFrame:
    """The scores of ``term_score`` for distinct pairs (key, item_id) only, without scoring other items."""
    postings, freq = inverted_model(corr)
    t = terms.dropDuplicates([key, "clause", "indicator", "term"]).join(freq, ["indicator", "term"])
    weighted = t.select(key, "indicator", "term", (F.col("boost") * idf(n_items)).alias("weight"))
    hits = pairs.select(key, "item_id").join(weighted, key).join(postings, ["indicator", "term", "item_id"])
    return hits.groupBy(key, "item_id").agg(F.sum("weight").alias("score")).where(F.col("score") > 0)


def constant_score(terms: DataFrame, corr: DataFrame, key: str = "query_id") -> DataFrame:
    """Legacy score: the clause boost once per indicator in which any term matches."""
    postings, freq = inverted_model(corr)
    ids = cut_lineage(freq.select("indicator", "term", F.monotonically_increasing_id().alias("term_id")))
    group = F.dense_rank().over(Window.partitionBy(key).orderBy("clause", "indicator", "boost")).alias("group")
    t = terms.join(ids, ["indicator", "term"]).select(F.col(key).alias("key"), F.struct("term_id", F.col("boost").alias("weight"), group).alias("t"))
    requests = t.groupBy("key").agg(F.collect_set("t").alias("terms"))
    listed = postings.join(ids, ["indicator", "term"]).select("term_id", "item_id")
    return block_scores(requests, listed).withColumnRenamed("key", key)


def user_terms(history: DataFrame, queries: DataFrame) -> DataFrame:
    """Terms of the user clause: the user's history, boost = user bias."""
    q = queries.select("query_id", effective_bias(F.col("user_bias")).alias("boost"))
    return history.join(q, "query_id").select(
        "query_id", F.lit("user").alias("clause"), "indicator", F.col("target_id").alias("term"), "boost"
    )


def item_terms(queries: DataFrame, corr: DataFrame) -> DataFrame:
    """Terms of the item clause: every correlated id of the query item, boost = item bias."""
    q = queries.where(F.col("item_id").isNotNull()).select(
        "query_id", "item_id", effective_bias(F.col("item_bias")).alias("boost")
    )
    return q.join(corr.select("item_id", "indicator", "correlated_id"), "item_id").select(
        "query_id", F.lit("item").alias("clause"), "indicator", F.col("correlated_id").alias("term"), "boost"
    )


def item_set_terms(queries: DataFrame, primary: str) -> DataFrame:
    """Terms of the set clause: distinct members on the primary indicator.

    The clause repeats once per entry, so the boost is multiplied by the entry
    count m; the query's set bias counts only for a single-entry set.
    """
    members = F.filter(F.col("item_set"), lambda x: x.isNotNull())
    q = queries.where(F.size(members) > 0).select("query_id", members.alias("members"), "item_set_bias")
    m = F.size(F.col("members"))
    boost = F.when(m == 1, effective_bias(F.col("item_set_bias"))).otherwise(F.lit(1.0)) * m.cast("double")
    return q.select(
        "query_id",
        F.lit("set").alias("clause"),
        F.lit(primary).alias("indicator"),
        F.explode(F.array_distinct("members")).alias("term"),
        boost.alias("boost"),
    )
