"""Correlated cross-occurrence (CCO): which behaviours go with which items.

Each indicator gives a boolean user x id matrix of distinct (user, id) pairs.
A is the primary indicator's matrix; for every item i of A and id j of an
indicator B, the users having both are counted (A'B, a self equi-join on the
user) and the 2x2 user table is scored by Dunning's log-likelihood ratio.
The best-scoring ids per item and indicator are the item's correlators.

Scale notes: the pair tables are distinct, so each join input is already
pre-aggregated; the counts are aggregated map-side right after the join. A
user with very many ids in either matrix (a hot key) is split over several
tasks by salting (``split_hot_users``) before the join, so no single task emits
all of its pairs. Top-k per item uses ``row_number() <= k`` which Spark turns into a
partial per-partition limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.stats import llr, uniform_hash
from eventlens.settings import Indicators

# Users with more pairs than this are split over several join tasks.
HOT_USER_PAIRS = 4_000


def scrub_pairs(events: DataFrame) -> DataFrame:
    """Distinct (indicator, user_id, target_id), null or empty ids dropped."""
    ok = (
        F.col("user_id").isNotNull()
        & (F.col("user_id") != "")
        & F.col("target_id").isNotNull()
        & (F.col("target_id") != "")
    )
    return events.where(ok).select("indicator", "user_id", "target_id").distinct()


def limit_to_primary_users(pairs: DataFrame, primary: str) -> DataFrame:
    """Primary pairs, plus secondary pairs of users that have a primary pair."""
    prim = pairs.where(F.col("indicator") == primary)
    users = prim.select("user_id").distinct()
    secondary = pairs.where(F.col("indicator") != primary).join(users, "user_id", "left_semi")
    return prim.unionByName(secondary)


def min_events_per_user(events: DataFrame, primary: str, n: int = 1) -> DataFrame:
    """Distinct pairs of users with at least ``n`` primary events (repeats counted)."""
    pairs = scrub_pairs(events)
    if n <= 1:
        return pairs
    prim_events = events.where(
        (F.col("indicator") == primary)
        & F.col("user_id").isNotNull()
        & (F.col("user_id") != "")
        & F.col("target_id").isNotNull()
        & (F.col("target_id") != "")
    )
    qualified = prim_events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= n)
    return pairs.join(qualified.select("user_id"), "user_id", "left_semi")


def downsample(pairs: DataFrame, indicators: Indicators, seed: int = 0) -> DataFrame:
    """Keep at most k pairs per (indicator, user), a seeded pseudo-random k-subset.

    k is the indicator's ``max_events_per_user``. The order is a hash of
    (seed, indicator, user, id), so the same seed and input give the same rows.
    """
    k_of = indicators.column_map("max_events_per_user")
    k_max = max(i.max_events_per_user for i in indicators.items)
    w = Window.partitionBy("indicator", "user_id").orderBy(uniform_hash(seed, "indicator", "user_id", "target_id"), "target_id")
    ranked = pairs.withColumn("rn", F.row_number().over(w))
    kept = ranked.where((F.col("rn") <= k_max) & (F.col("rn") <= F.element_at(k_of, F.col("indicator"))))
    return kept.drop("rn")


def item_marginals(pairs: DataFrame) -> DataFrame:
    """(indicator, target_id, users): distinct users per id in each indicator."""
    return pairs.groupBy("indicator", "target_id").agg(F.count(F.lit(1)).alias("users"))


def count_primary_users(pairs: DataFrame, primary: str) -> int:
    """N: distinct users of the primary indicator (a scalar for the LLR table)."""
    return pairs.where(F.col("indicator") == primary).select("user_id").distinct().count()


def split_hot_users(left: DataFrame, right: DataFrame, hot_above: int = HOT_USER_PAIRS) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join on ``user_id`` so hot users spread over tasks.

    A user with l left and r right rows gets a grid of ceil(l / hot_above) x
    ceil(r / hot_above) cells: each left row takes one row of the grid and is
    repeated along it, each right row takes one column. Every pair meets in
    exactly one cell, and no cell joins more than hot_above rows of either side,
    whichever side is the heavy one.
    """
    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(hot_above)).cast("int").alias(name))

    hot = parts(left, "rows").join(parts(right, "columns"), "user_id").where((F.col("rows") > 1) | (F.col("columns") > 1))

    def salted(df: DataFrame, own: str, other: str, key: str) -> DataFrame:
        part = F.coalesce(F.pmod(F.xxhash64(key), F.col(own)).cast("int"), F.lit(0))
        along = F.explode(F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1))
        cell = df.join(hot, "user_id", "left").withColumn("own", part).withColumn("along", along)
        row, column = ("own", "along") if own == "rows" else ("along", "own")
        return cell.withColumn("salt", F.struct(F.col(row).alias("row"), F.col(column).alias("column"))).drop("rows", "columns", "own", "along")

    return salted(left, "rows", "columns", "item_id"), salted(right, "columns", "rows", "other_id")


def cooccurrence_counts(pairs: DataFrame, primary: str, hot_above: int = HOT_USER_PAIRS) -> DataFrame:
    """(indicator, item_id, other_id, both) for every item of A and id of each indicator.

    Within the primary indicator the self pair (i, i) is excluded; across
    indicators equal ids are kept. Pairs must already be limited to primary users.
    """
    a = pairs.where(F.col("indicator") == primary).select("user_id", F.col("target_id").alias("item_id"))
    b = pairs.select("indicator", "user_id", F.col("target_id").alias("other_id"))
    a2, b2 = split_hot_users(a, b, hot_above)
    joined = a2.join(b2, ["user_id", "salt"])
    joined = joined.where(~((F.col("indicator") == primary) & (F.col("item_id") == F.col("other_id"))))
    return joined.groupBy("indicator", "item_id", "other_id").agg(F.count(F.lit(1)).alias("both"))


def llr_scores(counts: DataFrame, marginals: DataFrame, primary: str, n_users: int) -> DataFrame:
    """Dunning LLR per (indicator, item_id, other_id) from counts and marginals."""
    a = marginals.where(F.col("indicator") == primary).select(F.col("target_id").alias("item_id"), F.col("users").alias("a"))
    b = marginals.select("indicator", F.col("target_id").alias("other_id"), F.col("users").alias("b"))
    j = counts.join(a, "item_id").join(b, ["indicator", "other_id"])
    k11 = F.col("both")
    k12 = F.col("a") - k11
    k21 = F.col("b") - k11
    k22 = F.lit(n_users) - F.col("a") - F.col("b") + k11
    return j.select("indicator", "item_id", "other_id", "both", llr(k11, k12, k21, k22).alias("llr"))


def correlators(scores: DataFrame, indicators: Indicators) -> DataFrame:
    """Top ``max_correlators`` ids per (item, indicator) by LLR, ties by id.

    Pairs with LLR 0 or below the indicator's ``min_llr`` get no place.
    Returns (indicator, item_id, correlated_id, llr, position from 1).
    """
    k_of = indicators.column_map("max_correlators")
    min_of = F.create_map(
        *[x for i in indicators.items for x in (F.lit(i.name), F.lit(i.min_llr if i.min_llr is not None else 0.0))]
    )
    k_max = max(i.max_correlators for i in indicators.items)
    # Pairs without a place sort last and go after the ranking. A filter before it would be moved into the
    # join that makes the pairs, where the repeated formula is too long for the JVM to compile.
    enough = (F.col("llr") > 0) & (F.col("llr") >= F.element_at(min_of, F.col("indicator")))
    ranked = scores.where(F.col("indicator").isin(*indicators.names)).withColumn("place_by", F.when(enough, F.round("llr", 9)))
    w = Window.partitionBy("indicator", "item_id").orderBy(F.col("place_by").desc_nulls_last(), F.col("other_id"))
    ranked = ranked.withColumn("position", F.row_number().over(w))
    top = ranked.where((F.col("position") <= k_max) & (F.col("position") <= F.element_at(k_of, F.col("indicator"))) & F.col("place_by").isNotNull())
    return top.select("indicator", "item_id", F.col("other_id").alias("correlated_id"), "llr", "position")


def train_correlators(pairs: DataFrame, indicators: Indicators, hot_above: int = HOT_USER_PAIRS) -> DataFrame:
    """Full CCO: limited pairs -> counts -> LLR -> correlators."""
    primary = indicators.primary
    limited = limit_to_primary_users(pairs, primary)
    n_users = count_primary_users(limited, primary)
    counts = cooccurrence_counts(limited, primary, hot_above)
    scores = llr_scores(counts, item_marginals(limited), primary, n_users)
    return correlators(scores, indicators)


def matrix_geometry(pairs: DataFrame) -> DataFrame:
    """Per indicator: distinct users, distinct ids and distinct pairs."""
    return pairs.groupBy("indicator").agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("target_id").alias("targets"),
        F.count(F.lit(1)).alias("pairs"),
    )


def approx_matrix_geometry(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per indicator: HyperLogLog++ estimates of distinct users and ids."""
    return pairs.groupBy("indicator").agg(
        F.approx_count_distinct("user_id", rsd).alias("est_users"),
        F.approx_count_distinct("target_id", rsd).alias("est_targets"),
    )


def correlator_lists(corr: DataFrame) -> DataFrame:
    """(item_id, indicator, ids array in position order) from correlator rows."""
    return corr.groupBy("item_id", "indicator").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "correlated_id"))), lambda s: s["correlated_id"]).alias(
            "ids"
        )
    )
