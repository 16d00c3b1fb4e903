"""Training jobs of the recommender: pairs, co-occurrence, LLR, correlators, ranks, model."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import cco
from eventlens.operators import items as it
from eventlens.operators import ranks as rk
from eventlens.plans.common import REFERENCE_NOW, recommender_indicators, routed_log, stored_events
from eventlens.session import cut_lineage
from eventlens.settings import DEFAULT_POPULARITY_WINDOW, Indicators
from eventlens.operators.events import indicator_events

# Window of the trend and hot example jobs: the 90 days the logs cover.
RECENT_WINDOW = timedelta(days=90)


def _limited_pairs(spark: SparkSession, folder: str) -> tuple[DataFrame, Indicators]:
    """Pairs limited to primary users, written once to the checkpoint folder.

    Jobs read them at least twice (the user count N and the plan itself).
    """
    ind = recommender_indicators(spark, folder)
    pairs = cco.scrub_pairs(stored_events(spark, folder, ind))
    return cut_lineage(cco.limit_to_primary_users(pairs, ind.primary)), ind


def scrub_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (indicator, user, target) of valid mapped events; deletes not applied."""
    ind = recommender_indicators(spark, folder)
    return cco.scrub_pairs(indicator_events(routed_log(spark, folder, ind), apply_deletes=False))


def limit_to_primary_users(spark: SparkSession, folder: str) -> DataFrame:
    pairs, _ = _limited_pairs(spark, folder)
    return pairs


def min_events_per_user(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    ind = recommender_indicators(spark, folder)
    return cco.min_events_per_user(stored_events(spark, folder, ind), ind.primary, n)


def downsample_pairs(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    pairs, ind = _limited_pairs(spark, folder)
    return cco.downsample(pairs, ind, seed)


def item_marginals(spark: SparkSession, folder: str) -> DataFrame:
    pairs, ind = _limited_pairs(spark, folder)
    n = cco.count_primary_users(pairs, ind.primary)
    return cco.item_marginals(pairs).withColumn("n_primary_users", F.lit(n).cast("long"))


def _counts(spark: SparkSession, folder: str):
    pairs, ind = _limited_pairs(spark, folder)
    return cco.cooccurrence_counts(pairs, ind.primary), pairs, ind


def cooccurrence_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts, _, ind = _counts(spark, folder)
    return counts.where(F.col("indicator") == ind.primary).select("item_id", "other_id", "both")


def cross_occurrence_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts, _, ind = _counts(spark, folder)
    return counts.where(F.col("indicator") != ind.primary).select("indicator", "item_id", "other_id", "both")


def _scores(spark: SparkSession, folder: str):
    counts, pairs, ind = _counts(spark, folder)
    n = cco.count_primary_users(pairs, ind.primary)
    return cco.llr_scores(counts, cco.item_marginals(pairs), ind.primary, n), ind


def llr_scores(spark: SparkSession, folder: str) -> DataFrame:
    scores, _ = _scores(spark, folder)
    return scores.select("indicator", "item_id", "other_id", "llr")


def correlators(spark: SparkSession, folder: str) -> DataFrame:
    scores, ind = _scores(spark, folder)
    return cco.correlators(scores, ind)


def matrix_geometry(spark: SparkSession, folder: str) -> DataFrame:
    pairs, _ = _limited_pairs(spark, folder)
    return cco.matrix_geometry(pairs)


def approx_matrix_geometry(spark: SparkSession, folder: str) -> DataFrame:
    pairs, _ = _limited_pairs(spark, folder)
    return cco.approx_matrix_geometry(pairs)


def _primary_events(spark: SparkSession, folder: str) -> DataFrame:
    ind = recommender_indicators(spark, folder)
    return stored_events(spark, folder, ind).where(F.col("indicator") == ind.primary)


def rank_popular(spark: SparkSession, folder: str, end: datetime = REFERENCE_NOW, duration: timedelta = DEFAULT_POPULARITY_WINDOW) -> DataFrame:
    return rk.rank_popular(rk.window_counts(_primary_events(spark, folder), end, duration))


def rank_trending(spark: SparkSession, folder: str, end: datetime = REFERENCE_NOW, duration: timedelta = RECENT_WINDOW) -> DataFrame:
    return rk.rank_trending(rk.window_counts(_primary_events(spark, folder), end, duration))


def rank_hot(spark: SparkSession, folder: str, end: datetime = REFERENCE_NOW, duration: timedelta = RECENT_WINDOW) -> DataFrame:
    return rk.rank_hot(rk.window_counts(_primary_events(spark, folder), end, duration))


def rank_random(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Random rank for items seen as targets of valid events or in item sets."""
    routed = routed_log(spark, folder)
    valid = routed.where(F.col("route") != "invalid")
    targets = valid.where(F.col("target_entity_id").isNotNull()).select(F.col("target_entity_id").alias("item_id"))
    set_items = routed.where(F.col("route") == "item_set").select(F.col("entity_id").alias("item_id"))
    return rk.rank_random(targets.unionByName(set_items), seed)


def rank_user_defined(spark: SparkSession, folder: str, field: str = "price") -> DataFrame:
    return rk.rank_user_defined(it.folded_item_properties(routed_log(spark, folder)), field)


def merge_ranks(spark: SparkSession, folder: str, end: datetime = REFERENCE_NOW, duration: timedelta = DEFAULT_POPULARITY_WINDOW) -> DataFrame:
    pairs, ind = _limited_pairs(spark, folder)
    items = pairs.where(F.col("indicator") == ind.primary).select(F.col("target_id").alias("item_id")).distinct()
    counts = rk.window_counts(_primary_events(spark, folder), end, duration)
    return rk.merge_ranks(items, counts)


def approx_rank_popular(spark: SparkSession, folder: str, k: int = 100, end: datetime = REFERENCE_NOW) -> DataFrame:
    return rk.approx_top_popular(_primary_events(spark, folder), end, k)


def model_rows(spark: SparkSession, folder: str, now: datetime = REFERENCE_NOW) -> DataFrame:
    """The recommender model: one row per primary item.

    Columns: item_id, one correlated-id array per indicator (named after the
    indicator with '-' as '_'), pop_rank, and the item's folded properties as a
    map of compact JSON texts.
    """
    ind = recommender_indicators(spark, folder)
    routed = routed_log(spark, folder, ind)
    events = indicator_events(routed)
    pairs = cut_lineage(cco.limit_to_primary_users(cco.scrub_pairs(events), ind.primary))
    corr = cco.train_correlators(pairs, ind)
    lists = cco.correlator_lists(corr)
    per_item = lists.groupBy("item_id").agg(
        *[F.first(F.when(F.col("indicator") == n, F.col("ids")), ignorenulls=True).alias(n.replace("-", "_")) for n in ind.names]
    )
    items = pairs.where(F.col("indicator") == ind.primary).select(F.col("target_id").alias("item_id")).distinct()
    counts = rk.window_counts(events.where(F.col("indicator") == ind.primary), now, DEFAULT_POPULARITY_WINDOW)
    pop = rk.rank_popular(counts).withColumnRenamed("rank", "pop_rank")
    props = it.folded_item_properties(routed).groupBy("item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", F.to_json("value")))).alias("properties")
    )
    model = items.join(per_item, "item_id", "left").join(pop, "item_id", "left").join(props, "item_id", "left")
    empty = F.array().cast("array<string>")
    cols = [F.col("item_id")]
    cols += [F.coalesce(F.col(n.replace("-", "_")), empty).alias(n.replace("-", "_")) for n in ind.names]
    cols += [F.coalesce(F.col("pop_rank"), F.lit(0.0)).alias("pop_rank"), F.col("properties")]
    return model.select(*cols)


def model_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Field names of the model: indicators with correlators, popRank, property keys."""
    ind = recommender_indicators(spark, folder)
    routed = routed_log(spark, folder, ind)
    pairs = cut_lineage(cco.limit_to_primary_users(cco.scrub_pairs(indicator_events(routed)), ind.primary))
    corr = cco.train_correlators(pairs, ind)
    indicators = corr.select(F.col("indicator").alias("field")).distinct().withColumn("kind", F.lit("indicator"))
    rank = spark.createDataFrame([("popRank", "rank")], "field string, kind string")
    props = it.model_property_fields(it.folded_item_properties(routed))
    return indicators.unionByName(rank).unionByName(props)
