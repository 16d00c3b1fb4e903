"""Navigation jobs: intake of the navigation log, click trails, hints and journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators import cco
from eventlens.operators import journeys as jr
from eventlens.operators import nav
from eventlens.operators import ranks as rk
from eventlens.operators import scoring as sc
from eventlens.operators.rows import Condition, remove_rows as remove, update_rows as update
from eventlens.plans.common import journey_indicators
from eventlens.session import cut_lineage, work_dir
from eventlens.settings import DEFAULT_TRAIL_LENGTH
from eventlens.sources.models import current_version, read_current, replace_table
from eventlens.sources.tables import read_table


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    return nav.route_nav(read_table(spark, folder, "nav_events"))


def route_nav_events(spark: SparkSession, folder: str) -> DataFrame:
    return _routed(spark, folder).select("ingest_seq", "route")


def ingest_nav_events(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Take in the navigation log; returns the stored events.

    Tables events, deletes and quarantine under ``store`` get a new version each.
    """
    store = store or work_dir(spark, "navigation")
    routed = _routed(spark, folder)
    kind = F.when(F.col("route") == "invalid", "ParseError").when(F.col("route") == "error", "WrongParams")
    replace_table(routed.withColumn("error_class", kind).where("error_class is not null"), f"{store}/quarantine")
    deletes = routed.where(F.col("route").isin("user_delete", "model_delete"))
    replace_table(deletes.select("ingest_seq", "route", "entity_id"), f"{store}/deletes")
    return replace_table(nav.nav_event_table(routed), f"{store}/events")


def _trails(spark: SparkSession, folder: str, n: int = DEFAULT_TRAIL_LENGTH):
    routed = _routed(spark, folder)
    return nav.trails(nav.trail_input(routed), n), routed


def nav_trails(spark: SparkSession, folder: str) -> DataFrame:
    t, _ = _trails(spark, folder)
    return t.select("conversion_seq", "user_id", "conversion_id", "step", "nav_id", "step_seq")


def decay_click_order(spark: SparkSession, folder: str) -> DataFrame:
    t, _ = _trails(spark, folder)
    return nav.decay(t, "click-order").select("conversion_seq", "step", "weight")


def decay_click_times(spark: SparkSession, folder: str) -> DataFrame:
    t, _ = _trails(spark, folder)
    return nav.decay(t, "click-times").select("conversion_seq", "step", "weight")


def decay_half_life(spark: SparkSession, folder: str, half_life_days: float = 1.0) -> DataFrame:
    t, _ = _trails(spark, folder)
    return nav.decay(t, "half-life", half_life_days).select("conversion_seq", "step", "weight")


def nav_hints_by_decay(spark: SparkSession, folder: str, how: str = "click-order", half_life_days: float = 1.0) -> DataFrame:
    t, routed = _trails(spark, folder)
    h = nav.hints(nav.decay(t, how, half_life_days), routed)
    return h.select(F.lit(how).alias("decay"), "conversion_id", "nav_id", "weight")


def _last_run(spark: SparkSession, store: str) -> int | None:
    """Last ingest_seq that both tables of a former hint training cover, None if there is no such run.

    They differ after a run that ended between its two writes.
    """
    tables = [f"{store}/open_trails", f"{store}/hints"]
    if not all(current_version(spark, t) for t in tables):
        return None
    trails, hints = (read_current(spark, t).agg(F.max("last_seq")).first()[0] for t in tables)
    return trails if trails == hints else None


def train_nav_hints(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Hints by click-order decay over 50-step trails, model deletes applied.

    The hints and the open trails are kept under ``store``. A later run takes in
    only the events after them; if they don't fit together, the whole log.
    """
    store = store or work_dir(spark, "navigation")
    routed = _routed(spark, folder)
    last_seq = F.lit(routed.agg(F.max("ingest_seq")).first()[0]).cast("long").alias("last_seq")
    done = _last_run(spark, store)
    if done is not None:
        routed = routed.where(F.col("ingest_seq") > done)
    stream = nav.trail_input(routed)
    if done is not None:
        stream = stream.unionByName(read_current(spark, f"{store}/open_trails").drop("last_seq"))
    numbered = cut_lineage(nav.number_trails(stream))
    hints = nav.hints(nav.decay(nav.converted_trails(numbered), "click-order"), routed)
    if done is not None:
        deleted = routed.where(F.col("route") == "model_delete").select(F.col("entity_id").alias("conversion_id"))
        earlier = read_current(spark, f"{store}/hints").drop("last_seq").join(deleted, "conversion_id", "left_anti")
        hints = hints.unionByName(earlier).groupBy("conversion_id", "nav_id").agg(F.sum("weight").alias("weight"))
    replace_table(nav.open_trails(numbered).select("*", last_seq), f"{store}/open_trails")
    return replace_table(hints.where(F.col("weight") > 0).select("*", last_seq), f"{store}/hints").drop("last_seq")


def open_nav_trails(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every user's trail that is still open at the end of the log: (user_id, step, nav_id, step_seq, step_time).

    The trails are kept under ``store``, and a later run goes on from there with the events after them.
    """
    table = f"{store or work_dir(spark, 'open_trails')}/trails"
    routed = _routed(spark, folder)
    last_seq = routed.agg(F.max("ingest_seq")).first()[0]
    earlier = read_current(spark, table) if current_version(spark, table) else None
    done = earlier.agg(F.max("last_seq")).first()[0] if earlier is not None else None
    if done is not None:
        last_seq = max(done, last_seq or done)
        routed = routed.where(F.col("ingest_seq") > done)
    stream = nav.trail_input(routed)
    if done is not None:
        stream = stream.unionByName(earlier.drop("last_seq"))
    trails = nav.open_trails(nav.number_trails(stream)).withColumn("last_seq", F.lit(last_seq).cast("long"))
    stored = replace_table(trails, table)
    step = F.row_number().over(Window.partitionBy("user_id").orderBy("ingest_seq")) - 1
    return stored.select("user_id", step.alias("step"), "nav_id", F.col("ingest_seq").alias("step_seq"), F.col("event_time").alias("step_time"))


def nav_hint_queries(spark: SparkSession, folder: str) -> DataFrame:
    hints = train_nav_hints(spark, folder)
    return nav.answer_hint_queries(hints, read_table(spark, folder, "nav_queries"))


def _journeys(spark: SparkSession, folder: str):
    ind = journey_indicators(spark, folder)
    routed = _routed(spark, folder)
    tagged = jr.with_next_conversion(jr.journey_events(routed, ind))
    return tagged, routed, ind


def converted_journeys(spark: SparkSession, folder: str) -> DataFrame:
    tagged, routed, _ = _journeys(spark, folder)
    return jr.converted(tagged, routed).select("ingest_seq", "user_id", "event", "target_id", "conversion_id")


def waiting_journeys(spark: SparkSession, folder: str) -> DataFrame:
    tagged, _, _ = _journeys(spark, folder)
    return jr.waiting(tagged)


def _journey_model(spark: SparkSession, folder: str):
    tagged, routed, ind = _journeys(spark, folder)
    training = jr.converted(tagged, routed)
    events = training.select("user_id", F.col("event").alias("indicator"), "target_id")
    pairs = cut_lineage(cco.limit_to_primary_users(cco.scrub_pairs(events), ind.primary))
    corr = cco.train_correlators(pairs, ind)
    return corr, pairs, training, tagged, ind


def train_journey_model(spark: SparkSession, folder: str) -> DataFrame:
    corr, _, _, _, _ = _journey_model(spark, folder)
    return corr.select("item_id", "indicator", "correlated_id", "llr")


def rank_popular_all(spark: SparkSession, folder: str) -> DataFrame:
    tagged, routed, _ = _journeys(spark, folder)
    return rk.rank_popular_all(jr.converted(tagged, routed))


def journey_hint_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible pages ranked by the user's waiting and converted history against the journey model.

    Score = summed idf of matched history terms (as recommender queries), 0 for
    pages that match nothing, which so come last; ties by journey popularity,
    then page id. Top ``num`` (null = 1) per query.
    """
    corr, pairs, training, tagged, ind = _journey_model(spark, folder)
    corr = cut_lineage(corr)
    n_items = pairs.where(F.col("indicator") == ind.primary).select("target_id").distinct().count()
    history = training.select("user_id", "event", "target_id").unionByName(jr.waiting(tagged).select("user_id", "event", "target_id"))
    queries = read_table(spark, folder, "nav_queries")
    terms = queries.where(F.col("user_id").isNotNull()).select("query_id", "user_id").join(history, "user_id").select(
        "query_id", F.lit("user").alias("clause"), F.col("event").alias("indicator"), F.col("target_id").alias("term"), F.lit(1.0).alias("boost")
    )
    eligible = queries.select("query_id", F.coalesce("num", F.lit(1)).alias("num"), F.explode(F.array_distinct("eligible_nav_ids")).alias("item_id"))
    scores = sc.pair_scores(eligible, terms, corr, n_items)
    pop = rk.rank_popular_all(training).withColumnRenamed("rank", "pop_rank")
    scored = eligible.where(F.col("item_id").isNotNull()).join(scores, ["query_id", "item_id"], "left").join(pop, "item_id", "left").fillna(0.0, ["score"])
    w = Window.partitionBy("query_id").orderBy(F.round("score", 9).desc(), F.col("pop_rank").desc_nulls_last(), F.col("item_id"))
    ranked = scored.withColumn("position", F.row_number().over(w)).where(F.col("position") <= F.col("num"))
    return ranked.select("query_id", F.col("item_id").alias("nav_id"), "score", F.col("position").cast("int"))


# Example maintenance of the stored navigation log: mark search events of one
# early week as reviewed, and remove the unknown 'scroll' events.
UPDATE_CONDITIONS = (Condition("event", "=", "search-terms"), Condition("creation_time", "<", "2026-01-08T00:00:00Z"))
UPDATE_ASSIGNMENTS = {"target_entity_type": "reviewed"}
REMOVE_CONDITIONS = (Condition("event", "=", "scroll"),)


def update_rows(spark: SparkSession, folder: str, conditions=UPDATE_CONDITIONS, assignments=None) -> DataFrame:
    return update(read_table(spark, folder, "nav_events"), conditions, assignments or UPDATE_ASSIGNMENTS)


def remove_rows(spark: SparkSession, folder: str, conditions=REMOVE_CONDITIONS) -> DataFrame:
    return remove(read_table(spark, folder, "nav_events"), conditions).select("ingest_seq")
