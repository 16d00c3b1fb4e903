"""Bandit jobs: fold the page-variant log, train cost models, choose variants."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators import bandit as bd
from eventlens.operators import bandit_model as bm
from eventlens.operators.rows import upsert_rows as upsert
from eventlens.session import cut_lineage, work_dir
from eventlens.sources.models import current_version, read_current, replace_table
from eventlens.sources.tables import read_table


@dataclass
class Folded:
    log: DataFrame
    intervals: DataFrame
    groups: DataFrame
    usage_events: DataFrame
    usage: DataFrame
    profiles: DataFrame


def fold(spark: SparkSession, folder: str, log: DataFrame | None = None) -> Folded:
    log = bd.prepare(log if log is not None else read_table(spark, folder, "bandit_events"))
    intervals = bd.group_intervals(log)
    groups = bd.current_groups(intervals)
    usage_events = bd.usage_rows(log, intervals)
    usage = bd.stored_usage(usage_events)
    profiles = bd.fold_profiles(log)
    return Folded(log, intervals, groups, usage_events, usage, profiles)


def route_bandit_events(spark: SparkSession, folder: str) -> DataFrame:
    f = fold(spark, folder)
    return bd.route_bandit(f.log, f.intervals)


def ingest_bandit_events(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Take in the page-variant log; returns the stored usage.

    Tables groups, profiles, usage and quarantine under ``store`` get a new version each.
    """
    store = store or work_dir(spark, "bandit")
    f = fold(spark, folder)
    routes = bd.route_bandit(f.log, f.intervals)
    replace_table(routes.where(F.col("route").isin("invalid", "error", "out_of_sequence")), f"{store}/quarantine")
    replace_table(f.groups.select("group_id", "period_start", "period_end", "variants", "defined_at"), f"{store}/groups")
    replace_table(f.profiles, f"{store}/profiles")
    return replace_table(f.usage, f"{store}/usage")


def fold_groups(spark: SparkSession, folder: str) -> DataFrame:
    return fold(spark, folder).groups.select("group_id", "period_start", "period_end", "variants", "defined_at")


def fold_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return fold(spark, folder).profiles


def profile_codec(spark: SparkSession, folder: str) -> DataFrame:
    return bd.encode_profiles(fold(spark, folder).profiles)


def context_tags(spark: SparkSession, folder: str) -> DataFrame:
    f = fold(spark, folder)
    return bd.context_tags(f.usage_events, f.log)


def feature_tokens(spark: SparkSession, folder: str) -> DataFrame:
    f = fold(spark, folder)
    return bd.feature_tokens(f.usage, f.profiles)


def bandit_examples(spark: SparkSession, folder: str) -> DataFrame:
    f = fold(spark, folder)
    return bd.examples(f.usage, f.groups)


def bandit_cost_baseline(spark: SparkSession, folder: str) -> DataFrame:
    f = fold(spark, folder)
    return bd.cost_baseline(bd.examples(f.usage, f.groups))


def bandit_status(spark: SparkSession, folder: str) -> DataFrame:
    f = fold(spark, folder)
    with_profile = f.profiles.select("user_id").distinct().withColumn("has_profile", F.lit(1))
    per_group = f.usage.join(with_profile, "user_id", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("usage"), F.count("has_profile").alias("users_with_profile")
    )
    g = f.groups.select("group_id", F.size("variants").alias("variants"))
    out = g.join(per_group, "group_id", "left")
    return out.select(
        "group_id",
        "variants",
        F.coalesce("usage", F.lit(0)).cast("long").alias("usage"),
        F.coalesce("users_with_profile", F.lit(0)).cast("long").alias("users_with_profile"),
    )


def _token_sets(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("group_id", "user_id").agg(F.collect_set("token").alias("tokens"))


def cost_models(f: Folded, store: str) -> DataFrame:
    """The cost models under ``store``, brought up to date with the stored usage.

    Only groups whose usage or variants changed since the last run are trained;
    those without usage are dropped.
    """
    spark = f.usage.sparkSession
    rows = bd.training_rows(f.usage, f.groups)
    state = cut_lineage(rows.groupBy("group_id").agg(F.bit_xor("usage_hash").alias("usage_state")))
    changed, kept = state, None
    if current_version(spark, store):
        stored = read_current(spark, store)
        known = stored.where("bucket is null").select("group_id", "usage_state").distinct()
        changed = state.join(known, ["group_id", "usage_state"], "left_anti")
        kept = stored.join(state.join(known, ["group_id", "usage_state"]), ["group_id", "usage_state"], "left_semi")
    tokens = _token_sets(bd.feature_tokens(f.usage, f.profiles))
    fitted = bm.fit(rows.join(changed, "group_id", "left_semi").join(tokens, ["group_id", "user_id"]))
    fitted = fitted.join(changed, "group_id")
    return replace_table(fitted.unionByName(kept) if kept is not None else fitted, store)


def train_bandit_models(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Per (group, variant): examples, baseline mean cost and the fitted model's training MSE; the models are kept under ``store``."""
    models = cost_models(fold(spark, folder), store or work_dir(spark, "bandit_models"))
    return models.where("bucket is null").select("group_id", "variant", "examples", "baseline_cost", "model_mse")


def _query_tokens(queries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Token sets of query users by the feature-token rules (unseen users: user and group only)."""
    base = queries.select("query_id", "group_id", "user_id")
    fixed = F.array(F.concat(F.lit("user_"), "user_id"), F.concat(F.lit("testGroupId_"), "group_id"))
    prof = base.join(profiles, "user_id").select("query_id", "group_id", "key", F.explode("values").alias("v"))
    prof = prof.select("query_id", F.concat_ws("_", "key", F.regexp_replace("v", r"\s+", "_"), "group_id").alias("token"))
    prof = prof.groupBy("query_id").agg(F.collect_list("token").alias("ptokens"))
    j = base.join(prof, "query_id", "left")
    tokens = F.concat(fixed, F.coalesce(F.col("ptokens"), F.array().cast("array<string>")))
    return j.select("query_id", "group_id", "user_id", F.array_distinct(F.transform(tokens, lambda t: F.regexp_replace(t, r"[|:]", ""))).alias("tokens"))


def best_variants(models: DataFrame, queries: DataFrame, f: Folded) -> DataFrame:
    """(query_id, best_variant, best_index): the variant of least predicted cost for each of ``queries`` (query_id, group_id, user_id)."""
    current = f.groups.select("group_id", F.posexplode("variants").alias("variant_index", "variant"))
    pred = bm.predict(models, _query_tokens(queries, f.profiles)).join(current, ["group_id", "variant_index", "variant"], "left_semi")
    w = Window.partitionBy("query_id").orderBy(F.col("prediction"), F.col("variant_index"))
    best = pred.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
    return best.select("query_id", F.col("variant").alias("best_variant"), F.col("variant_index").alias("best_index"))


def _greedy(spark: SparkSession, folder: str, f: Folded, model_root: str | None = None):
    """Best variant per query by the models published under ``model_root``; without it they are trained."""
    queries = read_table(spark, folder, "bandit_queries")
    models = read_current(spark, model_root) if model_root else cost_models(f, work_dir(spark, "bandit_models"))
    q = queries.join(f.groups.select("group_id"), "group_id", "left_semi").dropDuplicates(["query_id"])
    return best_variants(models, q, f), queries


def bandit_greedy(spark: SparkSession, folder: str, model_root: str | None = None) -> DataFrame:
    best, _ = _greedy(spark, folder, fold(spark, folder), model_root)
    return best.select("query_id", "best_variant")


def bandit_epsilon(spark: SparkSession, folder: str) -> DataFrame:
    f = fold(spark, folder)
    return bd.epsilon(read_table(spark, folder, "bandit_queries"), f.groups).select("query_id", "epsilon")


def bandit_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    f = fold(spark, folder)
    best, queries = _greedy(spark, folder, f)
    eps = bd.epsilon(queries, f.groups)
    return bd.probabilities(best, eps, f.groups, queries).select("query_id", "variant", "probability")


def bandit_default(spark: SparkSession, folder: str) -> DataFrame:
    f = fold(spark, folder)
    queries = read_table(spark, folder, "bandit_queries")
    untrained = f.groups.join(f.usage.select("group_id").distinct(), "group_id", "left_anti")
    return bd.uniform_choice(queries, untrained).select("query_id", "variant", "probability")


def _decisions(spark: SparkSession, folder: str, seed: int = 0, model_root: str | None = None) -> DataFrame:
    f = fold(spark, folder)
    best, queries = _greedy(spark, folder, f, model_root)
    best = cut_lineage(best)
    eps = bd.epsilon(queries, f.groups)
    trained = bd.probabilities(best, eps, f.groups, queries)
    untrained = queries.join(best, "query_id", "left_anti")
    default = bd.uniform_choice(untrained, f.groups)
    return bd.draw(trained.unionByName(default), seed)


def bandit_sample(spark: SparkSession, folder: str, seed: int = 0, model_root: str | None = None) -> DataFrame:
    return _decisions(spark, folder, seed, model_root).where("chosen").select("query_id", "variant")


def bandit_decisions(spark: SparkSession, folder: str, seed: int = 0, model_root: str | None = None) -> DataFrame:
    """Probability of every variant per query and the one drawn, by the models published under ``model_root`` or trained here."""
    return _decisions(spark, folder, seed, model_root).select("query_id", "variant", "probability", "chosen")


# Example split of the upsert job: usage arriving from March on updates the store.
UPSERT_CUT = "2026-03-01T00:00:00Z"


def upsert_rows(spark: SparkSession, folder: str, cut: str = UPSERT_CUT) -> DataFrame:
    """Stored usage before ``cut`` upserted with the latest later usage of groups defined at ``cut``."""
    from eventlens.functions.time import parse_event_time

    raw = read_table(spark, folder, "bandit_events")
    cut_ts = parse_event_time(F.lit(cut))
    before = fold(spark, folder, raw.where(parse_event_time("creation_time") < cut_ts))
    later = bd.prepare(raw.where(parse_event_time("creation_time") >= cut_ts))
    new = later.where(F.col("valid") & ~F.col("event").startswith("$")).withColumn("u", F.from_json("properties", bd.USAGE_SPEC))
    new = new.withColumn("group_id", F.col("u.testGroupId")).join(before.groups.select("group_id"), "group_id", "left_semi")
    conv = F.col("converted")
    new = new.withColumn("converted", bd.json_bool_true("properties", "converted"))
    latest = new.groupBy("group_id", F.col("entity_id").alias("user_id")).agg(
        F.max_by(F.struct(F.col("target_entity_id").alias("variant"), conv), F.col("ord")).alias("w")
    ).select("group_id", "user_id", "w.variant", "w.converted")
    return upsert(before.usage, latest, ["group_id", "user_id"])
