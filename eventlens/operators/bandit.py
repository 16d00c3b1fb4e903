"""Contextual bandit over page variants: test groups, usage, costs and choices.

The page-variant log is ordered by arrival (creation_time, then event_id).
Test groups are (re)defined by ``$set`` and removed by ``$delete``; a usage
event counts only while its group is defined. Group definitions are few, so
each ``$set`` becomes a validity interval [set, next group event) and usage is
matched to intervals by an equi-join on the group id plus a range test, rather
than a scan of each group's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.json import json_bool_true, property_map, value_as_list, value_as_text
from eventlens.functions.stats import uniform_hash
from eventlens.functions.time import parse_event_time

GROUP_TYPES = ("group", "testGroup")
GROUP_SPEC = "struct<testPeriodStart:string,testPeriodEnd:string,pageVariants:array<string>>"
USAGE_SPEC = "struct<testGroupId:string,contextualTags:array<string>>"


def prepare(log: DataFrame) -> DataFrame:
    """Add arrival order ``ord`` = (arrival instant, event_id) and a ``valid`` flag."""
    ct = parse_event_time("creation_time")
    valid = (
        F.col("event").isNotNull()
        & F.col("entity_type").isNotNull()
        & F.col("entity_id").isNotNull()
        & parse_event_time("event_time").isNotNull()
    )
    return log.withColumn("arrival", ct).withColumn("ord", F.struct(ct.alias("t"), F.col("event_id").alias("id"))).withColumn(
        "valid", F.coalesce(valid, F.lit(False))
    )


def group_intervals(log: DataFrame) -> DataFrame:
    """(group_id, start, end, props, defined_at): each ``$set`` defines the group until the next group event.

    ``end`` is null when the definition is still current.
    """
    ge = log.where(F.col("valid") & F.col("entity_type").isin(*GROUP_TYPES) & F.col("event").isin("$set", "$delete"))
    w = Window.partitionBy("entity_id").orderBy("ord")
    ge = ge.withColumn("next_ord", F.lead("ord").over(w))
    sets = ge.where(F.col("event") == "$set")
    return sets.select(
        F.col("entity_id").alias("group_id"),
        F.col("ord").alias("start"),
        F.col("next_ord").alias("end"),
        F.from_json("properties", GROUP_SPEC).alias("g"),
        F.col("arrival").alias("defined_at"),
    )


def current_groups(intervals: DataFrame) -> DataFrame:
    """Groups existing at the end: (group_id, period_start, period_end, variants, defined_at, start)."""
    cur = intervals.where(F.col("end").isNull())
    return cur.select(
        "group_id",
        parse_event_time("g.testPeriodStart").alias("period_start"),
        parse_event_time("g.testPeriodEnd").alias("period_end"),
        F.coalesce(F.col("g.pageVariants"), F.array().cast("array<string>")).alias("variants"),
        "defined_at",
        "start",
    )


def usage_rows(log: DataFrame, intervals: DataFrame) -> DataFrame:
    """Usage events with ``defined`` (group defined at that moment) and the interval start."""
    usage = log.where(F.col("valid") & ~F.col("event").startswith("$"))
    usage = usage.withColumn("u", F.from_json("properties", USAGE_SPEC))
    usage = usage.withColumn("group_id", F.col("u.testGroupId"))
    iv = intervals.select(F.col("group_id").alias("ig"), F.col("start").alias("istart"), F.col("end").alias("iend"))
    cond = (usage["group_id"] == iv["ig"]) & (iv["istart"] < usage["ord"]) & (iv["iend"].isNull() | (usage["ord"] < iv["iend"]))
    j = usage.join(iv, cond, "left")
    conv = json_bool_true("properties", "converted")
    return j.select(
        "*",
        F.col("istart").isNotNull().alias("defined"),
        F.col("iend").isNull().alias("current"),
        conv.alias("converted"),
    )


def route_bandit(log: DataFrame, intervals: DataFrame) -> DataFrame:
    """(event_id, creation_time, route) for every row of the log."""
    ev, et = F.col("event"), F.col("entity_type")
    labelled = log.withColumn(
        "route",
        F.when(~F.col("valid"), F.lit("invalid"))
        .when((et == "user") & (ev == "$set"), F.lit("user_set"))
        .when((et == "user") & (ev == "$unset"), F.lit("user_unset"))
        .when((et == "user") & (ev == "$delete"), F.lit("user_delete"))
        .when(et.isin(*GROUP_TYPES) & (ev == "$set"), F.lit("group_set"))
        .when(et.isin(*GROUP_TYPES) & (ev == "$delete"), F.lit("group_delete"))
        .when(ev.startswith("$"), F.lit("error")),
    )
    other = labelled.where(F.col("route").isNotNull()).select("event_id", "creation_time", "route")
    usage = usage_rows(log, intervals).select(
        "event_id", "creation_time", F.when(F.col("defined"), F.lit("usage")).otherwise(F.lit("out_of_sequence")).alias("route")
    )
    return other.unionByName(usage)


def stored_usage(usage: DataFrame) -> DataFrame:
    """Latest usage per (group, user) since the group's current definition."""
    cur = usage.where(F.col("defined") & F.col("current"))
    latest = cur.groupBy("group_id", F.col("entity_id").alias("user_id")).agg(
        F.max_by(F.struct(F.col("target_entity_id").alias("variant"), "converted"), F.col("ord")).alias("w")
    )
    return latest.select("group_id", "user_id", "w.variant", "w.converted")


def fold_profiles(log: DataFrame) -> DataFrame:
    """(user_id, key, values): ``$set`` merges keys, ``$unset`` drops keys, ``$delete`` drops the user."""
    ue = log.where(F.col("valid") & (F.col("entity_type") == "user") & F.col("event").isin("$set", "$unset", "$delete"))
    ops = ue.where(F.col("event") != "$delete").select(
        F.col("entity_id").alias("user_id"), "event", "ord", F.explode(property_map("properties")).alias("key", "value")
    )
    values = F.when(F.col("value").isNull(), F.array().cast("array<string>")).when(
        F.schema_of_variant("value").startswith("ARRAY"), value_as_list(F.col("value"))
    ).otherwise(F.array(value_as_text(F.col("value"))))
    latest = ops.groupBy("user_id", "key").agg(
        F.max_by(F.struct("event", values.alias("values")), F.col("ord")).alias("w"), F.max("ord").alias("key_ord")
    )
    dels = ue.where(F.col("event") == "$delete").groupBy(F.col("entity_id").alias("user_id")).agg(F.max("ord").alias("del_ord"))
    j = latest.join(dels, "user_id", "left")
    keep = (F.col("w.event") == "$set") & (F.col("del_ord").isNull() | (F.col("key_ord") > F.col("del_ord")))
    return j.where(keep).select("user_id", "key", F.col("w.values").alias("values"))


def encode_profiles(profiles: DataFrame) -> DataFrame:
    """Percent-joined storage form; lists that are empty or start with '' are dropped."""
    ok = (F.size("values") > 0) & (F.element_at("values", 1) != "")
    return profiles.where(ok).select("user_id", "key", F.concat_ws("%", "values").alias("encoded"))


def decode_profile(encoded: Column) -> Column:
    return F.split(encoded, "%")


def context_tags(usage: DataFrame, log: DataFrame, keep: int = 100) -> DataFrame:
    """Last ``keep`` contextual tags of converted page views per user; a user delete clears earlier tags."""
    conv = usage.where(F.col("defined") & F.col("converted") & (F.size("u.contextualTags") > 0))
    # A line that arrived several times counts each time: its list follows itself, and only as often as tags are kept.
    lines = conv.groupBy(F.col("entity_id").alias("user_id"), "ord", F.col("u.contextualTags").alias("line")).count()
    repeated = F.flatten(F.array_repeat("line", F.least("count", F.lit(keep)).cast("int")))
    place = F.row_number().over(Window.partitionBy("user_id", "ord").orderBy("line"))
    tags = lines.withColumn("place", place).select("user_id", F.struct("ord", "place").alias("at"), "ord", F.posexplode(repeated).alias("pos", "tag"))
    dels = log.where(F.col("valid") & (F.col("entity_type") == "user") & (F.col("event") == "$delete")).groupBy(
        F.col("entity_id").alias("user_id")
    ).agg(F.max("ord").alias("del_ord"))
    tags = tags.join(dels, "user_id", "left").where(F.col("del_ord").isNull() | (F.col("ord") > F.col("del_ord")))
    w = Window.partitionBy("user_id").orderBy(F.col("at").desc(), F.col("pos").desc())
    last = tags.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= keep)
    agg = last.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("at", "pos", "tag"))).alias("s"))
    return agg.select("user_id", F.transform("s", lambda x: x["tag"]).alias("tags"))


def _clean(token: Column) -> Column:
    return F.regexp_replace(token, r"[|:]", "")


def feature_tokens(usage: DataFrame, profiles: DataFrame) -> DataFrame:
    """(group_id, user_id, token) for each stored usage: user, group and profile tokens."""
    base = usage.select("group_id", "user_id").distinct()
    fixed = base.select(
        "group_id", "user_id", F.explode(F.array(F.concat(F.lit("user_"), "user_id"), F.concat(F.lit("testGroupId_"), "group_id"))).alias("token")
    )
    prof = base.join(profiles, "user_id").select("group_id", "user_id", "key", F.explode("values").alias("v"))
    prof = prof.select(
        "group_id", "user_id", F.concat_ws("_", "key", F.regexp_replace("v", r"\s+", "_"), "group_id").alias("token")
    )
    return fixed.unionByName(prof).select("group_id", "user_id", _clean(F.col("token")).alias("token")).distinct()


def _cost(variant: Column, shown: Column, converted: Column) -> Column:
    """0 for the variant shown to a user who converted, 2 if the user didn't, 1 for the others."""
    return F.when((variant == shown) & converted, 0.0).when(variant == shown, 2.0).otherwise(1.0)


def examples(usage: DataFrame, groups: DataFrame) -> DataFrame:
    """(group_id, user_id, variant_index, variant, cost) for each stored usage and variant of its group."""
    g = groups.select("group_id", F.posexplode("variants").alias("variant_index", "variant"))
    j = usage.withColumnRenamed("variant", "shown").join(g, "group_id")
    cost = _cost(F.col("variant"), F.col("shown"), F.col("converted"))
    return j.select("group_id", "user_id", F.col("variant_index").cast("int"), "variant", cost.alias("cost"))


def training_rows(usage: DataFrame, groups: DataFrame) -> DataFrame:
    """(group_id, user_id, variants, costs, usage_hash): each stored usage with the cost of every variant of its group."""
    j = usage.join(groups.where(F.size("variants") > 0).select("group_id", "variants"), "group_id")
    costs = F.transform("variants", lambda v: _cost(v, F.col("variant"), F.col("converted")))
    return j.select("group_id", "user_id", "variants", costs.alias("costs"), F.xxhash64("user_id", "variant", "converted", "variants").alias("usage_hash"))


def cost_baseline(ex: DataFrame) -> DataFrame:
    return ex.groupBy("group_id", "variant_index").agg(
        F.first("variant").alias("variant"),
        F.count(F.lit(1)).alias("examples"),
        F.avg("cost").alias("mean_cost"),
        F.sum(F.when(F.col("cost") == 0, 1).otherwise(0)).cast("long").alias("conversions"),
    )


def epsilon(queries: DataFrame, groups: DataFrame) -> DataFrame:
    """(query_id, epsilon, v): exploration shrinking linearly from 1 - 1/v to 0 over the test period."""
    j = queries.join(groups.where(F.size("variants") > 0), "group_id")
    v = F.size("variants")
    m = F.lit(1.0) - F.lit(1.0) / v.cast("double")
    e = F.expr("(unix_micros(query_time) - unix_micros(period_start)) div 60000000")
    t = F.expr("(unix_micros(period_end) - unix_micros(period_start)) div 60000000")
    eps = (
        F.when(F.col("period_end").isNull() | F.col("period_start").isNull(), F.lit(0.0))
        .when(t == 0, F.when(e <= 0, m).otherwise(F.lit(0.0)))
        .otherwise(F.greatest(F.lit(0.0), F.least(m, m * (F.lit(1.0) - e.cast("double") / t.cast("double")))))
    )
    return j.select("query_id", eps.alias("epsilon"), v.alias("v"))


def probabilities(best: DataFrame, eps: DataFrame, groups: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, variant_index, variant, probability): best 1 - e, others e / (v - 1), v = 1 gives 1."""
    q = queries.select("query_id", "group_id").join(best, "query_id").join(eps, "query_id")
    g = groups.select("group_id", F.posexplode("variants").alias("variant_index", "variant"))
    j = q.join(g, "group_id")
    p = (
        F.when(F.col("v") == 1, F.lit(1.0))
        .when(F.col("variant_index") == F.col("best_index"), F.lit(1.0) - F.col("epsilon"))
        .otherwise(F.col("epsilon") / (F.col("v") - 1).cast("double"))
    )
    return j.select("query_id", F.col("variant_index").cast("int"), "variant", p.alias("probability"))


def uniform_choice(queries: DataFrame, groups: DataFrame) -> DataFrame:
    """Untrained groups: every variant with probability 1 / v."""
    g = groups.select("group_id", "variants", F.posexplode("variants").alias("variant_index", "variant"))
    j = queries.select("query_id", "group_id").join(g, "group_id")
    return j.select("query_id", F.col("variant_index").cast("int"), "variant", (F.lit(1.0) / F.size("variants").cast("double")).alias("probability"))


def draw(probs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``chosen``: the first variant whose cumulative probability exceeds a seeded uniform draw.

    A final variant of positive probability catches round-off of the cumulative sum.
    """
    w = Window.partitionBy("query_id").orderBy("variant_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = uniform_hash(seed, "query_id")
    d = probs.withColumn("cum", F.sum("probability").over(w)).withColumn("u", u)
    d = d.withColumn("hit", (F.col("cum") > F.col("u")) & (F.col("probability") > 0))
    first_hit = F.min(F.when(F.col("hit"), F.col("variant_index"))).over(Window.partitionBy("query_id"))
    last_pos = F.max(F.when(F.col("probability") > 0, F.col("variant_index"))).over(Window.partitionBy("query_id"))
    pick = F.coalesce(first_hit, last_pos)
    return d.withColumn("chosen", F.col("variant_index") == pick).drop("cum", "u", "hit")
