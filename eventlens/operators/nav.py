"""Navigation hints: click trails that end in a conversion, decayed and summed.

Per user, in arrival order, a navigation event either extends the open trail
or, when it is a conversion, closes it. The stateful rule is computed with
window functions instead of a per-event loop:

* N = plain navigation event, C = conversion, D = user delete.
* A run of consecutive C's after an N starts with an open trail, so its
  1st, 3rd, ... C close a trail and its 2nd, 4th, ... open one (holding the
  conversion's own page). After a D or at the start of a user's stream no trail
  is open, so the 1st, 3rd, ... C open and the 2nd, 4th, ... close.
* A trail starts at an opening C, or at an N whose predecessor left no trail
  open (nothing before it, a D, or a closing C). A running sum of starts numbers
  the trails; a closing C closes the trail with the current number.

Trails keep their last ``n`` steps (default 50). The scan is keyed by user;
Spark spills a long stream to disk rather than holding it in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.json import json_bool_true
from eventlens.functions.time import parse_event_time
from eventlens.settings import DEFAULT_TRAIL_LENGTH

NAV_EVENTS = ("nav-event", "search-terms", "content-pref")


def route_nav(log: DataFrame) -> DataFrame:
    """Add ``route`` (nav, user_delete, model_delete, error, invalid) and ``event_time_utc``."""
    t = parse_event_time("event_time")
    valid = (
        F.col("event").isNotNull()
        & F.col("entity_type").isNotNull()
        & F.col("entity_id").isNotNull()
        & (F.col("entity_id") != "")
        & t.isNotNull()
    )
    route = (
        F.when(~F.coalesce(valid, F.lit(False)), F.lit("invalid"))
        .when((F.col("event") == "$delete") & (F.col("entity_type") == "user"), F.lit("user_delete"))
        .when((F.col("event") == "$delete") & (F.col("entity_type") == "model"), F.lit("model_delete"))
        .when(F.col("event") == "$delete", F.lit("error"))
        .otherwise(F.lit("nav"))
    )
    return log.withColumn("route", route).withColumn("event_time_utc", t)


def nav_event_table(routed: DataFrame) -> DataFrame:
    """Stored navigation events of known names, with the conversion flag."""
    return routed.where((F.col("route") == "nav") & F.col("event").isin(*NAV_EVENTS)).select(
        "ingest_seq",
        F.col("entity_id").alias("user_id"),
        "event",
        F.col("target_entity_id").alias("nav_id"),
        json_bool_true("properties", "conversion").alias("conversion"),
        F.col("event_time_utc").alias("event_time"),
    )


def trail_input(routed: DataFrame) -> DataFrame:
    """(user_id, ingest_seq, kind N/C/D, nav_id, event_time) feeding the trail scan."""
    nav = routed.where(
        (F.col("route") == "nav") & (F.col("event") == "nav-event") & F.col("target_entity_id").isNotNull()
    ).select(
        F.col("entity_id").alias("user_id"),
        "ingest_seq",
        F.when(json_bool_true("properties", "conversion"), F.lit("C")).otherwise(F.lit("N")).alias("kind"),
        F.col("target_entity_id").alias("nav_id"),
        F.col("event_time_utc").alias("event_time"),
    )
    deletes = routed.where(F.col("route") == "user_delete").select(
        F.col("entity_id").alias("user_id"),
        "ingest_seq",
        F.lit("D").alias("kind"),
        F.lit(None).cast("string").alias("nav_id"),
        F.col("event_time_utc").alias("event_time"),
    )
    return nav.unionByName(deletes)


# ingest_seq range of one scan chunk: a user's stream is cut into such ranges so
# that a user holding a large share of the log is spread over many tasks.
CHUNK_SEQ = 1_000_000


def _chunk_states(s: DataFrame) -> DataFrame:
    """Open/closed state at the start of every (user, chunk), from per-chunk summaries.

    Per event the state changes by one of four maps: N -> open, D -> closed,
    C -> toggle. A chunk composes to a constant (when it holds an N or D: the
    state after its last N/D, toggled once per later C) or to identity/toggle
    (by the parity of its C's). The state entering chunk k is the constant of
    the last constant chunk before k, toggled by the toggle chunks after it;
    a user starts closed. Only the small chunk table is scanned per user.
    """
    last = Window.partitionBy("user_id", "chunk").orderBy(F.col("ingest_seq").desc())
    ends = s.withColumn("rk", F.row_number().over(last)).where(F.col("rk") == 1)
    n_c = s.groupBy("user_id", "chunk").agg(F.sum(F.when(F.col("kind") == "C", 1).otherwise(0)).alias("n_c"), F.sum(F.col("start_local").cast("int")).alias("starts_if_closed"), F.sum(F.col("start_local_open").cast("int")).alias("starts_if_open"))
    ends = ends.join(n_c, ["user_id", "chunk"])
    has_nd = F.col("lgrp") > 0
    after = F.when(F.col("kind") == "C", F.col("r")).otherwise(F.lit(0))
    const_open = (F.col("pred") == "N") != (after % 2 == 1)
    ends = ends.select(
        "user_id",
        "chunk",
        has_nd.alias("const"),
        F.when(has_nd, const_open).alias("const_open"),
        F.when(~has_nd & (F.col("n_c") % 2 == 1), 1).otherwise(0).alias("toggle"),
        "starts_if_closed",
        "starts_if_open",
    )
    by_user = Window.partitionBy("user_id").orderBy("chunk")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("t_incl", F.sum("toggle").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    last_val = F.last(F.when(F.col("const"), F.col("const_open")), ignorenulls=True).over(before)
    last_t = F.last(F.when(F.col("const"), F.col("t_incl")), ignorenulls=True).over(before)
    t_prev = F.coalesce(F.sum("toggle").over(before), F.lit(0))
    flips = (t_prev - F.coalesce(last_t, F.lit(0))) % 2 == 1
    carry_open = F.coalesce(last_val, F.lit(False)) != flips
    ends = ends.withColumn("carry_open", carry_open)
    starts = F.when(F.col("carry_open"), F.col("starts_if_open")).otherwise(F.col("starts_if_closed"))
    ends = ends.withColumn("trail_offset", F.coalesce(F.sum(starts).over(before), F.lit(0)))
    return ends.select("user_id", "chunk", "carry_open", "trail_offset")


def number_trails(stream: DataFrame, chunk_seq: int = CHUNK_SEQ) -> DataFrame:
    """The stream with each event's ``trail`` number and whether it is a ``member`` of the trail or ``closing`` it."""
    s = stream.withColumn("chunk", F.floor(F.col("ingest_seq") / F.lit(chunk_seq)).cast("long"))
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("ingest_seq")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_c = F.col("kind") == "C"
    s = s.withColumn("lgrp", F.sum(F.when(is_c, 0).otherwise(1)).over(running))
    in_grp = Window.partitionBy("user_id", "chunk", "lgrp").orderBy("ingest_seq")
    s = s.withColumn("pred", F.when(F.col("lgrp") > 0, F.first("kind").over(in_grp)))
    s = s.withColumn("r", F.row_number().over(in_grp) - F.when(F.col("lgrp") > 0, 1).otherwise(0))
    odd = F.col("r") % 2 == 1

    def opening_given(carry_open: F.Column) -> F.Column:
        """A C opens a trail on even run positions after an open state, odd ones after a closed one."""
        pred = F.coalesce(F.col("pred"), F.when(carry_open, F.lit("N")).otherwise(F.lit("D")))
        return is_c & F.when(pred == "N", ~odd).otherwise(odd)

    def start_given(carry_open: F.Column, closing: str) -> F.Column:
        """An opening C, or an N whose predecessor left no trail open, starts a trail."""
        prev_kind = F.lag("kind").over(in_chunk)
        prev_closing = F.coalesce(F.lag(closing).over(in_chunk), F.lit(False))
        prev_closed = F.when(prev_kind.isNull(), ~carry_open).otherwise((prev_kind == "D") | prev_closing)
        return opening_given(carry_open) | ((F.col("kind") == "N") & prev_closed)

    # The carried state is not known yet: classify for both and choose after.
    for label, carry in (("start_local", F.lit(False)), ("start_local_open", F.lit(True))):
        s = s.withColumn("closing_tmp", is_c & ~opening_given(carry))
        s = s.withColumn(label, start_given(carry, "closing_tmp")).drop("closing_tmp")
    states = _chunk_states(s)
    s = s.join(states, ["user_id", "chunk"])
    s = s.withColumn("opening", opening_given(F.col("carry_open"))).withColumn("closing", is_c & ~F.col("opening"))
    s = s.withColumn("start", F.when(F.col("carry_open"), F.col("start_local_open")).otherwise(F.col("start_local")))
    s = s.withColumn("trail", F.col("trail_offset") + F.sum(F.col("start").cast("long")).over(running))
    s = s.withColumn("member", (F.col("kind") == "N") | F.col("opening"))
    return s.select("user_id", "ingest_seq", "kind", "nav_id", "event_time", "trail", "member", "closing")


def _last_steps(numbered: DataFrame, n: int) -> DataFrame:
    """The last ``n`` members of every trail; ``rn`` counts from the newest."""
    newest = Window.partitionBy("user_id", "trail").orderBy(F.col("ingest_seq").desc())
    return numbered.where("member").withColumn("rn", F.row_number().over(newest)).where(F.col("rn") <= n)


def open_trails(numbered: DataFrame, n: int = DEFAULT_TRAIL_LENGTH) -> DataFrame:
    """Steps of the trails still open at the end, as stream events that open them again in a later run."""
    ended = numbered.where(F.col("closing") | (F.col("kind") == "D")).select("user_id", "trail").distinct()
    steps = _last_steps(numbered, n).join(ended, ["user_id", "trail"], "left_anti")
    return steps.select("user_id", "ingest_seq", F.lit("N").alias("kind"), "nav_id", "event_time")


def trails(stream: DataFrame, n: int = DEFAULT_TRAIL_LENGTH, chunk_seq: int = CHUNK_SEQ) -> DataFrame:
    """Steps of the stream's converted journeys, see ``converted_trails``."""
    return converted_trails(number_trails(stream, chunk_seq), n)


def converted_trails(numbered: DataFrame, n: int = DEFAULT_TRAIL_LENGTH) -> DataFrame:
    """Steps of converted journeys.

    Returns (conversion_seq, user_id, conversion_id, step, nav_id, step_seq,
    step_time, conversion_time); step 0 is the oldest kept step.
    """
    members = _last_steps(numbered, n).select(
        "user_id", "trail", F.col("ingest_seq").alias("step_seq"), "nav_id", F.col("event_time").alias("step_time"), "rn"
    )
    closes = numbered.where("closing").select(
        "user_id",
        "trail",
        F.col("ingest_seq").alias("conversion_seq"),
        F.col("nav_id").alias("conversion_id"),
        F.col("event_time").alias("conversion_time"),
    )
    j = members.join(closes, ["user_id", "trail"])
    size = F.count(F.lit(1)).over(Window.partitionBy("user_id", "trail"))
    j = j.withColumn("step", (size - F.col("rn")).cast("int"))
    return j.select("conversion_seq", "user_id", "conversion_id", "step", "nav_id", "step_seq", "step_time", "conversion_time")


def decay(trail_rows: DataFrame, how: str = "click-order", half_life_days: float = 1.0) -> DataFrame:
    """Add ``weight`` to trail steps by click order, click times or half-life decay."""
    if how == "click-order":
        size = F.count(F.lit(1)).over(Window.partitionBy("conversion_seq"))
        return trail_rows.withColumn("weight", F.lit(1.0) / (size - F.col("step")).cast("double"))
    elapsed_ms = F.floor((F.unix_micros("conversion_time") - F.unix_micros("step_time")) / F.lit(1000))
    if how == "click-times":
        return trail_rows.withColumn("weight", F.when(elapsed_ms == 0, F.lit(1.0)).otherwise(F.lit(1.0) / elapsed_ms.cast("double")))
    if how == "half-life":
        days = (F.unix_micros("conversion_time") - F.unix_micros("step_time")).cast("double") / F.lit(86_400_000_000.0)
        return trail_rows.withColumn("weight", F.pow(F.lit(2.0), -days / F.lit(float(half_life_days))))
    raise ValueError(f"unknown decay {how!r}")


def hints(weighted: DataFrame, routed: DataFrame) -> DataFrame:
    """(conversion_id, nav_id, weight) summed, after model deletes of conversion ids.

    A model delete of conversion id c removes journeys of c closed before it.
    """
    dels = routed.where(F.col("route") == "model_delete").groupBy(F.col("entity_id").alias("conversion_id")).agg(
        F.max("ingest_seq").alias("delete_seq")
    )
    w = weighted.join(dels, "conversion_id", "left")
    w = w.where(F.col("delete_seq").isNull() | (F.col("conversion_seq") > F.col("delete_seq")))
    return w.groupBy("conversion_id", "nav_id").agg(F.sum("weight").alias("weight"))


def answer_hint_queries(hint_table: DataFrame, queries: DataFrame) -> DataFrame:
    """Top ``num`` (null = 1) eligible pages per query by weight summed over conversion ids."""
    per_page = hint_table.groupBy("nav_id").agg(F.sum("weight").alias("score")).where(F.col("score") > 0)
    q = queries.select("query_id", F.coalesce("num", F.lit(1)).alias("num"), F.explode(F.array_distinct("eligible_nav_ids")).alias("nav_id"))
    scored = q.join(per_page, "nav_id")
    w = Window.partitionBy("query_id").orderBy(F.round("score", 9).desc(), F.col("nav_id"))
    ranked = scored.withColumn("position", F.row_number().over(w)).where(F.col("position") <= F.col("num"))
    return ranked.select("query_id", "nav_id", "score", F.col("position").cast("int"))
