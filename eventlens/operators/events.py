"""Validation and routing of the recommender event log.

A log row is valid when event, entity_type, entity_id and event_time are
present, entity_id is not empty and event_time parses. Valid rows are routed by
their exact event name (no trimming, no case folding):

* an alias of an indicator -> ``indicator`` (with the indicator name),
* ``$set`` on an item -> ``item_set`` (invalid when a string property is not a date),
* ``$set`` on a user -> ``error`` (not supported),
* ``$delete`` on a user or an item -> ``user_delete`` / ``item_delete``, else ``error``,
* anything else -> ``ignored``.

The arrival position ``ingest_seq`` decides every "later wins" question; event
times are only used for windows and ordering of histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.json import has_bad_date_string, json_object, property_map
from eventlens.functions.time import parse_event_time
from eventlens.settings import Indicators

ROUTES = ("indicator", "item_set", "user_delete", "item_delete", "error", "ignored", "invalid")


def base_valid(df: DataFrame, time_col: str = "event_time") -> Column:
    """Required fields present, entity id not empty, event time accepted."""
    return (
        F.col("event").isNotNull()
        & F.col("entity_type").isNotNull()
        & F.col("entity_id").isNotNull()
        & (F.col("entity_id") != "")
        & parse_event_time(time_col).isNotNull()
    )


def with_event_time(df: DataFrame, text_col: str = "event_time", out: str = "event_time_utc") -> DataFrame:
    return df.withColumn(out, parse_event_time(text_col))


def route_recommender(log: DataFrame, indicators: Indicators) -> DataFrame:
    """Add ``route``, ``indicator`` and ``event_time_utc`` to every log row."""
    ev, et = F.col("event"), F.col("entity_type")
    props = property_map("properties")
    bad_item_props = F.col("properties").isNotNull() & (
        ~json_object("properties") | F.coalesce(has_bad_date_string(props), F.lit(False))
    )
    mapped = indicators.indicator_of(ev)
    route = (
        F.when(~F.coalesce(base_valid(log), F.lit(False)), F.lit("invalid"))
        .when(mapped.isNotNull(), F.lit("indicator"))
        .when((ev == "$set") & (et == "item"), F.when(bad_item_props, F.lit("invalid")).otherwise(F.lit("item_set")))
        .when(ev == "$set", F.lit("error"))
        .when((ev == "$delete") & (et == "user"), F.lit("user_delete"))
        .when((ev == "$delete") & (et == "item"), F.lit("item_delete"))
        .when(ev == "$delete", F.lit("error"))
        .otherwise(F.lit("ignored"))
    )
    return (
        log.withColumn("route", route)
        .withColumn("indicator", F.when(F.col("route") == "indicator", mapped))
        .withColumn("event_time_utc", parse_event_time("event_time"))
    )


def quarantined(routed: DataFrame) -> DataFrame:
    """Rows of a routed log that can't be stored, with an error class and a message."""
    invalid = F.col("route") == "invalid"
    kind = F.when(invalid, "ParseError").when(F.col("event") == "$set", "NotImplemented").otherwise("WrongParams")
    message = F.when(invalid, F.lit("a required field is missing or can't be read")).otherwise(
        F.concat(F.col("event"), F.lit(" isn't supported for "), F.col("entity_type"))
    )
    return routed.where(F.col("route").isin("invalid", "error")).withColumns({"error_class": kind, "message": message})


def reject_recommender(log: DataFrame) -> DataFrame:
    """Rejected rows with an error class: ParseError, NotImplemented or WrongParams.

    ParseError covers missing required fields, an empty entity id, an event time
    that does not parse, and properties that are not a JSON object or hold a
    string that is not a date. ``$set`` on a user is NotImplemented; ``$delete``
    of anything but a user or an item is WrongParams. ParseError wins.
    """
    ev, et = F.col("event"), F.col("entity_type")
    props = property_map("properties")
    bad_props = F.col("properties").isNotNull() & (
        ~json_object("properties") | F.coalesce(has_bad_date_string(props), F.lit(False))
    )
    missing = (
        F.col("event").isNull() | F.col("entity_type").isNull() | F.col("entity_id").isNull() | F.col("event_time").isNull()
    )
    parse_error = missing | (F.col("entity_id") == "") | parse_event_time("event_time").isNull() | bad_props
    error = (
        F.when(parse_error, F.lit("ParseError"))
        .when((ev == "$set") & (et == "user"), F.lit("NotImplemented"))
        .when((ev == "$delete") & ~et.isin("user", "item"), F.lit("WrongParams"))
    )
    message = (
        F.when(missing, F.lit("a required field is missing"))
        .when(F.col("entity_id") == "", F.lit("entityId is empty"))
        .when(parse_event_time("event_time").isNull(), F.concat(F.lit("eventTime does not parse: "), F.col("event_time")))
        .when(bad_props, F.lit("properties is not an object or holds a string that is not a date"))
        .when((ev == "$set") & (et == "user"), F.lit("$set on a user is not supported"))
        .otherwise(F.concat(F.lit("$delete is not supported for entityType "), et))
    )
    return (
        log.withColumn("error", error)
        .where(F.col("error").isNotNull())
        .select("ingest_seq", "error", message.alias("message"))
    )


def map_aliases(log: DataFrame, indicators: Indicators) -> DataFrame:
    """Rows whose event name is an alias of an indicator, with that indicator."""
    return (
        log.withColumn("indicator", indicators.indicator_of(F.col("event")))
        .where(F.col("indicator").isNotNull())
        .select("ingest_seq", "event", "indicator")
    )


def latest_deletes(routed: DataFrame, route: str, key: str = "entity_id") -> DataFrame:
    """Greatest ingest_seq of a delete per entity id (one row per deleted entity)."""
    return routed.where(F.col("route") == route).groupBy(F.col(key).alias("deleted_id")).agg(
        F.max("ingest_seq").alias("delete_seq")
    )


def indicator_events(routed: DataFrame, apply_deletes: bool = True) -> DataFrame:
    """Stored indicator events: (ingest_seq, user_id, indicator, target_id, event_time).

    With ``apply_deletes`` an event is removed when its user has a ``$delete``
    with a greater ingest_seq.
    """
    events = routed.where(F.col("route") == "indicator").select(
        "ingest_seq",
        F.col("entity_id").alias("user_id"),
        "indicator",
        F.col("target_entity_id").alias("target_id"),
        F.col("event_time_utc").alias("event_time"),
    )
    if not apply_deletes:
        return events
    return apply_user_deletes(events, latest_deletes(routed, "user_delete"))


def apply_user_deletes(events: DataFrame, deletes: DataFrame, seq_col: str = "ingest_seq") -> DataFrame:
    """Drop events of a user that arrived before that user's latest delete."""
    joined = events.join(deletes, events["user_id"] == deletes["deleted_id"], "left")
    keep = F.col("delete_seq").isNull() | (F.col(seq_col) > F.col("delete_seq"))
    return joined.where(keep).drop("deleted_id", "delete_seq")


def daily_route_counts(routed: DataFrame) -> DataFrame:
    """Rows per UTC arrival day and route; indicator routes are split by indicator.

    ``late`` counts rows whose event time is more than one day before arrival.
    """
    from eventlens.functions.time import utc_day

    label = F.when(F.col("route") == "indicator", F.col("indicator")).otherwise(F.col("route"))
    late = F.col("event_time_utc") < (F.col("creation_time") - F.expr("INTERVAL 1 DAY"))
    return routed.groupBy(utc_day("creation_time").alias("day"), label.alias("route")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late"),
    )
