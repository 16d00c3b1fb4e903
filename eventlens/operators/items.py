"""Item properties: typing by JSON shape, folding by arrival, deletes and patches.

Item ``$set`` events carry open JSON objects. Each value is typed by its JSON
shape (string -> date, array -> list, number, boolean; null and objects are
dropped). The current properties of an item are a fold over arrival order:
per item and key the latest non-null value wins, lists are replaced whole, and
an item ``$delete`` discards every set that arrived before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.json import (
    has_bad_date_string,
    property_map,
    value_as_double,
    value_as_list,
    value_as_text,
    value_kind,
)
from eventlens.functions.time import parse_event_time
from eventlens.operators.events import latest_deletes

DATE_FIELDS = ("availableDate", "expireDate", "date")
RANK_FIELDS = ("popRank",)


def split_properties(log: DataFrame) -> DataFrame:
    """One row per (ingest_seq, key) of rows whose properties is a JSON object.

    A string value must be an event time; when any string fails the whole row is
    reported once as kind 'invalid' with a null key.
    """
    rows = log.select("ingest_seq", property_map("properties").alias("props")).where(F.col("props").isNotNull())
    rows = rows.withColumn("bad", F.coalesce(has_bad_date_string(F.col("props")), F.lit(False)))
    invalid = rows.where("bad").select(
        "ingest_seq",
        F.lit(None).cast("string").alias("key"),
        F.lit("invalid").alias("kind"),
        F.lit(None).cast("timestamp").alias("date_value"),
        F.lit(None).cast("array<string>").alias("list_value"),
        F.lit(None).cast("double").alias("number_value"),
        F.lit(None).cast("boolean").alias("boolean_value"),
    )
    entries = rows.where(~F.col("bad")).select("ingest_seq", F.explode("props").alias("key", "value"))
    entries = entries.withColumn("kind", value_kind(F.col("value"))).where(F.col("kind").isNotNull())
    v, k = F.col("value"), F.col("kind")
    valid = entries.select(
        "ingest_seq",
        "key",
        "kind",
        F.when(k == "date", parse_event_time(F.variant_get(v, "$", "string"))).alias("date_value"),
        F.when(k == "list", value_as_list(v)).alias("list_value"),
        F.when(k == "number", value_as_double(v)).alias("number_value"),
        F.when(k == "boolean", F.variant_get(v, "$", "boolean")).alias("boolean_value"),
    )
    return valid.unionByName(invalid)


def surviving_item_sets(routed: DataFrame) -> DataFrame:
    """Item ``$set`` rows not discarded by a later ``$delete`` of the same item."""
    sets = routed.where(F.col("route") == "item_set")
    deletes = latest_deletes(routed, "item_delete")
    joined = sets.join(deletes, sets["entity_id"] == deletes["deleted_id"], "left")
    return joined.where(F.col("delete_seq").isNull() | (F.col("ingest_seq") > F.col("delete_seq"))).drop(
        "deleted_id", "delete_seq"
    )


def property_entries(sets: DataFrame) -> DataFrame:
    """(item_id, key, kind, value variant, ingest_seq) of every typed value of the sets."""
    exploded = sets.select(
        F.col("entity_id").alias("item_id"),
        "ingest_seq",
        F.explode(property_map("properties")).alias("key", "value"),
    )
    return exploded.withColumn("kind", value_kind(F.col("value"))).where(F.col("kind").isNotNull())


def fold_properties(sets: DataFrame) -> DataFrame:
    """Current properties: per (item_id, key) the value of the latest arriving set.

    Returns (item_id, key, kind, value variant, ingest_seq of the winning set).
    The aggregation is partial (map-side) so a hot item does not overload one task.
    """
    entries = property_entries(sets)
    latest = entries.groupBy("item_id", "key").agg(
        F.max_by(F.struct("kind", "value"), F.col("ingest_seq")).alias("w"), F.max("ingest_seq").alias("ingest_seq")
    )
    return latest.select("item_id", "key", "w.kind", "w.value", "ingest_seq")


def folded_item_properties(routed: DataFrame) -> DataFrame:
    """Folded properties after item deletes: (item_id, key, kind, value, ingest_seq)."""
    return fold_properties(surviving_item_sets(routed))


def property_terms(folded: DataFrame) -> DataFrame:
    """(item_id, name, term) text terms of folded properties: list elements or the scalar text."""
    terms = F.when(F.col("kind") == "list", value_as_list(F.col("value"))).otherwise(
        F.array(value_as_text(F.col("value")))
    )
    return (
        folded.select("item_id", F.col("key").alias("name"), F.explode(terms).alias("term"))
        .where(F.col("term").isNotNull())
        .distinct()
    )


def model_property_fields(folded: DataFrame) -> DataFrame:
    """Distinct (field, kind) over all items' current properties."""
    return folded.select(F.col("key").alias("field"), "kind").distinct()


def coerce_values(folded: DataFrame) -> DataFrame:
    """Read back text values as typed ones: date-named -> timestamp, rank-named -> double."""
    text = F.when(F.col("kind") == "list", F.to_json(F.col("value"))).otherwise(value_as_text(F.col("value")))
    base = folded.select("item_id", F.col("key").alias("field"), text.alias("text"))
    is_date, is_rank = F.col("field").isin(*DATE_FIELDS), F.col("field").isin(*RANK_FIELDS)
    return base.select(
        "item_id",
        "field",
        F.when(is_date, parse_event_time(F.col("text"))).alias("date_value"),
        F.when(is_rank, F.col("text").try_cast("double")).alias("number_value"),
        F.when(~is_date & ~is_rank, F.col("text")).alias("text_value"),
    )


def _condition(field: str, op: str, value) -> Column:
    v, kind = F.col("value"), F.col("kind")
    on_field = F.col("key") == F.lit(field)
    if op == "term":
        text = F.lit(str(value)) if not isinstance(value, bool) else F.lit("true" if value else "false")
        scalar = (kind != "list") & (value_as_text(v) == text)
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            scalar = scalar | ((kind == "number") & (value_as_double(v) == F.lit(float(value))))
        listed = (kind == "list") & F.array_contains(value_as_list(v), text)
        return on_field & (scalar | listed)
    cmp = {"gt": "__gt__", "gte": "__ge__", "lt": "__lt__", "lte": "__le__"}[op]
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        test = (kind == "number") & getattr(value_as_double(v), cmp)(F.lit(float(value)))
    else:
        bound = parse_event_time(F.lit(str(value)))
        test = (kind == "date") & getattr(parse_event_time(F.variant_get(v, "$", "string")), cmp)(bound)
    return on_field & F.coalesce(test, F.lit(False))


def range_filter_items(folded: DataFrame, conditions: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Item ids whose properties satisfy every (field, op, value) condition.

    ``op`` is 'term' (equality, or membership for lists) or gt/gte/lt/lte
    (numbers numerically, dates as instants). Items lacking a field fail its
    conditions. One aggregation over the folded properties, no join.
    """
    if not conditions:
        return folded.select("item_id").distinct()
    flags = [F.max(_condition(f, op, val).cast("int")).alias(f"c{i}") for i, (f, op, val) in enumerate(conditions)]
    per_item = folded.groupBy("item_id").agg(*flags)
    passes = F.lit(True)
    for i in range(len(conditions)):
        passes = passes & (F.col(f"c{i}") == 1)
    return per_item.where(passes).select("item_id")


def values_as_strings(kind: Column, value: Column) -> Column:
    """Stored form of a property in a model: list elements as text, a scalar as a one-element list."""
    return F.when(kind == "list", value_as_list(value)).otherwise(F.array(value_as_text(value)))


def patch_model(base: DataFrame, patches: DataFrame, reserved: Sequence[str]) -> DataFrame:
    """Apply later item ``$set`` patches to model properties.

    ``base``: (item_id, field, values array<string>); ``patches``: item set rows.
    The latest patch of each (item, field) replaces that field; missing items are
    created; fields named like an indicator in ``reserved`` are ignored.
    """
    latest = fold_properties(patches).where(~F.col("key").isin(*reserved) if reserved else F.lit(True))
    patched = latest.select("item_id", F.col("key").alias("field"), values_as_strings(F.col("kind"), F.col("value")).alias("values"))
    kept = base.join(patched.select("item_id", "field"), ["item_id", "field"], "left_anti")
    return kept.unionByName(patched)
