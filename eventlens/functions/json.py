"""JSON property helpers built on Spark's VARIANT type.

Event properties arrive as JSON object text. Their meaning depends on the JSON
shape of each value: strings are dates, arrays are lists of strings, numbers
are doubles, booleans stay booleans; nulls and nested objects are dropped.
Parsing into ``map<string, variant>`` keeps the shape of every value without
any Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import parse_event_time


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(text: Column | str) -> Column:
    """True when the text parses as one JSON object, false otherwise (null text: null)."""
    v = F.try_parse_json(_col(text))
    return F.when(_col(text).isNotNull(), F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))


def property_map(text: Column | str) -> Column:
    """``map<string, variant>`` of a JSON object text; null when the text is not an object."""
    return F.when(json_object(text), F.from_json(_col(text), "map<string,variant>"))


def value_kind(v: Column) -> Column:
    """Shape of a variant value: 'date' (string), 'list', 'number', 'boolean', or null (dropped)."""
    s = F.schema_of_variant(v)
    return (
        F.when(s == "STRING", F.lit("date"))
        .when(s.startswith("ARRAY"), F.lit("list"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.isin("VOID") | s.startswith("OBJECT") | s.isNull(), F.lit(None).cast("string"))
        .otherwise(F.lit("number"))
    )


def value_as_text(v: Column) -> Column:
    """Text of a scalar variant: strings unquoted, other values as compact JSON."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string")).otherwise(F.to_json(v))


def value_as_list(v: Column) -> Column:
    """Elements of a variant array as text (strings unquoted, others as compact JSON)."""
    return F.transform(F.try_variant_get(v, "$", "array<variant>"), value_as_text)


def value_as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def has_bad_date_string(props: Column) -> Column:
    """True when some string value of a property map is not an accepted event time."""
    return F.exists(
        F.map_values(props),
        lambda v: (F.schema_of_variant(v) == "STRING")
        & parse_event_time(F.variant_get(v, "$", "string")).isNull(),
    )


def json_bool_true(text: Column | str, key: str) -> Column:
    """True only when ``text`` is a JSON object whose ``key`` is the JSON boolean true."""
    v = F.try_parse_json(_col(text))
    field = F.try_variant_get(v, f"$.{key}", "variant")
    is_true = (F.schema_of_variant(field) == "BOOLEAN") & F.variant_get(field, "$", "boolean")
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & is_true, F.lit(False))
