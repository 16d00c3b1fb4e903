"""Column-level helpers: pure expressions that stay inside whole-stage codegen."""

from eventlens.functions.time import parse_event_time, utc_day
from eventlens.functions.json import (
    json_object,
    property_map,
    value_kind,
    value_as_text,
    value_as_list,
    value_as_double,
    has_bad_date_string,
    json_bool_true,
)
from eventlens.functions.stats import llr, uniform_hash

__all__ = [
    "utc_day",
    "json_object",
    "property_map",
    "value_kind",
    "value_as_text",
    "value_as_list",
    "value_as_double",
    "has_bad_date_string",
    "json_bool_true",
    "llr",
    "uniform_hash",
]
