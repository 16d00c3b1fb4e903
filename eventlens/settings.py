"""Engine settings: indicators with their aliases and limits, and job defaults.

Indicator settings are configuration (a handful of rows), so they are read to
the Spark driver once and turned into literal expressions; no join with the
event log is needed to map event names.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECOMMENDER = "recommender"
JOURNEYS = "journeys"

# Defaults of the recommender engine.
DEFAULT_MAX_CORRELATORS = 50
DEFAULT_MAX_EVENTS_PER_USER = 500
DEFAULT_NUM_RESULTS = 20
DEFAULT_HISTORY_PER_INDICATOR = 100
DEFAULT_POPULARITY_WINDOW = timedelta(days=3650)
DEFAULT_RETENTION = timedelta(days=365)
DEFAULT_TRAIL_LENGTH = 50
DEFAULT_TAG_HISTORY = 100


@dataclass(frozen=True)
class Indicator:
    name: str
    position: int
    aliases: tuple[str, ...]
    max_correlators: int = DEFAULT_MAX_CORRELATORS
    min_llr: float | None = None
    max_events_per_user: int = DEFAULT_MAX_EVENTS_PER_USER


@dataclass(frozen=True)
class Indicators:
    """Indicators of one engine in configured order; position 0 is the primary one."""

    items: tuple[Indicator, ...] = field(default_factory=tuple)

    @property
    def primary(self) -> str:
        return self.items[0].name

    @property
    def names(self) -> list[str]:
        return [i.name for i in self.items]

    def by_name(self, name: str) -> Indicator:
        for i in self.items:
            if i.name == name:
                return i
        raise KeyError(name)

    @property
    def all_aliases(self) -> list[str]:
        """Every event name that maps to some indicator (names included)."""
        out: list[str] = []
        for ind in self.items:
            out += [a for a in (ind.name,) + ind.aliases if a not in out]
        return out

    def alias_map(self) -> Column:
        """Literal map event name -> indicator name."""
        pairs: list[Column] = []
        for ind in self.items:
            for a in dict.fromkeys((ind.name,) + ind.aliases):
                pairs += [F.lit(a), F.lit(ind.name)]
        return F.create_map(*pairs)

    def indicator_of(self, event: Column) -> Column:
        """Indicator an event name maps to exactly, or null."""
        return F.element_at(self.alias_map(), event) if self.items else F.lit(None).cast("string")

    def column_map(self, attr: str) -> Column:
        pairs: list[Column] = []
        for ind in self.items:
            value = getattr(ind, attr)
            pairs += [F.lit(ind.name), F.lit(value)]
        return F.create_map(*pairs)


@dataclass(frozen=True)
class AnswerSettings:
    """What holds for every recommendation query that doesn't say otherwise.

    ``rules`` are {"name", "values", "bias"} entries, each replaced by a query's
    rules of that name. ``ranking`` orders items of equal score: "popular",
    "trending", "hot", "random", or the name of a numeric item property.
    A user's history on the ``blacklist_indicators`` is not recommended (None:
    the primary indicator). Without ``backfill`` only matching items are returned.
    """

    rules: tuple[dict, ...] = ()
    user_bias: float | None = None
    item_bias: float | None = None
    item_set_bias: float | None = None
    ranking: str = "popular"
    blacklist_indicators: tuple[str, ...] | None = None
    backfill: bool = True


def load_indicators(settings: DataFrame, engine: str) -> Indicators:
    """Read the indicators of one engine from an indicator settings table.

    Rows repeated for the same (engine, indicator) are copies and count once.
    """
    rows = (
        settings.where(F.col("engine") == engine)
        .select("position", "indicator", "aliases", "max_correlators", "min_llr", "max_events_per_user")
        .dropDuplicates(["indicator"])
        .collect()
    )
    items = []
    for r in sorted(rows, key=lambda r: (r["position"], r["indicator"])):
        items.append(
            Indicator(
                name=r["indicator"],
                position=int(r["position"]),
                aliases=tuple(r["aliases"] or ()),
                max_correlators=int(r["max_correlators"] or DEFAULT_MAX_CORRELATORS),
                min_llr=None if r["min_llr"] is None else float(r["min_llr"]),
                max_events_per_user=int(r["max_events_per_user"] or DEFAULT_MAX_EVENTS_PER_USER),
            )
        )
    return Indicators(tuple(items))


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def ts_lit(value: datetime) -> Column:
    """Timestamp literal of an aware datetime, independent of the session time zone."""
    return F.timestamp_micros(F.lit(micros_of(value)))


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def micros_of(value: datetime) -> int:
    """Exact microseconds since the epoch of an aware datetime."""
    return (value - EPOCH) // timedelta(microseconds=1)
