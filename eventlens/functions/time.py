"""Event-time parsing.

Senders write event times as ISO-8601 text. Two forms are accepted:
``yyyy-MM-ddTHH:mm:ss`` with an optional fraction of 1 to 9 digits followed by
``Z`` or ``±hh:mm``, and ``yyyy-MM-ddTHH:mm:ss`` followed by a compact
``±hhmm`` offset. Everything else (blanks around the text, epoch numbers,
slashes, impossible dates) is null. The result is the UTC instant with
microsecond precision (further digits are truncated).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted spellings of an event time.
ISO_OFFSET_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
COMPACT_OFFSET_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """UTC timestamp of an event-time text, or null when it is not accepted."""
    t = _col(text)
    shaped = t.rlike(ISO_OFFSET_PATTERN) | t.rlike(COMPACT_OFFSET_PATTERN)
    return F.when(shaped, t.try_cast("timestamp"))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def end_or_now(text: Column | str, now: Column) -> Column:
    """End instant of a ranking window: the parsed text, or ``now`` when missing or unparsable."""
    return F.coalesce(parse_event_time(text), now)
