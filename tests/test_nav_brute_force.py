"""Navigation hints and converted journeys against direct per-event replays of the log."""

import json
import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq

from eventlens.plans import navigation

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
COMPACT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}$")


def _time_ok(text):
    if text is None or not (ISO.match(text) or COMPACT.match(text)):
        return False
    t = re.sub(r"(\.\d{6})\d+", r"\1", text).replace("Z", "+00:00")
    try:
        datetime.fromisoformat(t)
        return True
    except ValueError:
        return False


def _conversion(props):
    try:
        v = json.loads(props) if props is not None else None
    except ValueError:
        return False
    return isinstance(v, dict) and v.get("conversion") is True


def _rows(folder):
    t = pq.read_table(f"{folder}/nav_events.parquet").to_pylist()
    return sorted(t, key=lambda r: r["ingest_seq"])


def _valid(r):
    return r["event"] is not None and r["entity_type"] is not None and r["entity_id"] not in (None, "") and _time_ok(r["event_time"])


def test_hints_match_replay(spark, data_root):
    folder = str(data_root / "sf0.01")
    trail, hints = {}, defaultdict(float)
    contributions = []
    for r in _rows(folder):
        if not _valid(r):
            continue
        if r["event"] == "$delete" and r["entity_type"] == "user":
            trail[r["entity_id"]] = []
        elif r["event"] == "$delete" and r["entity_type"] == "model":
            contributions = [c for c in contributions if c[0] != r["entity_id"]]
        elif r["event"] == "nav-event" and r["target_entity_id"] is not None:
            cur = trail.get(r["entity_id"], [])
            if not _conversion(r["properties"]):
                trail[r["entity_id"]] = (cur + [r["target_entity_id"]])[-50:]
            elif cur:
                contributions += [(r["target_entity_id"], p, 1.0 / (len(cur) - k)) for k, p in enumerate(cur)]
                trail[r["entity_id"]] = []
            else:
                trail[r["entity_id"]] = [r["target_entity_id"]]
    for conv, page, w in contributions:
        hints[(conv, page)] += w
    want = {k: v for k, v in hints.items() if v > 0}
    got = {(r.conversion_id, r.nav_id): r.weight for r in navigation.train_nav_hints(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_converted_journeys_match_replay(spark, data_root):
    folder = str(data_root / "sf0.01")
    names = {"nav-event", "search-terms", "content-pref"}
    waiting, training = defaultdict(list), []
    for r in _rows(folder):
        if not _valid(r):
            continue
        if r["event"] == "$delete" and r["entity_type"] == "user":
            training = [t for t in training if t[1] != r["entity_id"]]
        elif r["event"] == "$delete" and r["entity_type"] == "model":
            training = [t for t in training if t[4] != r["entity_id"]]
        elif r["event"] in names and r["target_entity_id"] is not None:
            if r["event"] == "nav-event" and _conversion(r["properties"]):
                for seq, event, target in waiting.pop(r["entity_id"], []):
                    training.append((seq, r["entity_id"], event, target, r["target_entity_id"]))
            else:
                waiting[r["entity_id"]].append((r["ingest_seq"], r["event"], r["target_entity_id"]))
    got = sorted(tuple(r) for r in navigation.converted_journeys(spark, folder).collect())
    assert got == sorted(training)
