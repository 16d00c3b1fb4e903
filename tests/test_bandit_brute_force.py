"""Bandit folds against a direct replay of the page-variant log in arrival order."""

import json
import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from eventlens.plans import bandit

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
COMPACT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}$")


def _time(text):
    if text is None or not (ISO.match(text) or COMPACT.match(text)):
        return None
    t = re.sub(r"(\.\d{6})\d+", r"\1", text).replace("Z", "+00:00")
    try:
        return datetime.fromisoformat(t)
    except ValueError:
        return None


def _props(text):
    try:
        v = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _replay(folder):
    rows = pq.read_table(f"{folder}/bandit_events.parquet").to_pylist()
    rows.sort(key=lambda r: (_time(r["creation_time"]), r["event_id"]))
    groups, profiles, tags, routes = {}, {}, defaultdict(list), []
    for r in rows:
        valid = r["event"] is not None and r["entity_type"] is not None and r["entity_id"] is not None and _time(r["event_time"]) is not None
        ev, et, eid, p = r["event"], r["entity_type"], r["entity_id"], _props(r["properties"]) or {}
        if not valid:
            routes.append("invalid")
        elif et == "user" and ev in ("$set", "$unset", "$delete"):
            routes.append({"$set": "user_set", "$unset": "user_unset", "$delete": "user_delete"}[ev])
            if ev == "$set":
                prof = profiles.setdefault(eid, {})
                for k, v in p.items():
                    prof[k] = [str(x) if not isinstance(x, str) else x for x in v] if isinstance(v, list) else ([] if v is None else [v if isinstance(v, str) else json.dumps(v)])
            elif ev == "$unset":
                for k in p:
                    profiles.get(eid, {}).pop(k, None)
            else:
                profiles.pop(eid, None)
                tags.pop(eid, None)
        elif et in ("group", "testGroup") and ev in ("$set", "$delete", "$unset"):
            routes.append({"$set": "group_set", "$delete": "group_delete", "$unset": "error"}[ev])
            if ev == "$set":
                groups[eid] = True
            elif ev == "$delete":
                groups.pop(eid, None)
        elif ev.startswith("$"):
            routes.append("error")
        else:
            g = p.get("testGroupId")
            ok = isinstance(g, str) and g in groups
            routes.append("usage" if ok else "out_of_sequence")
            if ok and p.get("converted") is True:
                tags[eid] = (tags[eid] + list(p.get("contextualTags") or []))[-100:]
    profiles = {(u, k): v for u, prof in profiles.items() for k, v in prof.items()}
    return profiles, {u: t for u, t in tags.items() if t}, sorted(routes)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_profiles_tags_and_routes(spark, data_root, scale):
    """The larger log also repeats lines that have several tags."""
    folder = str(data_root / scale)
    profiles, tags, routes = _replay(folder)
    got_prof = {(r.user_id, r.key): list(r["values"]) for r in bandit.fold_user_profiles(spark, folder).collect()}
    assert got_prof == profiles
    got_tags = {r.user_id: list(r.tags) for r in bandit.context_tags(spark, folder).collect()}
    assert got_tags == tags
    assert sorted(r.route for r in bandit.route_bandit_events(spark, folder).collect()) == routes
