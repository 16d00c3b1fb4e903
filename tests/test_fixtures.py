"""Fixture readers turn made-up delimited files into log rows the jobs accept."""

import os
import tempfile
from datetime import datetime, timezone


from eventlens.functions.time import end_or_now, parse_event_time
from eventlens.operators.events import route_recommender
from eventlens.operators.nav import route_nav
from eventlens.settings import Indicator, Indicators, ts_lit
from eventlens.sources.fixtures import load_csv_events, load_nav_csv, read_event_lines
from eventlens.sources.files import import_events

NOW = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _write(text, name="f.csv", folder=None):
    d = folder or tempfile.mkdtemp(prefix="fixture-")
    with open(os.path.join(d, name), "w") as fh:
        fh.write(text)
    return os.path.join(d, name)


def test_recommender_fixture(spark):
    # Made-up fixture lines.
    path = _write("u1,purchase,Phone A\nu1,view,Case\nPhone A,$set,categories:Phones:Electronics\nu2,purchase,Phone B\n")
    df = load_csv_events(spark, path, NOW).orderBy("ingest_seq").collect()
    assert [r.ingest_seq for r in df] == [0, 1, 2, 3]
    assert df[2].entity_type == "item" and df[2].properties == '{"categories":["Phones","Electronics"]}'
    ind = Indicators((Indicator("purchase", 0, ("purchase",)), Indicator("view", 1, ("view",))))
    routes = [r.route for r in route_recommender(load_csv_events(spark, path, NOW), ind).orderBy("ingest_seq").collect()]
    assert routes == ["indicator", "indicator", "item_set", "indicator"]
    times = [r.t for r in load_csv_events(spark, path, NOW).select(parse_event_time("event_time").alias("t")).orderBy("ingest_seq").collect()]
    assert times == sorted(times, reverse=True)


def test_nav_fixture(spark):
    # Made-up navigation lines.
    path = _write("nav-event,joe,/a,false\nnav-event,joe,/b,true\nsearch-terms,joe,shoes,false\n")
    rows = route_nav(load_nav_csv(spark, path, NOW)).orderBy("ingest_seq").collect()
    assert [r.route for r in rows] == ["nav", "nav", "nav"]
    assert rows[1].properties == '{"conversion":true}'


def test_event_files_and_end_fallback(spark):
    # Made-up event file with one bad line, and a hidden checksum file that must be skipped.
    path = _write('{"event":"view","entityType":"user","entityId":"u","eventTime":"2026-01-01T00:00:00Z"}\nnot json\n', "day1")
    _write('{"event":"view","entityType":"user","entityId":"x","eventTime":"2026-01-01T00:00:00Z"}\n', ".day1.crc", os.path.dirname(path))
    events = import_events(read_event_lines(spark, os.path.dirname(path)))
    assert events.count() == 1
    df = spark.createDataFrame([("2026-02-01T00:00:00Z",), ("bad",), (None,)], "e string")
    got = [r[0] for r in df.select(end_or_now("e", ts_lit(NOW))).collect()]
    assert got[0] == datetime(2026, 2, 1) and got[1] == got[2] == datetime(2026, 4, 1)
