"""Window-function trails against a direct state machine, on small made-up streams."""

import random

from eventlens.operators.nav import trails


def _machine(events, n):
    """Reference: walk each user's events in order with an explicit open trail."""
    out = []
    open_trail = {}
    for user, seq, kind, page in sorted(events, key=lambda e: (e[0], e[1])):
        trail = open_trail.get(user, [])
        if kind == "D":
            trail = []
        elif kind == "N":
            trail = (trail + [(seq, page)])[-n:]
        elif trail:
            for step, (s, p) in enumerate(trail):
                out.append((seq, user, page, step, p, s))
            trail = []
        else:
            trail = [(seq, page)]
        open_trail[user] = trail
    return out


def _run(spark, events, n, chunk_seq=1_000_000):
    df = spark.createDataFrame(
        [(u, s, k, p, None) for u, s, k, p in events], "user_id string, ingest_seq long, kind string, nav_id string, event_time timestamp"
    )
    got = trails(df, n, chunk_seq).select("conversion_seq", "user_id", "conversion_id", "step", "nav_id", "step_seq").collect()
    return sorted(tuple(r) for r in got)


def test_runs_of_conversions_and_deletes(spark):
    # Made-up streams covering conversion runs at the start, after pages and after deletes.
    events = [
        ("a", 1, "C", "c1"), ("a", 2, "C", "c2"), ("a", 3, "N", "p1"), ("a", 4, "C", "c3"), ("a", 5, "C", "c4"),
        ("a", 6, "C", "c5"), ("a", 7, "D", None), ("a", 8, "C", "c6"), ("a", 9, "N", "p2"), ("a", 10, "C", "c7"),
        ("b", 1, "N", "p1"), ("b", 2, "N", "p1"), ("b", 3, "D", None), ("b", 4, "N", "p3"), ("b", 5, "C", "c1"),
    ]
    assert _run(spark, events, 50) == sorted(_machine(events, 50))


def test_random_streams_with_short_trails(spark):
    # Made-up random streams.
    rng = random.Random(7)
    events = []
    for u in range(30):
        for s in range(rng.randint(1, 40)):
            kind = rng.choices(["N", "C", "D"], [0.6, 0.3, 0.1])[0]
            events.append((f"u{u}", s, kind, None if kind == "D" else f"p{rng.randint(0, 5)}"))
    assert _run(spark, events, 3) == sorted(_machine(events, 3))


def test_chunked_scan_equals_state_machine(spark):
    # Made-up random streams, long enough to span many chunks.
    rng = random.Random(11)
    events = []
    for u in range(12):
        for s in range(rng.randint(1, 120)):
            kind = rng.choices(["N", "C", "D"], [0.55, 0.35, 0.1])[0]
            events.append((f"u{u}", s, kind, None if kind == "D" else f"p{rng.randint(0, 4)}"))
    want = sorted(_machine(events, 4))
    for chunk in (1, 2, 3, 7, 50):
        assert _run(spark, events, 4, chunk) == want
