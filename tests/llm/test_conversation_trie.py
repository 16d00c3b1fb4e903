import hashlib
import random
from collections import defaultdict

import pytest

from eventlens.llm import conversation_trie as t

SCHEMA = "conv_id long, turn long, role string, text string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows, conversations=()):
    talks = {c: [] for c in conversations}
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(c, []).append((role or "", text or ""))
    members = defaultdict(set)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in below if not any(len(x) == len(m) + 1 and x[: len(m)] == m for x in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(m) == len(node) + 1 for m in below)
        out.add((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed, n=70):
    """Made-up turns of few kinds, so that many conversations begin alike."""
    rng = random.Random(seed)
    rows = [(c, k, rng.choice(["user", "user", None, ""]), rng.choice(["a", "a", "a", "bb", "é漢😀", None]), 7) for c in range(n) for k in range(rng.choice([1, 2, 3, 9]))]
    rows += [(c, k, "user", "same", 7) for c in range(100, 140) for k in range(3)]
    rows += [(200, None, "user", "later", 7), (200, None, "user", "earlier", 7), (200, 1, "x", "y", 7), (200, 1, "x", "y", 7), (-3, 0, "user", "same", 7)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_turns,chunk_turns", [(1024, 1 << 19), (1024, 20), (4, 1)])
def test_equals_brute_force(spark, monkeypatch, block_turns, chunk_turns):
    monkeypatch.setattr(t, "CHUNK_TURNS", chunk_turns)
    rows = made_up(block_turns)
    silent = [5, 300, 301]
    got = t.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in silent], "conv_id long"), block_turns)
    assert got.columns == COLUMNS
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, silent)


def test_no_rows(spark):
    assert t.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
