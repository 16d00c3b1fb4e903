import re

import numpy as np
import xxhash

from eventlens.llm import simhash_dedup as s


def plain_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vocabulary = [f"w{i}" for i in range(500)] + ["É", " x", "ABC"]
    texts = [None, "", " \n", "One", "one", "a b c"]
    for _ in range(60):
        base = rng.choice(vocabulary, 200).tolist()
        texts += [" ".join(base), "  ".join(base).upper()] + [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in rng.integers(0, 200, 3)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in s.near_duplicates(docs).collect()}
    codes = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    assert [got[i].fingerprint for i in range(len(texts))] == codes.view(np.int64).tolist()
    labels = np.arange(len(texts))
    s.merge_labels(labels, *np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 4))
    assert [got[i].component_id for i in range(len(texts))] == labels.tolist()
    assert len(set(labels)) < len(texts) - 60


def test_hierarchy_finds_every_close_pair():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(60)]))
    codes = codes[np.argsort(s.gray_rank(codes))]
    found = {(i, j) for a, b in s.close_pairs(codes, 3) for i, j in zip(a.tolist(), b.tolist())}
    a, b = np.nonzero(np.triu(np.bitwise_count(codes[:, None] ^ codes) <= 3, 1))
    assert found == set(zip(a.tolist(), b.tolist())) and len(found) > 100


def test_hot_groups_dealt_into_strata_lose_no_link(spark):
    codes = spark.createDataFrame([(i, i) for i in range(256)], "node long, fingerprint long")
    links = s.connected_components(s.close_links(codes, 1, group_rows=20)).collect()
    assert {(r.node, r.component) for r in links} == {(i, 0) for i in range(256)}


def test_no_rows(spark):
    assert s.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
