"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint sums up the hashes of its word shingles; documents
whose fingerprints differ in few bits link. Equal fingerprints are one row from
the start. The search for close ones works on a hierarchy of bit patterns:

* ``max_bits`` + 1 masks split the 64 bits. Two close fingerprints agree
  completely under at least one mask, so rows that share a masked pattern meet
  in one group: the top node of an index.
* Within a group, fingerprints sorted by Gray rank lie near similar ones. Each
  run of neighbours is a node that keeps the bits its members share; whole
  nodes are left out as soon as the shared bits alone differ too much.

Each group returns a tree of links and not every pair, so groups of many near
copies stay small; ``connected_components`` joins the trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from eventlens.llm.components import connected_components
from eventlens.llm.grouping import dealt_groups, whole_groups
from eventlens.llm.tables import stored

SHINGLE_WORDS, MAX_BITS, HASH_SEED = 4, 4, 42
FAN_OUT = 32
GROUP_ROWS = 20_000
_SLICE = 65_536


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is 1 if over half of the shingle hashes have it. A text without words has 0."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(found))
    begins, ends = begins[: len(found) - width + 1], ends[width - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(begins), _SLICE):
        spans = zip(begins[at : at + _SLICE].tolist(), ends[at : at + _SLICE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(begins), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint long) of each whole text; the long holds the 64 bits. doc_id may have any type."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", shingle_words) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, StructType([docs.schema["doc_id"]]).add("fingerprint", LongType()))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray order, in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i < j) of all codes that differ in ``max_bits`` or fewer bits; ``codes`` lie in Gray order."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN_OUT:
        shared, mask = levels[-1]
        heads = np.arange(0, len(shared), FAN_OUT)
        all_ones = np.bitwise_and.reduceat(shared & mask, heads)
        all_zeros = np.bitwise_and.reduceat(~shared & mask, heads)
        levels.append((all_ones, all_ones | all_zeros))

    def children(level: int, node: np.ndarray) -> np.ndarray:
        return node[:, None] * FAN_OUT + np.arange(FAN_OUT)

    def descend(level: int, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shared, mask = levels[level]
        for at in range(0, len(left), 1024):
            a, b = children(level, left[at : at + 1024])[:, :, None], children(level, right[at : at + 1024])[:, None, :]
            a, b = np.broadcast_arrays(a, b)
            keep = (a < len(shared)) & (b < len(shared)) & ((a < b) if level == 0 else (a <= b))
            a, b = a[keep], b[keep]
            differing = np.bitwise_count((shared[a] ^ shared[b]) & mask[a] & mask[b])
            a, b = a[differing <= max_bits], b[differing <= max_bits]
            if len(a) and level:
                yield from descend(level - 1, a, b)
            elif len(a):
                yield a, b

    yield from descend(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the smallest label of their component, in place."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root := labels[labels], labels):
            labels[:] = root


def close_links(codes: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(node, fingerprint) with distinct fingerprints to links (a, b) that connect all close ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            group, node, code = (rows.column(c).to_numpy() for c in ("group", "node", "fingerprint"))
            heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, j in zip(heads.tolist(), [*heads[1:].tolist(), len(group)]):
                if j - i < 2:
                    continue
                codes = code[i:j].view(np.uint64)
                order = np.argsort(gray_rank(codes))
                labels = np.arange(j - i)
                for a, b in close_pairs(codes[order], max_bits):
                    merge_labels(labels, a, b)
                linked = np.flatnonzero(labels != np.arange(j - i))
                found_a.append(node[i:j][order][linked])
                found_b.append(node[i:j][order][labels[linked]])
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in (found_a, found_b)], ["a", "b"])

    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    patterns = F.array(*(F.struct(F.lit(i).alias("mask"), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low).alias("pattern")) for i, (low, high) in enumerate(zip(cuts, cuts[1:]))))
    rows = codes.select("node", "fingerprint", F.inline(patterns))
    return dealt_groups(rows, ["mask", "pattern"], "node", group_rows).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint long, component_id) of each document.

    Documents link if their fingerprints differ in ``max_bits`` or fewer bits;
    component_id is the smallest doc_id reachable by links, or null if no
    document there has one; doc_id may have any type that sorts. Texts that are
    null, empty or blank have fingerprint 0 and link like any other. Repeated
    rows stay repeated; no rows give no rows. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    codes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).withColumn("node", F.col("fingerprint"))
    components = connected_components(close_links(codes, max_bits))
    codes = codes.join(components, "node", "left").select("fingerprint", "first", F.coalesce("component", "node").alias("component"))
    of_code = codes.join(codes.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("fingerprint", "component_id")
    return marked.join(of_code, "fingerprint").select("doc_id", "fingerprint", "component_id")
