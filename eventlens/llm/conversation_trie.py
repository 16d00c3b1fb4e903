"""Prefix trie of conversations: which ones begin alike, and what sharing their beginnings saves.

Conversations are sorted by their turns, so that all that begin with the same
turns lie side by side. The length of the prefix that each shares with the one
before it (LCP) is kept in a sparse table of range minima. Every candidate
prefix finds how far it reaches to the left and to the right by a binary search
of its own in that table; the interval holds its members. Counts over a node's
subtree are sums over its interval.

Each task works on a stretch of the sorted order. A prefix that reaches over
several stretches has a row from each; what the stretches counted twice is
taken off by rows of their borders, and the rows of a prefix are summed.
Equal conversations are one row. Long ones are cut into blocks of turns: the
last blocks are worked out first, and hand their sums to the block before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import stored

BLOCK_TURNS = 1024
CHUNK_TURNS = 1 << 19
NO_ID = np.iinfo(np.int64).max
_NODE = "key_a long, key_b long, parent_a long, parent_b long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_EDGE = "task long, at_end boolean, path array<long>, lengths array<long>"
_NAMES = [c.split()[0] for c in _NODE.split(", ")]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the turns of each conversation, numbered from 1 by ``turn``.

    A null ``turn`` comes first; equal ones go by role, then text. A null role
    or text becomes empty. The table is sorted as a whole, in ranges, so a
    conversation of any length is dealt over several tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = filled.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    rows = stored(rows, "sorted_turns").withColumn("range", F.shiftright("at", 33))
    runs = rows.groupBy("conv_id", "range").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("conv_id", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start") + 1).alias("shift"))
    return rows.join(runs, ["conv_id", "range"]).select("conv_id", (F.col("at") + F.col("shift")).alias("position"), "role", "text")


class RangeMinimum:
    """Sparse table: the minimum of any range of an array from two overlapping ranges of a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            half = 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        out = np.empty(len(first), np.int64)
        level = np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def extent(self, at: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many entries from ``at`` on, to the right (step 1) or the left (-1), are all ``least`` or more."""
        size = np.zeros(len(at), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            begin = at + size if step > 0 else at - size - (1 << k) + 1
            inside = (begin >= 0) & (begin < len(self.levels[k]))
            size += (inside & (self.levels[k][np.where(inside, begin, 0)] >= least)).astype(np.int64) << k
        return size


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _nodes(columns: list[np.ndarray]) -> pa.RecordBatch:
    edge = [pa.nulls(len(columns[0]), t) for t in (pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()))]
    return pa.record_batch([*(pa.array(np.asarray(c, np.int64)) for c in columns), *edge], [*_NAMES, "task", "at_end", "path", "lengths"])


def _shared(before: tuple[np.ndarray, np.ndarray], after: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """What two neighbours in the sorted order, from different stretches, counted twice: a row for each prefix that both have."""
    (x, lengths), (y, _) = before, after
    width = min(len(x), len(y)) // 2
    same = (x[: 2 * width].reshape(-1, 2) == y[: 2 * width].reshape(-1, 2)).all(1)
    n = width if same.all() else int(np.argmin(same))
    keys = np.bitwise_xor.accumulate(x[: 2 * n].reshape(-1, 2), axis=0)
    parents = np.concatenate([np.zeros((min(n, 1), 2), np.int64), keys[:-1]])
    depth, sums = np.arange(n), _sums(lengths[:n])
    ended = np.full(n, -int(n == len(lengths)))
    return _nodes([*keys.T, *parents.T, depth, np.full(n, NO_ID), np.zeros(n), -(depth < n - 1).astype(np.int64), ended, sums[n] - sums[:-1]])


def _prefixes(path: np.ndarray, lengths: np.ndarray, first: np.ndarray, convs: np.ndarray, conv_id: np.ndarray, children: np.ndarray, leaves: np.ndarray, saved: np.ndarray) -> pa.RecordBatch:
    """Every distinct prefix of sorted, distinct rows: row i has the turns ``first[i]`` to before ``first[i + 1]``, the block's root first."""
    n, size, first = len(conv_id), np.diff(first), first[:-1]
    keys = np.bitwise_xor.accumulate(path, axis=0)
    keys ^= np.repeat(np.concatenate([np.zeros((1, 2), np.int64), keys[first[1:] - 1]]), size, axis=0)
    width = np.minimum(size[:-1], size[1:])
    place = _within(width)
    same = (path[np.repeat(first[:-1], width) + place] == path[np.repeat(first[1:], width) + place]).all(1)
    lcp = np.zeros(n + 1, np.int64)
    if n > 1:
        lcp[1:n] = np.minimum(np.minimum.reduceat(np.where(same, NO_ID, place), np.cumsum(width) - width), width)

    table = RangeMinimum(lcp)
    inner = np.flatnonzero(lcp)
    row, length = np.concatenate([np.arange(n), inner]), np.concatenate([size, lcp[inner]])
    left, right = row - table.extent(row, length, -1), row + table.extent(row + 1, length, 1)
    _, one, which = np.unique(left * n + right, return_index=True, return_inverse=True)
    left, right, deepest = left[one], right[one], length[one]
    switches = np.bincount(which[n:], minlength=len(one))
    outside = np.maximum(lcp[left], lcp[right + 1])

    text = _sums(lengths)
    total = text[first + size] - text[first]
    fresh, ended = _sums(text[first + size] - text[first + lcp[:n]]), _sums(np.concatenate([[False], lcp[1:n] == size[:-1]]))
    between = lambda values: (s := _sums(values))[right + 1] - s[left]
    members = between(convs)
    turns = deepest - outside
    of = np.repeat(np.arange(len(one)), turns)
    depth = outside[of] + _within(turns)
    at = first[left[of]] + depth
    above = text[at] - text[first[left[of]]]
    distinct = (fresh[right + 1] - fresh[left + 1] + total[left])[of] - above
    own_children = switches + (size[left] > deepest) + np.where(size[left] == deepest, children[left], 0)
    parents = np.where(depth[:, None] > 0, keys[at - 1], 0)
    n_children = np.where(depth + 1 < deepest[of], 1, own_children[of])
    n_leaves = (between(leaves) - ended[right + 1] + ended[left + 1])[of]
    saved_below = (between(convs * total) + between(saved))[of] - members[of] * above - distinct
    return _nodes([*keys[at].T, *parents.T, depth, RangeMinimum(conv_id).of(left, right)[of], members[of], n_children, n_leaves, saved_below])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefixes of one task's sorted rows, some rows at a time, and its first and last row."""
    task, last = None, None
    edge = lambda row, at_end: pa.record_batch([*(pa.nulls(1, pa.int64()) for _ in _NAMES), pa.array([task]), pa.array([at_end]), pa.array([row[0]], pa.list_(pa.int64())), pa.array([row[1]], pa.list_(pa.int64()))], [*_NAMES, "task", "at_end", "path", "lengths"])
    for batch in batches:
        begin = 0
        while begin < batch.num_rows:
            sizes = np.cumsum(batch.column("lengths").slice(begin).value_lengths().to_numpy())
            part = batch.slice(begin, max(1, int(np.searchsorted(sizes, CHUNK_TURNS))))
            begin += part.num_rows
            path, lengths = part.column("path").flatten().to_numpy(), part.column("lengths").flatten().to_numpy()
            first = _sums(part.column("lengths").value_lengths().to_numpy())
            whole = lambda i: (path[2 * first[i] : 2 * first[i + 1]], lengths[first[i] : first[i + 1]])
            if last is None:
                task = part.column("task")[0].as_py()
                yield edge(whole(0), False)
            else:
                yield _shared(last, whole(0))
            yield _prefixes(path.reshape(-1, 2), lengths, first, *(part.column(c).to_numpy() for c in ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")))
            last = whole(part.num_rows - 1)
    if last is not None:
        yield edge(last, True)


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _shared(*((np.array(row[p], np.int64), np.array(row[n], np.int64)) for p, n in (("path_before", "lengths_before"), ("path", "lengths"))))


def _block_nodes(sequences: DataFrame) -> DataFrame:
    """The nodes of one block of turns; depth 0 is the node at which the block starts."""
    rows = sequences.repartitionByRange("path").sortWithinPartitions("path").withColumn("task", F.spark_partition_id().cast("long"))
    found = stored(rows.mapInArrow(_stretches, f"{_NODE}, {_EDGE}"), "prefixes")
    # Two rows a task; the first of each task follows the last of the task before.
    in_order = Window.orderBy("task", "at_end")
    edges = found.where("task is not null").select("task", "at_end", "path", "lengths", *(F.lag(c).over(in_order).alias(f"{c}_before") for c in ("path", "lengths")))
    borders = edges.where("not at_end and path_before is not null").mapInArrow(_borders, f"{_NODE}, {_EDGE}")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.min(c).alias(c) for c in ("parent_a", "parent_b", "depth", "conv_id")]
    return found.where("task is null").union(borders).groupBy("key_a", "key_b").agg(*same, *sums)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring conversations that end at the same node, their ids in one text."""
    for batch in batches:
        a, b, ids = (c.to_numpy() for c in batch.columns)
        if len(ids):
            heads = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
            words = list(map(str, ids.tolist()))
            texts = [",".join(words[i:j]) for i, j in zip(heads.tolist(), [*heads[1:].tolist(), len(ids)])]
            yield pa.record_batch([pa.array(a[heads]), pa.array(b[heads]), pa.array(ids[heads]), pa.array(texts)], ["key_a", "key_b", "first_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    row = lambda: pa.record_batch([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])], ["key_a", "key_b", "ends_sha256"])
    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("key_a", "key_b", "ids"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    yield row()
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct beginning (node) of the conversations in ``turns`` (conv_id, turn, role, text).

    * conv_id, depth: the smallest conversation that begins so, and how many turns the node has; together they name it
    * parent_conv_id: conv_id of the node with one turn less, null for the root, which has no turns
    * n_convs: conversations that begin so; n_children: nodes with one turn more; n_leaves: nodes of the subtree without children
    * saved_tokens: letters that storing shared turns once saves in the subtree, the node's own last turn included
    * ends_sha256: SHA-256 of the ids of the conversations that end here, ascending, joined by commas

    Turns are ordered and filled as by ``numbered_turns``. ``conversations``
    (conv_id) may add conversations without turns, which end at the root.
    Repeated rows are turns like others. No conversations give no rows. conv_id
    must not be null. Other columns are ignored. Rows of a conversation's turns
    hold at most ``block_turns`` turns; the work has one round for each block of
    the longest conversation.
    """
    code = lambda *salt: F.xxhash64(*salt, "position", "role", "text")
    coded = numbered_turns(turns).select("conv_id", "position", code().alias("a"), code(F.lit(1)).alias("b"), F.length("text").cast("long").alias("n"))
    block = F.floor((F.col("position") - 1) / block_turns).alias("block")
    blocks = coded.groupBy("conv_id", block).agg(F.sort_array(F.collect_list(F.struct("position", "a", "b", "n"))).alias("turns"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    so_far = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.select("conv_id", "block", "turns", "a", "b", F.bit_xor("a").over(so_far).alias("end_a"), F.bit_xor("b").over(so_far).alias("end_b"), (F.lead("block").over(Window.partitionBy("conv_id").orderBy("block")).isNull()).alias("ends"))
    path = F.concat(F.array(F.col("end_a").bitwiseXOR(F.col("a")), F.col("end_b").bitwiseXOR(F.col("b"))), F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))))
    lengths = F.concat(F.array(F.lit(0).cast("long")), F.transform("turns", lambda t: t["n"]))
    blocks = blocks.select("conv_id", "block", "end_a", "end_b", "ends", path.alias("path"), lengths.alias("lengths"))
    if conversations is not None:
        none = F.lit(0).cast("long")
        silent = conversations.select("conv_id").distinct().join(turns.select("conv_id"), "conv_id", "left_anti")
        blocks = blocks.union(silent.select("conv_id", none, none, none, F.lit(True), F.array(none, none), F.array(none)))
    blocks = stored(blocks, "turn_blocks")

    sequences = blocks.groupBy("block", "end_a", "end_b").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"), F.first("lengths").alias("lengths"))
    sequences = stored(sequences, "sequences")
    below, layers = None, []
    for k in range(sequences.agg(F.max("block")).head()[0] or 0, -1, -1):
        rows = sequences.where(F.col("block") == k)
        sums = {"n_children": 0, "n_leaves": 1, "saved_tokens": 0}
        if below is not None:
            rows = rows.join(below.select(F.col("key_a").alias("end_a"), F.col("key_b").alias("end_b"), *sums), ["end_a", "end_b"], "left")
            rows = rows.fillna(sums)
        else:
            rows = rows.withColumns({c: F.lit(v).cast("long") for c, v in sums.items()})
        found = stored(_block_nodes(rows.select("path", "lengths", "n_convs", "conv_id", *sums)), "nodes")
        below = found.where("depth = 0")
        layers.append((found if k == 0 else found.where("depth > 0")).withColumn("depth", F.col("depth") + k * block_turns))
    nodes = layers[0]
    for layer in layers[1:]:
        nodes = nodes.union(layer)

    by_end = ["end_a", "end_b", "conv_id"]
    ends = blocks.where("ends").select(*by_end).repartitionByRange(*by_end).sortWithinPartitions(*by_end).mapInArrow(_joined_ids, "key_a long, key_b long, first_id long, ids string")
    ends = ends.repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "first_id").mapInArrow(_digests, "key_a long, key_b long, ends_sha256 string")
    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(ends, ["key_a", "key_b"], "left").join(parents, ["parent_a", "parent_b"], "left")
    parent = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return whole.select("conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens", digest)
