"""Near-duplicate embeddings by lattice hashing.

Random projections take a vector's direction to two points in eight dimensions
each; both are rounded to the nearest point of the E8 lattice, and the pair of
lattice points is the vector's cell. Close vectors share a cell or lie in
neighbouring ones. Each vector is therefore also sent to the cells next nearest
to it, in several tables with projections of their own, and whoever meets in a
cell is compared by the exact cosine in double precision.

Equal vectors are one row during the search. At cosine 0.95 the default
parameters find about 99 % of the links, closer pairs more often.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.grouping import dealt_groups, whole_groups
from eventlens.llm.tables import stored

MIN_COSINE, TABLES, CELLS, SCALE = 0.95, 6, 6, 0.5
GROUP_ROWS = 8_000
_BLOCKS, _NEAREST = 2, 5


def _nearest_d8(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number point with an even sum: where the sum is odd, the coordinate that was rounded furthest goes the other way."""
    point = np.rint(x)
    rest = x - point
    furthest = np.abs(rest).argmax(-1)[..., None]
    step = np.where(np.take_along_axis(rest, furthest, -1) >= 0, 1.0, -1.0) * (point.sum(-1, keepdims=True) % 2)
    np.put_along_axis(point, furthest, np.take_along_axis(point, furthest, -1) + step, -1)
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point: the closer one of D8 and of D8 moved by one half."""
    whole, half = _nearest_d8(x), _nearest_d8(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(-1) <= ((x - half) ** 2).sum(-1)
    return np.where(closer[..., None], whole, half)


def shortest_vectors() -> np.ndarray:
    """The 240 steps from an E8 point to its neighbours."""
    whole = [v for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    half = [v for v in itertools.product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array(whole + half, np.float64)


def cells(unit: np.ndarray, table: int, count: int = CELLS, scale: float = SCALE) -> np.ndarray:
    """Rows x ``count`` cell numbers of unit vectors in one table: their own first, then the next nearest."""
    rng = np.random.default_rng([table, unit.shape[1]])
    points = (unit @ rng.standard_normal((unit.shape[1], 8 * _BLOCKS)) * scale).reshape(-1, _BLOCKS, 8)
    around = nearest_e8(points)[:, :, None] + np.concatenate([np.zeros((1, 8)), shortest_vectors()])
    distance = ((points[:, :, None] - around) ** 2).sum(-1)
    order = np.argsort(distance, axis=-1, kind="stable")[..., :_NEAREST]
    distance, around = np.take_along_axis(distance, order, -1), np.take_along_axis(around, order[..., None], 2)
    code = ((2 * around).astype(np.int64) * rng.integers(1, 2**62, (1, _BLOCKS, 1, 8))).sum(-1)
    both = (distance[:, 0, :, None] + distance[:, 1, None, :]).reshape(len(unit), -1)
    number = (code[:, 0, :, None] + code[:, 1, None, :]).reshape(len(unit), -1)
    return np.take_along_axis(number, np.argsort(both, axis=1, kind="stable")[:, :count], 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def is_usable(embedding: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _send_to_cells(tables: int, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                for part in pa.Table.from_batches([batch]).filter(pa.array(lengths == length)).combine_chunks().to_batches(1024):
                    unit = _unit(_matrix(part.column("embedding")))
                    rows = pa.array(np.repeat(np.arange(len(unit)), count))
                    for table in range(tables):
                        at_home = np.tile(np.arange(count) == 0, len(unit))
                        found = [pa.array(np.full(len(rows), table * 100_000 + length)), pa.array(cells(unit, table, count).ravel()), pa.array(at_home), part.column("node").take(rows), part.column("copies").take(rows), part.column("embedding").take(rows)]
                        yield pa.record_batch(found, ["table", "cell", "at_home", "node", "copies", "embedding"])

    return run


def _close_pairs(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the vectors at home in a cell with all that were sent there."""
        for rows in whole_groups(batches):
            group, home, node, copies = (rows.column(c).to_numpy() for c in ("group", "at_home", "node", "copies"))
            heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            found = [np.zeros((4, 0), np.int64)]
            for i, j in zip(heads.tolist(), [*heads[1:].tolist(), len(group)]):
                own = i + np.flatnonzero(home[i:j])
                if j - i < 2 or not len(own):
                    continue
                unit = _unit(_matrix(rows.column("embedding").slice(i, j - i).combine_chunks()))
                for at in range(0, len(own), 512):
                    part = own[at : at + 512]
                    a, b = np.nonzero(unit[part - i] @ unit.T >= min_cosine)
                    a, b = part[a], b + i
                    a, b = a[node[a] != node[b]], b[node[a] != node[b]]
                    a, b = np.where(node[a] < node[b], a, b), np.where(node[a] < node[b], b, a)
                    found.append(np.stack([node[a], node[b], copies[a], copies[b]]))
            pairs = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.record_batch([pa.array(x) for x in pairs], ["a", "b", "copies_a", "copies_b"])

    return run


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, cells_per_table: int = CELLS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each embedding.

    Vectors link if their cosine is ``min_cosine`` or more; n_links counts
    the others linked directly, component_id is the smallest vec_id reachable,
    and kept marks that vector. Vectors that are null, zero, or hold null or
    non-finite components link with nothing; so do vectors of different
    lengths. vec_id must be unique. No rows give no rows. Other columns are
    ignored.
    """
    keyed = vectors.select("vec_id", "embedding", F.when(is_usable(F.col("embedding")), F.xxhash64("embedding")).alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2"))
    usable = keyed.where("k1 is not null")
    classes = stored(usable.groupBy("k1", "k2").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "classes")
    sent = classes.select("node", "copies", "embedding").mapInArrow(_send_to_cells(tables, cells_per_table), f"table long, cell long, at_home boolean, node long, copies long, embedding {dict(classes.dtypes)['embedding']}")
    sent = stored(sent, "cells")
    pairs = stored(dealt_groups(sent, ["table", "cell"], "node", group_rows).mapInArrow(_close_pairs(min_cosine), "a long, b long, copies_a long, copies_b long").distinct(), "pairs")
    others = pairs.select(F.col("a").alias("node"), F.col("copies_b").alias("n")).union(pairs.select("b", "copies_a")).groupBy("node").agg(F.sum("n").alias("n"))
    components = connected_components(pairs.select("a", "b"))
    by_class = classes.join(others, "node", "left").join(components, "node", "left")
    by_class = by_class.select("k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    found = keyed.select("vec_id", "k1", "k2").join(by_class, ["k1", "k2"], "left")
    found = found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
