"""Approximate nearest neighbours by collision-counting hashing.

Every vector is projected on random directions, and each direction has a sorted
array of its own. Around a query's value a window is opened in each array;
vectors that lie in many of the windows at once are probably close, and only
they are compared exactly. If the nearest found are further away than the
windows were made for, the windows grow (virtual rehashing: the same arrays
serve every radius) until they aren't.

The measure is the inner product. With one more component, which fills each
vector up to the length of the longest, the largest inner product is the
smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.embedding_dedup import is_usable

DIRECTIONS, NEIGHBOURS = 128, 20
#: A block's first queries start from this radius, the others from the median radius that the first ones needed.
FIRST_RADIUS, GROWTH, PILOTS = 0.7, 1.2, 64
#: A vector at just the radius is in a window with probability 0.68, and in enough of them for a comparison with probability 0.96.
IN_WINDOW, SPREADS = math.erf(math.sqrt(0.5)), 1.75
BLOCK_ROWS, QUERY_ROWS = 8192, 16384


#: Scores and ids, nearest first.
Found = tuple[np.ndarray, np.ndarray]


class SortedProjections:
    """A block of vectors with a sorted array for each direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, directions: int):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.axes = np.random.default_rng([directions, vectors.shape[1]]).standard_normal((vectors.shape[1] + 1, directions))
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        projected = (scaled @ self.axes[:-1] + rest[:, None] * self.axes[-1]).T
        order = np.argsort(projected, axis=1, kind="stable")
        self.values = np.take_along_axis(projected, order, 1)
        self.places = np.argsort(order, axis=1).astype(np.uint16)
        self.scratch = np.empty(order.shape, np.uint16), np.empty(order.shape, bool)
        self.chosen = np.empty_like(vectors)
        self.enough = math.ceil(directions * IN_WINDOW - SPREADS * math.sqrt(directions * IN_WINDOW * (1 - IN_WINDOW)))

    def _collisions(self, begin: np.ndarray, width: np.ndarray) -> np.ndarray:
        """In how many of the sorted arrays each vector is inside a window, given by its first place and its width."""
        offset, inside = self.scratch
        np.less(np.subtract(self.places, begin[:, None], out=offset), width[:, None], out=inside)
        return np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8)

    def _products(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Inner products, summed row by row, so that equal vectors have equal ones."""
        chosen = np.take(self.vectors, rows, axis=0, out=self.chosen[: len(rows)], mode="clip")
        return np.multiply(chosen, query, out=chosen).sum(1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, best: list[Found], k: int) -> None:
        """Take the block's vectors into ``best``, the nearest found so far for each query."""
        lengths = np.linalg.norm(queries, axis=1)
        centres = (queries / lengths[:, None]) @ self.axes[:-1]
        distance = lambda q: math.sqrt(max(0.0, 2 - 2 * best[q][0][k - 1] / (self.longest * lengths[q]))) if len(best[q][0]) == k else math.inf
        radius = np.array([min(distance(q), 2.0) for q in range(len(queries))])
        unknown, before = np.array([len(found) < k for found, _ in best], bool), list(best)
        start = FIRST_RADIUS
        for active in np.split(np.arange(len(queries)), [PILOTS]):
            radius[active] = np.where(unknown[active], start, radius[active])
            while len(active):
                active = self._widen(active, radius, centres, query_ids, queries, before, best, distance, k)
            start = float(np.median(radius[:PILOTS]))

    def _widen(self, active: np.ndarray, radius: np.ndarray, centres: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, before: list[Found], best: list[Found], distance: Callable[[int], float], k: int) -> np.ndarray:
        """Search the windows of the active queries; those that need wider ones get a new radius and are returned."""
        begin, end = (np.stack([np.searchsorted(v, c, side) for v, c in zip(self.values, (centres[active] + sign * radius[active, None]).T)], axis=1) for sign, side in ((-1, "left"), (1, "right")))
        more = []
        for q, first, width in zip(active.tolist(), begin.astype(np.uint16), (end - begin).astype(np.uint16)):
            everything = radius[q] >= 2
            found = np.arange(len(self.ids)) if everything else np.flatnonzero(self._collisions(first, width) >= self.enough)
            found = found[self.ids[found] != query_ids[q]]
            scores, ids = self._products(found, queries[q]), self.ids[found]
            if len(before[q][0]) == k:
                near = scores >= before[q][0][-1]
                scores, ids = scores[near], ids[near]
            scores, ids = np.concatenate([before[q][0], scores]), np.concatenate([before[q][1], ids])
            order = np.lexsort((ids, -scores))[:k]
            best[q] = scores[order], ids[order]
            if not everything and distance(q) > radius[q]:
                more.append(q)
                radius[q] = min(radius[q] * GROWTH, distance(q))
        return np.array(more, np.int64)


def _search(longest: float, k: int, directions: int):
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
        """(group, whether these are queries, ids, vectors) of rows that belong together, at most a block at a time."""
        for batch in batches:
            group, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("group", "asks", "id"))
            cuts = [0, *(np.flatnonzero((group[1:] != group[:-1]) | (asks[1:] != asks[:-1])) + 1).tolist(), len(ids)]
            for i, j in zip(cuts, cuts[1:]):
                if i < j:
                    vectors = batch.column("vector").slice(i, j - i).flatten().to_numpy().reshape(j - i, -1)
                    yield int(group[i]), bool(asks[i]), ids[i:j], vectors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, queries, best, held = None, [], [], []

        def take_in() -> None:
            if held and queries:
                block = SortedProjections(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]), longest, directions)
                block.search(np.array([i for i, _ in queries]), np.stack([v for _, v in queries]), best, k)
            held.clear()

        def result() -> Iterator[pa.RecordBatch]:
            take_in()
            if best:
                query_ids = np.repeat([q for q, _ in queries], [len(ids) for _, ids in best])
                yield pa.record_batch([pa.array(query_ids), *(pa.array(np.concatenate([b[x] for b in best])) for x in (1, 0))], ["query_id", "vec_id", "score"])

        for group, asks, ids, vectors in stream(batches):
            if group != current:
                yield from result()
                current, queries, best = group, [], []
            if asks:
                queries += zip(ids.tolist(), vectors)
                best += [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
                continue
            for i in range(0, len(ids), BLOCK_ROWS):
                if held and sum(len(x) for x, _ in held) + len(ids[i : i + BLOCK_ROWS]) > BLOCK_ROWS:
                    take_in()
                held.append((ids[i : i + BLOCK_ROWS], vectors[i : i + BLOCK_ROWS]))
        yield from result()

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, directions: int = DIRECTIONS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product found for each query, nearest first.

    ``vectors`` and ``queries`` have vec_id and embedding. A vector is no
    neighbour of the query with its own vec_id; equal scores go by vec_id. Vectors
    that are null, zero, or hold null or non-finite components take no part, and
    only vectors of a query's length are compared with it. A query with fewer than
    ``k`` others gets all. Each of several rows with one vec_id counts. No queries or vectors give no rows. Other columns are
    ignored.

    Queries are dealt into batches and vectors into slices; each pair of them is
    one piece of work, which goes through its slice block by block.
    """
    spark = vectors.sparkSession
    usable = lambda rows: rows.where(is_usable(F.col("embedding"))).select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    vectors, queries = usable(vectors), usable(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows, longest = vectors.agg(F.count("*"), F.max(length)).head()
    batches = max(1, math.ceil(queries.count() / QUERY_ROWS))
    slices = max(1, min(math.ceil(rows / BLOCK_ROWS), math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / batches)))

    def dealt(df: DataFrame, asks: bool) -> DataFrame:
        own, all_others = (batches, slices) if asks else (slices, batches)
        df = df.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(own))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(all_others - 1))))
        batch, piece = ("own", "other") if asks else ("other", "own")
        return df.select(((F.size("vector") * batches + F.col(batch)) * slices + F.col(piece)).cast("long").alias("group"), F.lit(asks).alias("asks"), "id", "vector")

    work = dealt(queries, True).union(dealt(vectors, False)).repartitionByRange(batches * slices, "group").sortWithinPartitions("group", F.desc("asks"))
    found = work.mapInArrow(_search(longest, k, directions), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
