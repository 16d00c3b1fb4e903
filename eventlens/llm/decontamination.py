"""Documents that contain benchmark items, also reworded ones.

1. Document frequencies of hashed words over all documents give TF-IDF weights.
2. A randomised singular value decomposition of the benchmark's TF-IDF passages,
   summed up over Spark tasks, gives a latent space in which reworded passages
   stay close.
3. Every window of every document is projected into it; windows with a high
   cosine to an item's passage are candidates. Short passages also meet shorter
   windows, in which the words around a copy weigh less.
4. Places that share a few consecutive words with an item are candidates too, so
   exact copies are found whatever the latent space keeps of them.
5. A candidate counts if the longest common subsequence of words covers most of
   the item, or a fair part of it together with the item's answer (the last line
   of an item with several lines).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from eventlens.llm.text_arrays import WHITE_SPACE, Words, byte_set, sequence_hash, sequence_sums, text_blocks, words

SEPARATORS = byte_set(WHITE_SPACE + string.punctuation.encode())
VOCABULARY_BITS, DIMENSIONS, MOST_DIMENSIONS = 16, 64, 256
STEP_WORDS, WINDOW_STEPS, RUN_WORDS = 8, 3, 5
#: Least cosine in the latent space, share of a passage's words in the window, and share of an item's words in order.
MIN_COSINE, MIN_SHARED, MIN_OVERLAP, MIN_OVERLAP_WITH_ANSWER = 0.7, 0.4, 0.6, 0.5
ITEMS_AT_ONCE = 20_000
_BUCKETS = 1 << VOCABULARY_BITS
_PART = 1024


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - VOCABULARY_BITS)).astype(np.int64)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed word over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(_BUCKETS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, offsets, data in text_blocks(batch.column(0)):
                found = words(offsets, data, SEPARATORS, fold_case=True)
                seen += np.bincount(np.unique(found.rows * _BUCKETS + _buckets(found.hashes)) % _BUCKETS, minlength=_BUCKETS)
        some = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(np.append(some, -1)), pa.array(np.append(seen[some], rows))], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    by_bucket = np.zeros(_BUCKETS + 1)
    by_bucket[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    return np.log((by_bucket[-1] + 1) / (by_bucket[:-1] + 1)) + 0.1


def passage_starts(length: int) -> list[int]:
    """Where an item's passages begin: half a window apart, the last one at the item's end."""
    window = STEP_WORDS * WINDOW_STEPS
    return sorted({*range(0, max(1, length - window + 1), window // 2), max(0, length - window)})


def _passages(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """(row, first word, word hashes) of each passage."""
    for first_row, offsets, data in text_blocks(texts):
        found = words(offsets, data, SEPARATORS, fold_case=True)
        for i, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
            for at in passage_starts(b - a) if b > a else []:
                yield first_row + i, at, found.hashes[a + at : min(b, a + at + STEP_WORDS * WINDOW_STEPS)]


def dimensions_for(items: int) -> int:
    """More items need a larger latent space to stay apart; its size is bounded, as every task holds it."""
    return int(np.clip(2 * np.sqrt(items), DIMENSIONS, MOST_DIMENSIONS))


def latent_basis(texts: DataFrame, weights: np.ndarray, dimensions: int = DIMENSIONS, passes: int = 2) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF passages of ``texts``: hashed words x dimensions.

    Each task multiplies its own passages with the current basis and back; the
    sums have a fixed size. A QR step makes them the next basis.
    """
    basis = np.random.default_rng(5).standard_normal((_BUCKETS, dimensions)).astype(np.float32)
    for _ in range(passes):
        shared = texts.sparkSession.sparkContext.broadcast((weights, basis))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weight, current = shared.value
            total = np.zeros_like(current)
            for batch in batches:
                for _, _, hashes in _passages(batch.column(0)):
                    bucket, count = np.unique(_buckets(hashes), return_counts=True)
                    value = (count * weight[bucket]).astype(np.float32)
                    value /= np.linalg.norm(value)
                    total[bucket] += value[:, None] * (value @ current[bucket])
            parts = [i for i in range(0, _BUCKETS, _PART) if total[i : i + _PART].any()]
            yield pa.record_batch([pa.array(parts, pa.int32()), pa.array([total[i : i + _PART].tobytes() for i in parts], pa.binary())], ["part", "sums"])

        def add(group: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x, np.float32) for x in group.column("sums").to_pylist())
            return pa.table({"part": group.column("part")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

        product = np.zeros_like(basis)
        for row in texts.mapInArrow(multiply, "part int, sums binary").groupBy("part").applyInArrow(add, "part int, sums binary").collect():
            product[row.part : row.part + _PART] = np.frombuffer(row.sums, np.float32).reshape(-1, dimensions)
        basis = np.linalg.qr(product)[0].astype(np.float32) if product.any() else product
    return basis


@dataclass
class Item:
    """An item's words as bit masks of their places, and its answer's words."""

    item_id: int
    length: int
    places: dict[int, int]
    answer: list[int]

    def overlap(self, region: list[int]) -> float:
        """Share of the item's words in the longest common subsequence with ``region`` (bit-parallel)."""
        full = (1 << self.length) - 1
        open_places = full
        for w in region:
            hit = open_places & self.places.get(w, 0)
            if hit:
                open_places = ((open_places + hit) | (open_places - hit)) & full
        return (self.length - open_places.bit_count()) / self.length

    def answered(self, region: list[int]) -> bool:
        n = len(self.answer)
        return n > 0 and any(region[i : i + n] == self.answer for i in range(len(region) - n + 1))


@dataclass
class Index:
    """Items, their passages in the latent space, and their runs of ``RUN_WORDS`` words sorted by hash."""

    items: list[Item]
    item_of: np.ndarray
    starts: np.ndarray
    vectors: np.ndarray
    passage_words: np.ndarray
    passage_lengths: np.ndarray
    word_vectors: np.ndarray
    runs: np.ndarray
    run_items: np.ndarray
    run_starts: np.ndarray


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _hashes(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return words(np.array([0, len(data)]), data, SEPARATORS, fold_case=True).hashes.tolist()


def _runs(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word of each run of ``RUN_WORDS`` words."""
    rows = found.rows
    at = np.flatnonzero(np.arange(len(rows)) + RUN_WORDS <= found.first[rows + 1])
    return sequence_hash(sequence_sums(found.hashes), at, at + RUN_WORDS), rows[at], at


def build_index(benchmark: pa.Table, word_vectors: np.ndarray) -> Index:
    items = []
    for item_id, text in zip(benchmark.column("item_id").to_pylist(), benchmark.column("text").to_pylist()):
        found, lines = _hashes(text or ""), (text or "").strip().split("\n")
        places: dict[int, int] = {}
        for i, w in enumerate(found):
            places[w] = places.get(w, 0) | 1 << i
        items.append(Item(item_id, len(found), places, _hashes(lines[-1]) if len(lines) > 1 else []))
    found = list(_passages(benchmark.column("text").combine_chunks()))
    vectors = np.array([word_vectors[_buckets(h)].sum(0) for _, _, h in found], np.float32).reshape(len(found), word_vectors.shape[1])
    in_passage = np.full((len(found), STEP_WORDS * WINDOW_STEPS), -1, np.int32)
    for i, (_, _, h) in enumerate(found):
        in_passage[i, : len(h)] = _buckets(h)
    no_word = np.zeros((1, word_vectors.shape[1]), np.float32)
    rows, starts = (np.array([f[k] for f in found], np.int64) for k in (0, 1))
    runs = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for first_row, offsets, data in text_blocks(benchmark.column("text").combine_chunks()):
        block = words(offsets, data, SEPARATORS, fold_case=True)
        hashes, row, at = _runs(block)
        runs.append((hashes, first_row + row, at - block.first[row]))
    hashes, run_items, run_starts = (np.concatenate(x) for x in zip(*runs))
    order = np.argsort(hashes)
    return Index(items, rows, starts, _unit(vectors), in_passage, (in_passage >= 0).sum(1), np.concatenate([word_vectors, no_word]), hashes[order], run_items[order], run_starts[order])


def _candidates(windows: np.ndarray, index: Index, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``steps`` steps and passages with a high cosine, compared in slices of bounded size.

    The longest windows meet all passages, shorter ones those of at most their own length.
    """
    passages = np.flatnonzero(index.passage_lengths <= steps * STEP_WORDS)
    if not len(passages):
        return passages, passages
    vectors, windows = index.vectors[passages].T, _unit(windows)
    step = max(1, (1 << 22) // len(passages))
    found = [np.nonzero(windows[at : at + step] @ vectors >= MIN_COSINE) for at in range(0, len(windows), step)]
    return np.concatenate([w + i * step for i, (w, _) in enumerate(found)]), passages[np.concatenate([p for _, p in found])]


def _shared_runs(found: Words, index: Index) -> np.ndarray:
    """Distinct (row, item, word where the item would start) of all runs of words that an item has too."""
    hashes, row, at = _runs(found)
    low = np.searchsorted(index.runs, hashes)
    some = np.flatnonzero(index.runs[np.minimum(low, len(index.runs) - 1)] == hashes) if len(index.runs) else low[:0]
    low, row, at = low[some], row[some], at[some]
    counts = np.searchsorted(index.runs, hashes[some], "right") - low
    run = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
    return np.unique(np.stack([np.repeat(row, counts), index.run_items[run], np.repeat(at, counts) - index.run_starts[run]], axis=1), axis=0)


def _leaks_in(index: Index, offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(row, item, overlap) of a block of texts."""
    found = words(offsets, data, SEPARATORS, fold_case=True)
    counts = np.diff(found.first)
    steps = -(-counts // STEP_WORDS)
    first_step = np.concatenate([[0], np.cumsum(steps)])
    if not first_step[-1]:
        return
    row = np.repeat(np.arange(len(counts)), steps)
    begin = found.first[row] + (np.arange(len(row)) - first_step[row]) * STEP_WORDS
    end = np.minimum(begin + STEP_WORDS * WINDOW_STEPS, found.first[row + 1])
    buckets = np.append(_buckets(found.hashes), _BUCKETS)  # the last stands for no word
    sums = np.zeros((len(row), index.word_vectors.shape[1]), np.float32)
    for k in range(STEP_WORDS):
        sums += index.word_vectors[buckets[np.where(begin + k < end, begin + k, -1)]]
    windows = sums.copy()
    close = [_candidates(windows, index, 1)]
    for k in range(1, WINDOW_STEPS):
        same = row[k:] == row[:-k]
        windows[:-k][same] += sums[k:][same]
        close.append(_candidates(windows, index, k + 1))
    window, passage = (np.concatenate(x) for x in zip(*close))
    at = begin[window][:, None] + np.arange(STEP_WORDS * WINDOW_STEPS)
    inside = buckets[np.where(at < end[window][:, None], at, -1)].astype(np.int32)
    shared = np.zeros(len(window), np.int64)
    for k in range(index.passage_words.shape[1]):
        shared += (inside == index.passage_words[passage, k][:, None]).any(1)
    likely = shared >= MIN_SHARED * index.passage_lengths[passage]
    window, passage = window[likely], passage[likely]
    similar = np.stack([row[window], index.item_of[passage], begin[window] - index.starts[passage]], axis=1)
    done = set()
    for r, i, start in np.concatenate([_shared_runs(found, index), similar]).tolist():
        if (r, i) in done:
            continue
        item = index.items[i]
        region = found.hashes[max(int(found.first[r]), start - STEP_WORDS) : min(int(found.first[r + 1]), start + item.length + STEP_WORDS)].tolist()
        overlap = item.overlap(region)
        if overlap >= MIN_OVERLAP or overlap >= MIN_OVERLAP_WITH_ANSWER and item.answered(region):
            done.add((r, i))
            yield r, item.item_id, overlap


def find_leaks(docs: DataFrame, benchmark: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """(doc_id, item_id, overlap) for each document and benchmark item found in it.

    Case and ASCII punctuation don't matter. Texts or items that are null,
    empty or without words match nothing; an empty benchmark gives no rows.
    Repeated items are found each. Exact copies of items with ``RUN_WORDS`` words
    or more are all found; shorter items only where few other words stand around
    them. All documents are searched for
    ``items_at_once`` items at a time, which bounds what each task holds.
    doc_id may be null and of any type. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    n_items = benchmark.count()
    blocks = -(-n_items // items_at_once)
    result = docs.sparkSession.createDataFrame([], StructType([docs.schema["doc_id"]]).add("item_id", LongType()).add("overlap", DoubleType()))
    if not blocks:
        return result
    weights = word_weights(docs)
    basis = latent_basis(benchmark.select("text"), weights, dimensions_for(n_items))
    word_vectors = (basis * weights[:, None]).astype(np.float32)
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = context.broadcast(build_index(items, word_vectors))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = [(first_row + r, item, overlap) for first_row, offsets, data in text_blocks(batch.column(1), 1 << 19) for r, item, overlap in _leaks_in(shared.value, offsets, data)]
                rows, items, overlaps = zip(*leaks) if leaks else ((), (), ())
                yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(overlaps, pa.float64())], ["doc_id", "item_id", "overlap"])

        found = docs.select("doc_id", "text").mapInArrow(run, result.schema)
        result = found if blocks == 1 else result.union(found)
    return result
