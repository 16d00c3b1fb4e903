"""Removal of word passages that an earlier document already has.

Seed and extend, without comparing pairs of documents:

* Seeds: of the short word sequences inside each window, the one with the
  lowest hash is its anchor (winnowing). Equal windows have equal anchors, so a
  repeat always meets its earlier copy under an anchor. Consecutive windows
  with one anchor are one row, with a hash of all the words they span.
* Extension: a span whose words are equal to an earlier document's is repeated
  as a whole. Where the words around an anchor differ between documents, each
  variant is compared window by window in the first document that has it, at
  every place where it stands there. This finds how far the match reaches both
  ways.
* Overlapping repeated windows join to maximal repeats, which are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from eventlens.llm.tables import stored, with_row_key
from eventlens.llm.text_arrays import Words, mix, sequence_hash, sequence_sums, text_blocks, words

WINDOW_WORDS, SEED_WORDS = 50, 10


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


@dataclass
class Spans:
    """Runs of windows with one anchor: row, number within the row, first and last window, anchor and words' hash."""

    row: np.ndarray
    number: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    sums: np.ndarray


def spans(found: Words, window: int, seed: int) -> Spans:
    """The anchored spans of all rows of a block; windows are numbered by their first word."""
    sums = sequence_sums(found.hashes)
    n = len(found.hashes)
    none = np.zeros(0, np.int64)
    if n < window:
        return Spans(none, none, none, none, none.view(np.uint64), none.view(np.uint64), sums)
    at = np.arange(n - seed + 1)
    anchors = sliding_minimum(sequence_hash(sums, at, at + seed), window - seed + 1)
    row = found.rows[: len(anchors)]
    whole = np.arange(len(anchors)) + window <= found.first[row + 1]
    at = np.flatnonzero(whole)
    if not len(at):
        return Spans(none, none, none, none, none.view(np.uint64), none.view(np.uint64), sums)
    anchors, row = anchors[at], row[at]
    heads = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])]))
    begin, end = at[heads], at[np.concatenate([heads[1:] - 1, [len(at) - 1]])]
    row = row[heads]
    number = np.arange(len(row)) - np.searchsorted(row, row)
    return Spans(row, number, begin, end, anchors[heads], sequence_hash(sums, begin, end + window), sums)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _spans_of(window: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, offsets, data in text_blocks(batch.column(1)):
                s = spans(words(offsets, data), window, seed)
                if len(s.row):
                    yield pa.record_batch([_long(s.anchor), _long(s.content), batch.column(0).take(pa.array(first_row + s.row)), pa.array(s.number.astype(np.int32))], ["anchor", "content", "row_key", "span"])

    return run


def _lists(column: pa.Array, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for i in rows.tolist():
        if column[i].is_valid:
            yield i, column[i].values.to_numpy()


def _windows_of(window: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(row_key, text, open: numbers of spans) to the hash of every window in those spans and in the row's spans with equal words."""
        for batch in batches:
            for first_row, offsets, data in text_blocks(batch.column(1)):
                found = words(offsets, data)
                s = spans(found, window, seed)
                heads = np.searchsorted(s.row, np.arange(len(offsets)))
                chosen = np.concatenate([np.zeros(0, np.int64)] + [heads[i - first_row] + numbers for i, numbers in _lists(batch.column(2), np.arange(first_row, first_row + len(offsets) - 1))])
                in_row = s.content ^ mix(s.row.astype(np.uint64))
                chosen = np.flatnonzero(np.isin(in_row, in_row[chosen]))
                counts = s.end[chosen] - s.begin[chosen] + 1
                row = np.repeat(s.row[chosen], counts)
                at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(s.begin[chosen], counts)
                yield pa.record_batch([_long(sequence_hash(s.sums, at, at + window)), batch.column(0).take(pa.array(first_row + row)), pa.array((at - found.first[row]).astype(np.int32))], ["content", "row_key", "position"])

    return run


def _cut(window: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(other columns, text, repeated spans, repeated windows) to the text without the words they cover."""
        for batch in batches:
            for first_row, offsets, data in text_blocks(batch.column(1)):
                found = words(offsets, data)
                rows = np.arange(first_row, first_row + len(offsets) - 1)
                cover = np.zeros(len(found.starts) + 1, np.int64)
                by_span = list(_lists(batch.column(2), rows))
                if by_span:
                    s = spans(found, window, seed)
                    heads = np.searchsorted(s.row, np.arange(len(offsets)))
                    chosen = np.concatenate([heads[i - first_row] + numbers for i, numbers in by_span])
                    np.add.at(cover, s.begin[chosen], 1)
                    np.add.at(cover, s.end[chosen] + window, -1)
                for i, positions in _lists(batch.column(3), rows):
                    np.add.at(cover, found.first[i - first_row] + positions, 1)
                    np.add.at(cover, found.first[i - first_row] + positions + window, -1)
                removed = np.cumsum(cover[:-1]) > 0
                n_words = np.diff(found.first)
                n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[found.first])
                # A removed word goes with the white space up to the next word or the row's end.
                ends = np.concatenate([found.starts[1:], [len(data)]])[: len(found.starts)]
                ends = np.minimum(ends, offsets[1:][found.rows])
                change = np.zeros(len(data) + 1, np.int8)
                np.add.at(change, found.starts[removed], 1)
                np.add.at(change, ends[removed], -1)
                keep = np.cumsum(change[:-1], dtype=np.int8) == 0
                kept_offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
                text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(kept_offsets.astype(np.int64)), pa.py_buffer(data[keep])])
                valid = batch.column(1).slice(first_row, len(rows)).is_valid()
                text = pa.compute.if_else(valid, text.cast(pa.large_string()).cast(pa.string()), pa.scalar(None, pa.string()))
                yield pa.record_batch([batch.column(0).slice(first_row, len(rows)), text, pa.array(n_words), pa.array(n_removed)], ["others", "text", "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """``docs`` with n_words and n_removed, and texts without passages that an earlier document has.

    A word goes if it lies in ``window_words`` consecutive words that also
    occur in a document with a smaller doc_id; all windows are judged on the
    input. Rows without a doc_id come after all others, and of rows that share
    one any may be the earlier. Words are runs of characters other than ASCII
    white space. A null text stays null and has no words; texts shorter than a
    window stay as they are; repeats within one document stay. No rows give no
    rows. Other columns are kept.
    """
    keyed = with_row_key(docs)
    texts = keyed.select("row_key", "row.text")
    key = texts.schema["row_key"]
    span_type = StructType().add("anchor", LongType()).add("content", LongType()).add(key).add("span", IntegerType())
    found = stored(texts.mapInArrow(_spans_of(window_words, seed_words), span_type), "spans")
    variants = found.groupBy("anchor", "content").agg(F.min(F.struct("row_key", "span")).alias("first"))
    variants = stored(variants, "variants")
    repeated = found.join(variants, ["anchor", "content"]).where(F.col("row_key") > F.col("first.row_key")).select("row_key", "span", F.lit(None).cast("int").alias("position"))
    several = variants.groupBy("anchor").count().where("count > 1").select("anchor")
    open_spans = variants.join(several, "anchor", "left_semi").groupBy(F.col("first.row_key").alias("row_key")).agg(F.collect_list("first.span").alias("open"))
    window_type = StructType().add("content", LongType()).add(key).add("position", IntegerType())
    windows = stored(texts.join(open_spans, "row_key").select("row_key", "text", "open").mapInArrow(_windows_of(window_words, seed_words), window_type), "windows")
    earliest = windows.groupBy("content").agg(F.min("row_key").alias("earliest"), F.max("row_key").alias("latest")).where("earliest < latest")
    partly = windows.join(earliest, "content").where("row_key > earliest").select("row_key", F.lit(None).cast("int").alias("span"), "position")
    marks = repeated.union(partly).groupBy("row_key").agg(F.collect_list("span").alias("spans"), F.collect_list("position").alias("positions"))
    others = F.struct(*(F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "n_words", "n_removed"))).alias("others")
    marked = keyed.select("row_key", others, "row.text").join(marks, "row_key", "left").select("others", "text", "spans", "positions")
    cut_type = StructType([marked.schema["others"]]).add("text", StringType()).add("n_words", LongType()).add("n_removed", LongType())
    columns = [c if c == "text" else f"others.{c}" for c in docs.columns if c not in ("n_words", "n_removed")]
    return marked.mapInArrow(_cut(window_words, seed_words), cut_type).select(*columns, "n_words", "n_removed")
