"""Averages over the hashed byte triples of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from eventlens.llm.text_arrays import text_blocks

GRAM_BITS = 13
BUCKETS = 1 << GRAM_BITS


def _buckets(offsets: np.ndarray, data: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Bucket of the triple that starts at each byte; ``BUCKETS`` where the row ends before it does."""
    code = fold[data].astype(np.uint32)
    out = np.full(len(data), BUCKETS, np.int32)
    if len(data) > 2:
        mixed = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761)
        out[:-2] = mixed >> np.uint32(32 - GRAM_BITS)
    lengths = np.diff(offsets)
    out[offsets[1:][lengths > 0] - 1] = BUCKETS
    out[offsets[1:][lengths > 1] - 2] = BUCKETS
    return out


def gram_shares(texts: pa.Array, fold: np.ndarray) -> np.ndarray:
    """Rows x buckets: how often each bucket occurs, as a share; zeros for texts under three bytes."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for first_row, offsets, data in text_blocks(texts):
        found = _buckets(offsets, data, fold)
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if b - a > 2:
                out[first_row + i] = np.bincount(found[a : b - 2], minlength=BUCKETS) / (b - a - 2)
    return out


def gram_means(texts: pa.Array, fold: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Rows x columns of ``table`` (buckets x columns): the average over each text's triples, without building shares."""
    parts = [np.zeros((0, table.shape[1]))]
    padded = np.concatenate([table, np.zeros((1, table.shape[1]))]).astype(np.float32)
    for _, offsets, data in text_blocks(texts):
        lengths, found = np.diff(offsets), _buckets(offsets, data, fold)
        out = np.zeros((len(lengths), table.shape[1]))
        some = lengths > 2
        if some.any():
            filled = offsets[:-1][lengths > 0]
            for k in range(table.shape[1]):
                sums = np.add.reduceat(padded[:, k][found], filled, dtype=np.float64)
                out[lengths > 0, k] = sums
            out[some] /= (lengths[some] - 2)[:, None]
        parts.append(out)
    return np.concatenate(parts)


def one_table(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> pa.Table:
    """All batches of a task as one table with one chunk a column, also when there are none."""
    table = pa.Table.from_batches(batches, schema)
    return pa.table([pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in table.columns], schema=schema)
