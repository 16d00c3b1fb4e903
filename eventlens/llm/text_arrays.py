"""Words of whole text columns as numpy arrays, without a Python loop per word.

A block is a run of rows whose UTF-8 bytes lie one after another in a byte
array. Word hashes are polynomial in random per-byte values, so equal words
have equal hashes wherever they stand, and hashes of word sequences follow
from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 20


def byte_set(members: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(members)] = True
    return flags


IS_SPACE = byte_set(WHITE_SPACE)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def lower_ascii(values: np.ndarray) -> np.ndarray:
    """A table per byte in which A-Z have the entries of a-z."""
    out = values.copy()
    out[65:91] = values[97:123]
    return out


class _Powers:
    """Powers of an odd number modulo 2^64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64))]) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(0x9E3779B97F4A7C15), _Powers(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole rows: (first row, byte offset of each row and the end, bytes).

    A null counts as an empty text. A row longer than ``block_bytes`` is a block of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


@dataclass
class Words:
    """Words of a block: start byte of each, hash of each, and per row the number of its first word (and the end)."""

    starts: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(offsets: np.ndarray, data: np.ndarray, separators: np.ndarray = IS_SPACE, fold_case: bool = False) -> Words:
    """Maximal runs of bytes that are no separators; a row's end also ends a word."""
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(starts, np.zeros(0, np.uint64), first)
    values = lower_ascii(_BYTE_VALUES) if fold_case else _BYTE_VALUES.copy()
    values[separators] = 0
    up, down = _BYTE_POWERS.upto(len(data))
    hashes = np.add.reduceat(values[data] * up, starts) * down[starts]
    return Words(starts, mix(hashes), first)


def sequence_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums from which ``sequence_hash`` takes the hash of any run of words."""
    up, _ = _WORD_POWERS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return sums


def sequence_hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from ``begin`` to before ``end``; equal for equal sequences anywhere."""
    _, down = _WORD_POWERS.upto(len(sums))
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))
