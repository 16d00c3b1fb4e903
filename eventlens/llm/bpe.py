"""Byte-level BPE: texts to token ids and back.

A text is split into pieces (words with their leading blank, numbers, runs of
signs); within each piece the neighbouring pair of lowest rank merges first,
the leftmost of equal ones. A segment tree over the pairs' ranks holds that
pair at its root; a merge changes three leaves and the nodes above them. Many
pieces of similar length are merged side by side as rows of one array, and each
worker remembers pieces that it has met, within a fixed amount of memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from eventlens.llm.text_arrays import text_blocks

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
REMEMBERED_BYTES, OBJECT_BYTES = 64 << 20, 180  # the second: what Python needs for a remembered piece besides its text and ids
NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: itself, or the next free one from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairCodec:
    """Vocabulary and merges of a tokenizer file (JSON, byte-level BPE without a normalizer)."""

    def __init__(self, tokenizer_json: str, added_tokens: bool = True):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"] if added_tokens}
        self.first_ids = np.array([vocabulary[x] for x in letters], np.int64)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        keys = np.array([self._pair(vocabulary[a], vocabulary[b]) for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        tokens = {i: bytes(byte_of[x] for x in token) for token, i in vocabulary.items()} | {i: t.encode() for t, i in self.added.items()}
        by_id = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_ends = np.cumsum([len(t) for t in by_id])
        self.token_lengths = np.array([len(t) for t in by_id])
        self.token_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    @staticmethod
    def _pair(a, b):
        return a * (1 << 20) + b

    @cached_property
    def _splitter(self) -> regex.Pattern | None:
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = self._pair(a, b)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], -1)

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids (int32, packed) of pieces; all are merged at once, each row with its own tree."""
        count, lengths = len(pieces), np.array([len(p) for p in pieces])
        width = 1 << int(lengths.max() - 1).bit_length()
        rows = np.repeat(np.arange(count), lengths)
        columns = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        ids = np.full((count, width + 2), -1, np.int64)  # column 0 and the one behind the last are empty
        ids[rows, columns + 1] = self.first_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = (np.tile(np.arange(width + 2) + step, (count, 1)) for step in (1, -1))
        tree = np.full((count, 2 * width), NO_PAIR)

        def leaf(row: np.ndarray, at: np.ndarray) -> np.ndarray:
            """Rank and place of the pair that starts at a symbol."""
            a, b = ids[row, at], ids[row, after[row, at]]
            rank = self._rank(a, b)
            return np.where((a >= 0) & (b >= 0) & (rank >= 0), rank * (width + 2) + at, NO_PAIR)

        inner = columns + 1 < lengths[rows]
        tree[rows[inner], width + columns[inner]] = leaf(rows[inner], columns[inner] + 1)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] != NO_PAIR) if width > 1 else np.zeros(0, np.int64)
        while len(row):
            rank, left = np.divmod(tree[row, 1], width + 2)
            right = after[row, left]
            beyond = after[row, right]
            ids[row, left], ids[row, right] = self.merged[rank], -1
            after[row, left], before[row, beyond] = beyond, left
            previous = before[row, left]
            some = previous > 0
            places = np.concatenate([left, right, previous[some]])
            in_row = np.concatenate([row, row, row[some]])
            values = np.concatenate([leaf(row, left), np.full(len(row), NO_PAIR), leaf(row[some], previous[some])])
            node = width + places - 1
            tree[in_row, node] = values
            while node[0] > 1:
                node = node // 2
                tree[in_row, node] = np.minimum(tree[in_row, 2 * node], tree[in_row, 2 * node + 1])
            row = row[tree[row, 1] != NO_PAIR]
        alive = ids >= 0
        packed = ids[alive].astype("<i4").tobytes()
        ends = np.cumsum(alive.sum(1)) * 4
        return [packed[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces and remember them; those of similar length go together."""
        by_width: dict[int, list[str]] = {}
        for p in pieces:
            by_width.setdefault((len(p.encode()) - 1).bit_length(), []).append(p)
        for width, group in by_width.items():
            step = max(1, (1 << 17) >> width)
            for at in range(0, len(group), step):
                part = group[at : at + step]
                found = self._merge([p.encode() for p in part])
                self.known.update(zip(part, found))
                self.known_bytes += sum(map(len, part)) + sum(map(len, found)) + OBJECT_BYTES * len(part)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed int32 ids of each text; an added token's own string in a text has its id."""
        split = []
        for text in texts:
            parts = self._splitter.split(text) if self._splitter and any(t in text for t in self.added) else [text]
            split.append([p for i, part in enumerate(parts) for p in ([part] if i % 2 else PIECES.findall(part))])
        if self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes = {}, 0
        if not self.known:
            self.known.update({t: np.array([i], "<i4").tobytes() for t, i in self.added.items()})
        self._learn([p for p in set().union(*split) if p not in self.known])
        known = self.known
        return [b"".join([known[p] for p in pieces]) for pieces in split]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of id sequences that lie one after another; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.token_lengths[ids]
        ends = np.cumsum(lengths)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.token_ends[ids] - ends, lengths)
        joined = self.token_bytes[source].tobytes()
        cuts = np.concatenate([[0], ends])[offsets]
        return [joined[i:j].decode("utf-8", "replace") for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def _encoded(codec: BytePairCodec, batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """doc_id, where each text's ids begin (and the end), and ids of (doc_id, text), some texts at a time."""
    for row, offsets, _ in text_blocks(batch.column(1)):
        part = batch.slice(row, len(offsets) - 1)
        found = codec.encode([t or "" for t in part.column(1).to_pylist()])
        yield part.column(0), np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32), np.frombuffer(b"".join(found), "<i4")


def encode(docs: DataFrame, tokenizer_path: str | Path, added_tokens: bool = True) -> DataFrame:
    """(doc_id, token_ids array<int>) of each whole text; ``tokenizer_path`` is a file that the driver can open.

    No special tokens are added, nothing is cut or padded. The string of a
    special token in a text has its id, or, without ``added_tokens``, is text
    like any other. A null or empty
    text has no tokens. Repeated rows stay; no rows give no rows. Other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(shared.value, added_tokens)
        for batch in batches:
            for doc_id, ends, ids in _encoded(codec, batch):
                yield pa.record_batch([doc_id, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """(doc_id, token_ids, text) of encoded rows; no ids, or null, give an empty text. Unknown ids raise an error."""
    shared = tokens.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lengths = pa.compute.fill_null(pa.compute.list_value_length(part.column(1)), 0).to_numpy()
                ids = part.column(1).flatten().to_numpy()
                texts = codec.decode(ids, np.concatenate([[0], np.cumsum(lengths)]))
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """(doc_id, token_ids, text): each text encoded as by ``encode`` and decoded again as by ``decode``, by one codec a task."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(shared.value)
        for batch in batches:
            for doc_id, ends, ids in _encoded(codec, batch):
                texts = pa.array(codec.decode(ids, ends), pa.string())
                yield pa.record_batch([doc_id, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), texts], ["doc_id", "token_ids", "text"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>, text string")
