"""Quality of documents without hand-made labels.

Simple heuristics vote good, bad or nothing on every document. How far each can
be trusted is estimated from how they agree (expectation maximisation over the
counts of vote patterns, which cover all documents). The resulting probability
of each pattern labels a training sample for a linear scorer over hashed byte
triples, which then scores every whole text by itself, also where no heuristic
has an opinion.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.hashed_grams import gram_means, gram_shares, one_table
from eventlens.llm.text_arrays import Words, text_blocks, words

SAMPLE_ROWS, EPOCHS = 4000, 60
BAD, GOOD, NO_VOTE = 0, 1, 2
#: Heuristic: (bad from, good up to) of a measured share; in between it doesn't vote.
LIMITS = {
    "signs": (0.10, 0.05),
    "capitals": (0.30, 0.08),
    "repeated_words": (0.20, 0.05),
    "word_variety_missing": (0.35, 0.20),
    "odd_word_lengths": (0.45, 0.30),
    "free_signs": (0.15, 0.02),
}
NEIGHBOURS = 3
#: Word variety is measured in stretches of this many words at most, so that long texts are judged like short ones.
STRETCH_WORDS = 100
#: Shares of bad and good votes expected on good and on bad documents; they weigh as much as this many documents.
EXPECTED_OF_GOOD, EXPECTED_OF_BAD, EXPECTED_DOCS = np.array([0.02, 0.98]), np.array([0.4, 0.6]), 100
#: Votes that find nothing wrong partly repeat each other, so each counts for less than an accusation.
WEIGHT_OF_GOOD_VOTE = 1 / 3


def _flags(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)], np.float32)


IS_SIGN = _flags(lambda b: b < 128 and b > 32 and not chr(b).isalnum() and chr(b) not in ".,;:'-")
IS_CAPITAL = _flags(lambda b: 65 <= b < 91)
FOLD = np.arange(256, dtype=np.uint8)


def repeated_words(texts: pa.Array) -> np.ndarray:
    """Share of words that also stand among the few words before them."""
    parts = [np.zeros(0)]
    for _, offsets, data in text_blocks(texts):
        found = words(offsets, data)
        again = np.zeros(len(found.hashes), bool)
        rows = found.rows
        for k in range(1, NEIGHBOURS + 1):
            again[k:] |= (found.hashes[k:] == found.hashes[:-k]) & (rows[k:] == rows[:-k])
        parts.append(np.bincount(rows, again, len(offsets) - 1) / np.maximum(np.diff(found.first), 1))
    return np.concatenate(parts)


def words_said_before(found: Words) -> np.ndarray:
    """Share of each row's words that also stand earlier in their stretch; a row is cut into stretches of about equal length."""
    count, rows = np.diff(found.first), found.rows
    place = np.arange(len(rows)) - found.first[rows]
    stretch = (place * -(-count[rows] // STRETCH_WORDS)) // np.maximum(count[rows], 1)
    order = np.lexsort((found.hashes, stretch, rows))
    same = [part[order][1:] == part[order][:-1] for part in (found.hashes, stretch, rows)]
    return np.bincount(rows[order][1:], same[0] & same[1] & same[2], len(count)) / np.maximum(count, 1)


def votes(texts: pa.Array) -> np.ndarray:
    """Rows x heuristics: ``BAD``, ``GOOD`` or ``NO_VOTE``; texts without words get no votes."""
    parts = [np.zeros((0, len(LIMITS)), np.int64)]
    repeated, first_row = repeated_words(texts), 0
    for _, offsets, data in text_blocks(texts):
        found, n = words(offsets, data), len(offsets) - 1
        count, rows = np.diff(found.first), found.rows
        sums = [np.diff(np.concatenate([[0], np.cumsum(flag[data], dtype=np.float64)])[offsets]) for flag in (IS_SIGN, IS_CAPITAL)]
        size = np.maximum(np.diff(offsets), 1)
        ends = np.minimum(np.append(found.starts[1:], len(data))[: len(found.starts)], offsets[1:][rows])
        length = ends - found.starts - 1
        per_word = lambda flag: np.bincount(rows, flag, n) / np.maximum(count, 1)
        free = per_word((length <= 1) & (IS_SIGN[data[found.starts]] > 0)) if len(rows) else np.zeros(n)
        measured = {
            "signs": sums[0] / size,
            "capitals": sums[1] / size,
            "repeated_words": repeated[first_row : first_row + n],
            "word_variety_missing": words_said_before(found),
            "odd_word_lengths": per_word((length < 2) | (length > 14)) if len(rows) else np.zeros(n),
            "free_signs": free,
        }
        columns = [np.where(measured[k] >= bad, BAD, np.where(measured[k] <= good, GOOD, NO_VOTE)) for k, (bad, good) in LIMITS.items()]
        parts.append(np.where((count > 0)[:, None], np.stack(columns, axis=1), NO_VOTE))
        first_row += n
    return np.concatenate(parts)


def pattern_number(found: np.ndarray) -> np.ndarray:
    return found @ 3 ** np.arange(found.shape[1])


def trust(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Probability of good for each pattern of votes, from how often each occurs.

    Each heuristic has its own rate of accusations among its votes on good and
    on bad documents; the rounds estimate those rates and the quality of the
    accused documents in turn. One that accuses many documents alone loses its
    trust. Documents that no heuristic accuses stay good, those without any
    vote undecided.
    """
    patterns = np.array(sorted(counts), np.int64)
    number = np.array([counts[p] for p in patterns.tolist()], np.float64)
    vote = patterns[:, None] // 3 ** np.arange(len(LIMITS)) % 3
    accusers = (vote == BAD).sum(1)
    not_accused = np.where((vote == GOOD).any(1), 0.99, 0.5)
    good = np.choose(np.minimum(accusers, 2), [not_accused, 0.5, 0.02])
    weight = np.array([1, WEIGHT_OF_GOOD_VOTE, 0])
    for _ in range(rounds):
        share = ((number * good).sum() + 0.9 * EXPECTED_DOCS) / (number.sum() + EXPECTED_DOCS)
        log_odds = np.full(len(patterns), np.log(share / (1 - share)))
        for k in range(len(LIMITS)):
            of_good, of_bad = (np.bincount(vote[:, k], number * p, 3)[:2] + EXPECTED_DOCS * expected for p, expected in ((good, EXPECTED_OF_GOOD), (1 - good, EXPECTED_OF_BAD)))
            evidence = np.log(of_good / of_good.sum()) - np.log(of_bad / of_bad.sum())
            log_odds += (np.append(evidence, 0) * weight)[vote[:, k]]
        good = np.where(accusers == 0, not_accused, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30))))
    return dict(zip(patterns.tolist(), good.tolist()))


@dataclass
class QualityModel:
    """Weight of each byte triple, of the share of repeated words, and the offset."""

    table: np.ndarray
    repeats: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        value = gram_means(texts, FOLD, self.table)[:, 0] + self.repeats * repeated_words(texts) + self.offset
        return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def fit(texts: pa.Array, good: np.ndarray) -> QualityModel:
    """Logistic scorer of texts with a probability of being good each; without texts, everything scores 0.5."""
    grams, repeats = gram_shares(texts, FOLD), repeated_words(texts)
    weights, by_repeats, offset = np.zeros(grams.shape[1], np.float32), 0.0, 0.0
    rng = np.random.default_rng(4)
    for epoch in range(EPOCHS):
        order = rng.permutation(len(grams))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            miss = good[rows] - 1 / (1 + np.exp(-(grams[rows] @ weights + by_repeats * repeats[rows] + offset)))
            rate = (1 - epoch / EPOCHS) / len(rows)
            weights += 200 * rate * (miss @ grams[rows]).astype(np.float32)
            by_repeats += 5 * rate * float(miss @ repeats[rows])
            offset += 0.5 * rate * float(miss.sum())
    return QualityModel(weights[:, None], by_repeats, offset)


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Votes on all documents, then a scorer fitted on at most ``sample_rows`` of them, chosen by a hash of doc_id."""

    @F.arrow_udf("long")
    def pattern(texts: pa.Array) -> pa.Array:
        return pa.array(pattern_number(votes(texts)))

    counts = docs.where("text is not null").select(pattern(F.col("text")).alias("pattern")).groupBy("pattern").count()
    good = trust({r["pattern"]: r["count"] for r in counts.collect()})
    chosen = docs.where("text is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = one_table(batches, pa.schema([("text", pa.string())])).column(0).chunk(0)
        label = np.array([good[p] for p in pattern_number(votes(texts)).tolist()])
        yield pa.record_batch([pa.array([pickle.dumps(fit(texts, label))])], ["model"])

    trained = rows.repartition(1).mapInArrow(run, "model binary").head()
    return pickle.loads(trained[0]) if trained else fit(pa.array([], pa.string()), np.zeros(0))


def quality(text: Column, model: QualityModel) -> Column:
    """The probability that a whole text is good prose, from 0 to 1; null and empty texts have 0."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return F.when(F.length(F.trim(text)) > 0, run(text)).otherwise(0.0)
