"""Toxic documents by a string-kernel support vector machine.

Two strings are similar if they share letter triples in order, also with other
letters between them; triples with gaps count less. An insult with inserted
letters or signs, or glued to other syllables, therefore stays close to the
plain one. The kernel compares short stretches of letters with landmark strings
(Nyström), and a linear support vector machine is trained on these
similarities. As a document's label doesn't say where the insult is, its
highest-scoring stretch stands for it, chosen anew in every round of training.

A trained machine is a sum over landmarks of weights times shared triples, so
it folds into one weight per triple. Scoring whole texts is then a table lookup
per letter and gap.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text_arrays import IS_SPACE, text_blocks

#: Distances of a triple's second and third letter from its first.
TRIPLES = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
DECAY = 0.7
STRETCH = 4  # triples start in so many neighbouring letters, which with the widest triple span eight
LANDMARK_LETTERS = (4, 5, 6, 7, 8)
TYPICAL_RATIO = np.log(8)
TRAINING_ROWS, LANDMARKS, CANDIDATES, ROUNDS = 1500, 240, 1000, 8
CLEAN_STRETCHES, SUSPECT_STRETCHES = 2000, 6000
SCORED_LETTERS = 1 << 20
_CODES = 32


def _letter_codes() -> np.ndarray:
    """1-26 for a-z in either case, 27-31 for the last byte of other letters, 0 for what is skipped."""
    codes = np.zeros(256, np.int32)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:192] = 27 + np.arange(64) % 5
    return codes


LETTER_CODES = _letter_codes()


@dataclass
class Letters:
    """Letters of a block without signs and digits: code, end of the word it is in, and first letter of each row."""

    codes: np.ndarray
    word_end: np.ndarray
    first: np.ndarray


def letters(offsets: np.ndarray, data: np.ndarray) -> Letters:
    """Runs of single letters with blanks between them count as one word."""
    codes = LETTER_CODES[data]
    at = np.flatnonzero(codes)
    first = np.searchsorted(at, offsets)
    if not len(at):
        return Letters(codes[:0], at, first)
    blanks = np.cumsum(IS_SPACE[data], dtype=np.int64)[at]
    starts = np.concatenate([[True], blanks[1:] != blanks[:-1]])
    starts[first[:-1][np.diff(first) > 0]] = True
    heads = np.flatnonzero(starts)
    single = np.diff(np.concatenate([heads, [len(at)]])) == 1
    joined = np.concatenate([[False], single[1:] & single[:-1]]) & ~np.isin(heads, first)
    heads = heads[~joined]
    ends = np.concatenate([heads[1:], [len(at)]])
    return Letters(codes[at], np.repeat(ends, ends - heads), first)


def all_letters(texts: pa.Array) -> Letters:
    """The letters of all texts in one piece."""
    parts = [letters(offsets, data) for _, offsets, data in text_blocks(texts)]
    before = np.cumsum([0, *(len(p.codes) for p in parts)])
    ends = [(p.word_end + n).astype(np.int32) for p, n in zip(parts, before)]
    first = [p.first[:-1] + n for p, n in zip(parts, before)]
    return Letters(np.concatenate([p.codes for p in parts]), np.concatenate(ends), np.concatenate([*first, before[-1:]]))


def _triples(found: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each kind of gap: the letters where a triple starts, its number and its weight."""
    c, place = found.codes, np.arange(len(found.codes))
    for second, third in TRIPLES:
        n = max(0, len(c) - third)
        whole = place[:n] + third < found.word_end[:n]
        yield whole, (c[:n] << 10) | (c[second : second + n] << 5) | c[third : third + n], DECAY ** (third - 2)


def stretch_scores(found: Letters, weights: np.ndarray) -> np.ndarray:
    """Sum of the triples' weights in the stretch that starts at each letter."""
    own = np.zeros(len(found.codes) + 1)
    for whole, number, factor in _triples(found):
        own[1 : len(whole) + 1] += np.where(whole, weights[number], 0) * factor
    sums = np.cumsum(own)
    at = np.arange(len(found.codes))
    return sums[np.minimum(at + STRETCH, found.word_end)] - sums[at]


def row_maxima(found: Letters, scores: np.ndarray, empty: float) -> np.ndarray:
    out = np.full(len(found.first) - 1, empty)
    some = np.diff(found.first) > 0
    if some.any():
        out[some] = np.maximum.reduceat(scores, found.first[:-1][some])
    return out


def triple_vectors(strings: list[np.ndarray]) -> np.ndarray:
    """Kernel features of short letter strings, scaled to length 1: one column per triple."""
    out = np.zeros((len(strings), _CODES**3), np.float32)
    for i, s in enumerate(strings):
        for whole, number, factor in _triples(Letters(s, np.full(len(s), len(s)), np.array([0, len(s)]))):
            np.add.at(out[i], number[whole], factor)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class ToxicityModel:
    """Weight of each letter triple, and slope and offset that turn a text's best stretch into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, column: pa.Array) -> np.ndarray:
        parts = [np.zeros(0)]
        for _, offsets, data in text_blocks(column):
            found = letters(offsets, data)
            parts.append(row_maxima(found, stretch_scores(found, self.weights), 0.0))
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate(parts) + self.offset, -30, 30)))


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a sorted array has a value for the first time."""
    return np.diff(values, prepend=values[:1] - 1) != 0


def _landmarks(found: Letters, toxic: np.ndarray, count: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Strings typical of toxic documents, then common ones of clean documents; and where the first stand in toxic ones."""
    row = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(found.first))
    picked, places = [], [np.zeros(0, np.int64)]

    def strings_at(at: np.ndarray, length: int) -> np.ndarray:
        code = np.zeros(len(at), np.int64)
        for k in range(length):
            code *= _CODES
            code += found.codes[at + k]
        return code

    for length in LANDMARK_LETTERS:
        at = np.flatnonzero(np.arange(length, len(found.codes) + length, dtype=np.int32) <= found.word_end).astype(np.int32)
        pairs = strings_at(at, length)
        pairs *= len(toxic)
        pairs += row[at]
        pairs.sort()
        pairs = pairs[_changes(pairs)]
        seen = (pairs % len(toxic)).astype(np.int32)
        pairs //= len(toxic)
        heads = _changes(pairs)
        strings, where = pairs[heads], np.cumsum(heads, dtype=np.int32) - 1
        del pairs, heads
        bad, good = (np.bincount(where, label[seen], len(strings)) for label in (toxic, ~toxic))
        excess = bad * np.log((bad + 0.5) / (good * toxic.sum() / (~toxic).sum() + 0.5))
        likely = np.argsort(-excess, kind="stable")[:CANDIDATES]
        place = np.full(len(strings), -1)
        place[likely] = np.arange(len(likely))
        has = np.zeros((len(likely), len(toxic)), np.float32)
        kept = toxic[seen] & (place[where] >= 0)
        has[place[where[kept]], seen[kept]] = 1
        # A document counts half for the next string once it has one, so that rare insults get landmarks too.
        left, rate, best = np.ones(len(toxic), np.float32), excess[likely] / np.maximum(bad[likely], 1), []
        for _ in range(min(len(likely), count // len(LANDMARK_LETTERS) * 3 // 4)):
            best.append(int(np.argmax((has @ left) * rate)))
            left *= 1 - has[best[-1]] / 2
            rate[best[-1]] = -np.inf
        common = np.argsort(-good, kind="stable")[: count // len(LANDMARK_LETTERS) // 4]
        typical = strings[[i for i in likely[best] if excess[i] > TYPICAL_RATIO * bad[i] and bad[i] > 2]]
        at = at[toxic[row[at]]]
        places.append(at[np.isin(strings_at(at, length), typical)])
        for chosen in (likely[best], common):
            picked += [np.array([s >> 5 * (length - 1 - k) & 31 for k in range(length)], np.int32) for s in strings[chosen].tolist()]
    return picked, np.concatenate(places)


def _best_stretches(found: Letters, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's highest score and the letter where that stretch starts (-1 in rows without letters), some rows at a time."""
    top, place = np.zeros(len(found.first) - 1), np.full(len(found.first) - 1, -1)
    cuts = np.searchsorted(found.first, np.arange(0, found.first[-1], SCORED_LETTERS))
    for i, j in zip(cuts, [*cuts[1:], len(top)]):
        begin, end = found.first[i], found.first[j]
        part = Letters(found.codes[begin:end], found.word_end[begin:end] - begin, found.first[i : j + 1] - begin)
        scores = stretch_scores(part, weights)
        top[i:j] = row_maxima(part, scores, 0.0)
        row = np.repeat(np.arange(i, j), np.diff(part.first))
        best = np.flatnonzero(scores == top[row])
        row, first = np.unique(row[best], return_index=True)
        place[row] = begin + best[first]
    return top, place


def _svm(x: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 1e-3) -> np.ndarray:
    """Linear support vector machine with squared hinge loss and balanced classes, by accelerated gradient steps."""
    balance = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(balance)[:, None], 2) ** 2 + penalty)
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead + rate * (2 * x.T @ (balance * slack * y) - penalty * ahead)
        w, ahead = step, step + k / (k + 3) * (step - w)
    return w[:-1]


def _calibrate(score: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (score, label) with softened labels, by damped Newton steps.

    ``share`` of all labelled texts are toxic, whatever their share here.
    """
    n1, n0 = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(toxic, share / n1, (1 - share) / n0)
    centre, scale = score.mean(), score.std() + 1e-9
    x = np.stack([(score - centre) / scale, np.ones(len(score))], axis=1)
    ab = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        uphill = x.T @ (weight * (target - p)) - 1e-4 * ab
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), uphill)
        ab += step / max(1, np.abs(step).max())
    return float(ab[0] / scale), float(ab[1] - ab[0] * centre / scale)


def fit(texts: pa.Array, toxic: np.ndarray, share: float | None = None, landmarks: int = LANDMARKS, rounds: int = ROUNDS) -> ToxicityModel:
    """Train on labelled texts, of which ``share`` were toxic before sampling.

    The machine starts from ``SUSPECT_STRETCHES`` places of typical strings in
    toxic texts and ``CLEAN_STRETCHES`` places in clean ones, chosen at random;
    each round adds the highest-scoring stretch of every text. Where only one
    label occurs among texts with letters, every text gets it; without any, 0.
    """
    found = all_letters(texts) if len(texts) else letters(np.zeros(1, np.int64), np.zeros(0, np.uint8))
    labels = toxic[np.diff(found.first) > 0]
    if labels.all() or not labels.any():
        return ToxicityModel(np.zeros(_CODES**3), 0.0, 5.0 if len(labels) and labels.all() else -5.0)
    strings, suspects = _landmarks(found, toxic, landmarks)
    marks = triple_vectors(strings)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    project = marks.T @ (vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])).astype(np.float32)
    row = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(found.first))

    def similarities(at: np.ndarray) -> np.ndarray:
        out, c = np.zeros((len(at), project.shape[1])), found.codes
        for second, third in TRIPLES:
            for start in range(STRETCH):
                inside = at + start + third < found.word_end[at]
                a = at[inside] + start
                out[inside] += DECAY ** (third - 2) * project[(c[a] << 10) | (c[a + second] << 5) | c[a + third]]
        return out

    rng = np.random.default_rng(1)
    clean = rng.choice(np.flatnonzero(~toxic[row]), CLEAN_STRETCHES)
    suspects = np.sort(rng.permutation(suspects)[:SUSPECT_STRETCHES])
    insults = suspects if len(suspects) else rng.choice(np.flatnonzero(toxic[row]), CLEAN_STRETCHES)
    for _ in range(rounds):
        at = np.concatenate([insults, clean])
        weights = project @ _svm(similarities(at), np.repeat([1.0, -1.0], [len(insults), len(clean)]))
        top, best = _best_stretches(found, weights)
        insults = np.concatenate([suspects, best[toxic & (best >= 0)]])
        clean = np.unique(np.concatenate([clean, best[~toxic & (best >= 0)]]))
    slope, offset = _calibrate(top, toxic, toxic.mean() if share is None else share)
    return ToxicityModel(weights, slope, offset)


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows_per_label`` documents of each label, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic (0, 1); other values, and labels without a
    document, are ignored. One task gets the chosen texts and trains on them; the
    model, whose size is fixed, goes to the driver.
    """
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("toxic") == v).select("doc_id", "toxic").orderBy(order, "doc_id").limit(rows_per_label) for v in (0, 1)]
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    share = labels.where(F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).head()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.Table.from_batches(batches, pa.schema([("toxic", pa.int32()), ("text", pa.string())])).combine_chunks()
        texts = found.column("text").chunk(0) if found.num_rows else pa.array([], pa.string())
        yield pa.record_batch([pa.array([pickle.dumps(fit(texts, found.column("toxic").to_numpy() == 1, share))])], ["model"])

    trained = rows.repartition(1).mapInArrow(run, "model binary").head()
    return pickle.loads(trained[0]) if trained else fit(pa.array([], pa.string()), np.zeros(0, bool))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a whole text is toxic, from 0 to 1; null and empty texts score like harmless ones."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return run(text)
