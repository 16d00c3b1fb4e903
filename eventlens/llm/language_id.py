"""Language of whole texts.

A text is the average of learned vectors of its hashed letter triples; a linear
softmax turns it into language probabilities. Both are trained together by
stochastic gradient descent. Part of the training rows sets the temperature, so
that a score is the share of right answers to expect, and the score below which
an answer should be rejected.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.hashed_grams import gram_means, gram_shares, one_table

ROWS_PER_LANGUAGE, DIMENSIONS, EPOCHS, WANTED_PRECISION = 1000, 16, 30, 0.99
UNKNOWN = "und"


def _fold() -> np.ndarray:
    """Lower-case letters and all bytes of other scripts stay, anything else is a blank."""
    fold = np.full(256, 32, np.uint8)
    fold[97:123] = fold[65:91] = np.arange(97, 123)
    fold[128:] = np.arange(128, 256)
    return fold


FOLD = _fold()


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """Known languages, each triple's part in each language's logit, and the score below which to reject."""

    languages: list[str]
    table: np.ndarray
    offsets: np.ndarray
    reject_below: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _softmax(gram_means(texts, FOLD, self.table) + self.offsets)


def fit(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Train on labelled texts. Without any rows the model knows no language and answers ``und``."""
    known, label = np.unique(np.array(languages, str), return_inverse=True)
    if not len(known):
        return LanguageModel([UNKNOWN], np.zeros((2**13, 1)), np.zeros(1), 0.0)
    rng = np.random.default_rng(3)
    x = gram_shares(texts, FOLD)
    order = rng.permutation(len(x))
    check, learn = np.split(order, [len(x) // 5])
    vectors = rng.normal(0, 0.1, (x.shape[1], DIMENSIONS)).astype(np.float32)
    softmax, offsets = rng.normal(0, 0.1, (DIMENSIONS, len(known))).astype(np.float32), np.zeros(len(known), np.float32)
    for epoch in range(EPOCHS):
        rate = 1 - epoch / EPOCHS
        for at in range(0, len(learn), 32):
            rows = rng.permutation(learn)[:32] if epoch == 0 else learn[at : at + 32]
            hidden = x[rows] @ vectors
            wrong = _softmax(hidden @ softmax + offsets)
            wrong[np.arange(len(rows)), label[rows]] -= 1
            wrong /= len(rows)
            back = wrong @ softmax.T
            softmax -= rate * hidden.T @ wrong
            offsets -= 0.1 * rate * wrong.sum(0)
            vectors -= 50 * rate * x[rows].T @ back
        rng.shuffle(learn)
    check = check if len(check) else learn
    logits = x[check] @ (vectors @ softmax) + offsets
    own = np.arange(len(check)), label[check]
    scales = np.geomspace(0.1, 10, 41)
    scale = scales[np.argmin([-np.log(_softmax(s * logits)[own] + 1e-12).mean() for s in scales])]
    probability = _softmax(scale * logits)
    best, right = probability.max(1), probability.argmax(1) == label[check]
    ranked = np.argsort(-best)
    precise = np.flatnonzero(np.cumsum(right[ranked]) / np.arange(1, len(ranked) + 1) >= WANTED_PRECISION)
    reject_below = float(best[ranked[precise[-1]]]) if len(precise) else 1.0
    return LanguageModel(known.tolist(), scale * (vectors @ softmax), scale * offsets, reject_below)


def train(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``rows_per_language`` whole texts of each value of ``lang``, chosen by a hash of doc_id.

    Rows without a text or a language are ignored. One task trains on the chosen texts.
    """
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_language).select("doc_id")
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = one_table(batches, pa.schema([("lang", pa.string()), ("text", pa.string())]))
        yield pa.record_batch([pa.array([pickle.dumps(fit(found.column(1).chunk(0), found.column(0).to_pylist()))])], ["model"])

    trained = rows.repartition(1).mapInArrow(run, "model binary").head()
    return pickle.loads(trained[0]) if trained else fit(pa.array([], pa.string()), [])


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of lang, score (0 to 1) and confident (false: the answer should be rejected).

    A text that is null or has no letter is ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double, confident: boolean>")
    def run(texts: pa.Array) -> pa.Array:
        probability = model.probabilities(texts)
        best = probability.max(1)
        names = pa.array(model.languages).take(pa.array(probability.argmax(1)))
        return pa.StructArray.from_arrays([names, pa.array(best), pa.array(best >= model.reject_below)], ["lang", "score", "confident"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("confident"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), run(text)).otherwise(unknown)
