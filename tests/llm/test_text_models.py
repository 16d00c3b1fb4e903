"""Held-out results of the trained models, and defined results for odd texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm import language_id, quality, toxicity

ODD = "select * from values (1L, null), (2L, ''), (3L, '  '), (4L, '12 !?'), (5L, 'a') as t(doc_id, text)"


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")


@pytest.fixture(scope="module")
def labels(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def test_language(spark, docs):
    model = language_id.train(docs.where(~held_out()))
    right = docs.where(held_out() & F.col("lang").isNotNull()).select((language_id.language(F.col("text"), model)["lang"] == F.col("lang")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).head()[0] > 0.98
    odd = [r[0].lang for r in spark.sql(ODD).orderBy("doc_id").select(language_id.language(F.col("text"), model)).collect()]
    assert odd[:4] == ["und"] * 4 and odd[4] in model.languages


def test_toxicity(spark, docs, labels):
    model = toxicity.train(docs, labels.where(~held_out()))
    rows = docs.join(labels.where(held_out()), "doc_id").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    toxic, clean = ([r.score for r in rows if r.toxic == v] for v in (1, 0))
    assert sum(a > b for a in toxic for b in clean) > 0.9 * len(toxic) * len(clean)
    assert sum(s >= 0.5 for s in clean) < 0.03 * len(clean)
    # Made-up sentences with an insult, plain and disguised.
    said = spark.createDataFrame([("you are an idiot",), ("you i.d.i.o.t",), ("what an i d i o t he is",), ("a nice day with friends",)], "text string")
    scores = [r[0] for r in said.select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert min(scores[:3]) > 0.5 > scores[3]
    assert all(0 <= r[0] < 0.5 for r in spark.sql(ODD).select(toxicity.toxicity(F.col("text"), model)).collect())


def test_quality_without_labels(spark, docs, labels):
    model = quality.train(docs)
    rows = docs.join(labels, "doc_id").where("text is not null").select("quality", (quality.quality(F.col("text"), model) >= 0.5).alias("kept")).collect()
    good, bad = ([r.kept for r in rows if r.quality == v] for v in (1, 0))
    assert sum(good) > 0.99 * len(good) and sum(bad) < 0.1 * len(bad)
    assert [r[0] for r in spark.sql(ODD).orderBy("doc_id").select(quality.quality(F.col("text"), model)).collect()][:3] == [0, 0, 0]


def test_a_heuristic_that_errs_loses_its_trust():
    # Made-up votes: five heuristics find most bad documents, the second also accuses an eighth of the good ones.
    rng = np.random.default_rng(5)
    good = rng.random(20000) < 0.9
    accused = rng.random((20000, len(quality.LIMITS))) < np.where(good[:, None], 0.001, 0.6)
    accused[:, 1] |= rng.random(20000) < 0.125
    patterns, counts = np.unique(quality.pattern_number(np.where(accused, quality.BAD, quality.GOOD)), return_counts=True)
    trusted = quality.trust(dict(zip(patterns.tolist(), counts.tolist())))
    by = lambda *accusers: trusted[int(quality.pattern_number(np.array([[quality.BAD if k in accusers else quality.GOOD for k in range(len(quality.LIMITS))]]))[0])]
    assert by(1) > 0.5 > by(0, 2) and by(1) > by(0) and by(0, 1) > by(0, 2)


def test_long_repetitive_texts_are_judged_like_short_ones():
    line, names = "the same old line of nine words once more ", list(quality.LIMITS)
    prose = " ".join(f"word{i * i % 7919}" for i in range(5000))
    found = quality.votes(pa.array([line * 20, line * 2000, prose, "", None]))[:, names.index("word_variety_missing")]
    assert found.tolist() == [quality.BAD, quality.BAD, quality.GOOD, quality.NO_VOTE, quality.NO_VOTE]


def test_training_without_rows(spark):
    none, label = spark.createDataFrame([], "doc_id long, text string, lang string"), spark.createDataFrame([], "doc_id long, toxic int")
    odd = spark.sql(ODD)
    assert odd.select(language_id.language(F.col("text"), language_id.train(none))).count() == 5
    assert odd.select(toxicity.toxicity(F.col("text"), toxicity.train(none, label))).count() == 5
    assert odd.select(quality.quality(F.col("text"), quality.train(none))).count() == 5
