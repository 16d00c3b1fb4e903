import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    result = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "token_ids", "n_tokens"} <= set(result.columns)
    assert 0 < result.count() < rows


def test_rows_without_or_with_a_shared_doc_id(spark, data_root):
    folder = f"{data_root}/sf0.001"
    leaked = spark.read.parquet(f"{folder}/benchmark.parquet").head().text
    new = lambda name, n: " ".join(f"{name}{i * i}" for i in range(n))
    shared = new("shared", 60)
    rows = [(1, f"{new('a', 90)} {shared}")] + [(2, new("b", 80))] * 3 + [(2, new("c", 80)), (None, new("d", 80)), (None, new("d", 80)), (None, f"{new('e', 90)} {shared}"), (None, leaked), (3, leaked + " " + new("f", 9)), (3, new("g", 80))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, folder)
    expected = [(1, rows[0][1]), (2, new("b", 80)), (2, new("c", 80)), (3, new("g", 80)), (None, new("d", 80)), (None, new("e", 90))]
    got = [(r.doc_id, r.text.strip()) for r in docs.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_extra_columns_and_no_n_chars(spark):
    text = " ".join(f"w{i * i}" for i in range(80))
    names = ["row_key", "row", "shared_id", "count", "others", "component_id", "span"]
    docs = spark.createDataFrame([(1, text, *names), (1, text + " end", *names), (2, text, *names), (3, "short", *names)], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    cut = corpus_pipeline.cut_repeats(spark, docs, "")
    assert cut.columns == docs.columns and sorted(r.doc_id for r in cut.collect()) in ([1, 1, 3], [1, 3])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and [tuple(r)[2:] for r in kept.collect()] == [tuple(names)] * 2
