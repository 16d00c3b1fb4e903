import random

from eventlens.llm.token_files import count_tokens, write_token_files


def test_blocks_of_any_size_give_the_same_counts(spark, tmp_path):
    random.seed(3)
    lengths = [0, 0, 1, 300, 7, 0, *(random.randrange(40) for _ in range(200))]
    rows = [(i, [random.randrange(9) for _ in range(n)]) for i, n in enumerate(lengths)]
    written = write_token_files(spark.createDataFrame(rows, "doc_id long, token_ids array<int>").repartition(3), str(tmp_path), 9).cache()
    for block in (1, 5, 64, 1 << 20):
        counted = written.join(count_tokens(written, 9, block), ["file", "number"])
        assert {r.doc_id: r.n_tokens for r in counted.collect()} == dict(enumerate(lengths))


def test_tokens_behind_the_last_separator_are_a_document(spark, tmp_path):
    file = tmp_path / "open.tokens"
    file.write_bytes(b"".join(x.to_bytes(2, "little") for x in [5, 9, 9, 5, 5]))
    files = spark.createDataFrame([(str(file), 10)], "file string, n_bytes long")
    for block in (1, 2, 3, 100):
        assert {r.number: r.n_tokens for r in count_tokens(files, 9, block).collect()} == {0: 1, 1: 0, 2: 2}
