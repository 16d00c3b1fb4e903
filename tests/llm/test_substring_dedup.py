import random
import re

from eventlens.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts: dict[int, str | None], window: int) -> dict[int, list[str]]:
    """Kept words, window by window."""
    found = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(found):
        for k in range(len(found[i]) - window + 1):
            first.setdefault(tuple(found[i][k : k + window]), i)
    kept = {}
    for i, w in found.items():
        gone = {k + d for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for d in range(window)}
        kept[i] = [x for k, x in enumerate(w) if k not in gone]
    return kept


def test_equals_window_by_window_removal(spark):
    random.seed(2)
    passages = [[random.choice("abcdefgh") + str(random.randrange(40)) for _ in range(n)] for n in (9, 12, 20, 33, 60)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "same " * 80, 5: "same " * 81}
    for i in range(6, 120):
        parts = []
        for _ in range(random.randrange(1, 5)):
            p = random.choice(passages)
            parts += p[random.randrange(5) : len(p) - random.randrange(4)] + [f"é{random.randrange(10**6)}" for _ in range(random.randrange(12))]
        texts[i * 3 % 1000] = random.choice([" ", "\n", " \t "]).join(parts)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, span int")
    got = {r.doc_id: r for r in remove_repeats(docs, window_words=12, seed_words=4).collect()}
    expected = plain(texts, 12)
    assert {i: WORD.findall(r.text or "") for i, r in got.items()} == expected
    assert all(got[i].n_words - got[i].n_removed == len(expected[i]) for i in texts)
    assert sum(r.n_removed for r in got.values()) > 1000
    assert all(r.text == texts[i] for i, r in got.items() if not r.n_removed)


def test_passage_repeated_with_equal_surroundings(spark):
    random.seed(3)
    texts, new = {}, lambda n: [f"w{random.randrange(10**9)}" for _ in range(n)]
    for i in range(0, 60, 2):
        shared, before, after = new(20), new(15), new(15)
        texts[i] = " ".join([*new(15), *shared, *new(15)])
        texts[i + 1] = " ".join([*before, *shared, *after] * 3)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: WORD.findall(r.text) for r in remove_repeats(docs, window_words=12, seed_words=4).collect()}
    assert got == plain(texts, 12)


def test_rows_without_doc_id_come_last(spark):
    shared, own = (" ".join(f"{name}{i}" for i in range(20)) for name in "ab")
    docs = spark.createDataFrame([(None, f"{shared} x"), (None, f"{own} y"), (None, f"{own} y"), (7, shared)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text.strip()) for r in remove_repeats(docs, window_words=12, seed_words=4).collect())
    assert got == [("7", shared), ("None", ""), ("None", f"{own} y"), ("None", "x")]


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
