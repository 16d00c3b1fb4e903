import random

from eventlens.llm.decontamination import find_leaks


def test_exact_and_reworded_items_are_found(spark):
    random.seed(4)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "rt", "s", "x")]
    text = lambda n: random.choices(vocabulary, k=n)
    items = [text(n) for n in (14, 24, 40, 60, 25, 33)]
    docs, leaked = [(0, None), (1, ""), (2, "..."), *((i, " ".join(text(random.randrange(20, 400)))) for i in range(3, 60))], set()
    for number, item in enumerate(items):
        reworded = [random.choice(vocabulary) if k % 7 == 3 else w for k, w in enumerate(item)]
        for words in (item, [w.upper() + "," for w in item], reworded):
            around = text(200)
            leaked.add((len(docs), number))
            docs.append((len(docs), " ".join([*around[:77], *words, *around[77:]])))
    benchmark = [(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, ""), (92, "?!")]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(*tables).collect()} == leaked
    assert {(r.doc_id, r.item_id) for r in find_leaks(*tables, items_at_once=3).collect()} == leaked


def test_exact_copies_of_short_items_in_a_large_benchmark(spark):
    random.seed(6)
    vocabulary = [f"{a}{b}{c}{d}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "rt", "s", "x") for d in ("", "a", "el", "o")]
    text = lambda n: random.choices(vocabulary, k=n)
    lengths = (5, 8, 10, 14, 18, 23, 40)
    items = [text(lengths[i % len(lengths)]) for i in range(3000)]
    docs = []
    for i in range(350):
        around, at = text(150), random.randrange(150)
        docs.append((i, " ".join([*around[:at], *items[i], *around[at:]])))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    missed = [len(items[i]) for i in range(350) if (i, i) not in found]
    assert not missed


def test_documents_without_doc_id(spark):
    docs = spark.createDataFrame([(None, "one two three four five six"), (1, "seven")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "one two three four five six")], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, items).collect()] == [(None, 5, 1.0)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert find_leaks(docs, items).collect() == []
    assert find_leaks(spark.createDataFrame([(1, "a b c")], docs.schema), items.limit(0)).collect() == []
