import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlens.llm import bpe

PATH = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
ODD = [None, "", "  ", "I'm he'LL they're", "x<|endoftext|>y", "a" * 3000, "漢字 한국어 😀👍🏽", "a \u0085b\x1c c", "12３½", "é ̀\x00"]


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(PATH.read_text())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(PATH))


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60))
def test_same_ids_as_the_tokenizers_library(codec, library, text):
    assert codec.encode([text])[0] == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)


def test_whole_texts_come_back(spark, library):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for tokens in (bpe.decode(bpe.encode(docs, PATH), PATH), bpe.round_trip(docs, PATH)):
        got = {r.doc_id: r for r in tokens.collect()}
        for i, text in enumerate(ODD):
            assert got[i].text == (text or "")
            assert got[i].token_ids == library.encode(text or "", add_special_tokens=False).ids


def test_forgetting_pieces_changes_nothing(codec, monkeypatch):
    texts = [f"some words {i} and {i * i}" for i in range(50)]
    expected = codec.encode(texts)
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 500)
    assert [codec.encode([t])[0] for t in texts] == expected and codec.known_bytes < 5000


def test_added_tokens_can_be_plain_text(spark):
    docs = spark.createDataFrame([(1, "x<|endoftext|>y")], "doc_id long, text string")
    assert 50256 in bpe.encode(docs, PATH).head().token_ids
    assert 50256 not in bpe.encode(docs, PATH, added_tokens=False).head().token_ids
