"""Piece encoding against the sentencepiece library, on texts that the tests make up."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from jsonsieve.llm import piece_prefixes
from jsonsieve.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def texts():
    rnd = random.Random(5)
    parts = ["the", "in", "er", "a", "b", "ss", "aaa", " ", "  ", "\n", "\t", "0", "1", "é", "é", "梦", "日本", "😀", "▁", ".,", "²."]
    yield from ["", " ", "▁", "\x00", *(" " * n + x for n in range(40) for x in ("", "x", "0", "梦")), "x" * 5000, " " * 5000, "日本語" * 1000]
    yield from ("".join(rnd.choices(parts, k=rnd.randint(1, 25))) for _ in range(4000))
    yield from ("".join(rnd.choices(alphabet, k=rnd.randint(1, 40))) for alphabet in ("ab", "etaoinshr ", "=-#/* ") for _ in range(1500))


def test_encoding_and_decoding_equal_the_library(model):
    library = SentencePieceProcessor(model_proto=model)
    encoder = piece_prefixes.PrefixEncoder(piece_prefixes.PieceTable.load(model))
    for text in texts():
        ids = [int.from_bytes(x, "little") for x in zip(*[iter(encoder.encode(text))] * 4, strict=True)]
        assert ids == library.encode(text), text
        assert encoder.decode(ids) == library.decode(ids), text


def test_memory_is_bounded(model, monkeypatch):
    monkeypatch.setattr(piece_prefixes, "REMEMBERED", 1000)
    encoder = piece_prefixes.PrefixEncoder(piece_prefixes.PieceTable.load(model))
    first = [encoder.encode(f"word{i} other") for i in range(50)]
    assert encoder.size <= 1000 and [encoder.encode(f"word{i} other") for i in range(50)] == first


def test_odd_rows(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    rows = [(1, None, "x"), (2, "", "x"), (3, "a  b\n" * 3000, None), (3, "a  b\n" * 3000, None), (None, "né", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(((r.doc_id, r.ids, r.decoded) for r in piece_prefixes.encode_documents(table, model).collect()), key=str)
    assert got == sorted(((i, library.encode(t or ""), t or "") for i, t, _ in rows), key=str)
    assert piece_prefixes.encode_documents(table.limit(0), model).collect() == []
