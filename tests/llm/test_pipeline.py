"""Every stage of the corpus pipeline on small tables that the tests make up."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from jsonsieve.llm.queries import tokenizer_file

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, score string, size string, removed_lines string, "
          "gone string, epochs string, copy string, document string")
WORDS = {"aa": ["bra", "dor", "kel", "bran", "dork"], "bb": ["shi", "mun", "tao", "shimu", "nta"]}


def prose(lang, seed, n=60):
    return " ".join(random.Random(seed).choices([a + b for a in WORDS[lang] for b in WORDS[lang]], k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Clean documents, one without letters, one null, copies, and a passage that several share."""
    shared = "\n".join(prose("aa", 900 + i, 20) for i in range(5))
    texts = [prose("aa" if i % 2 else "bb", i) for i in range(20)]
    texts += ["1 2 3 ️⃣", None, texts[0], texts[1] + " tail", f"{prose('aa', 70)}\n{shared}", f"{prose('aa', 71)}\n{shared}\n{prose('bb', 72)}"]
    rows = [(i, t, "bb" if i % 2 == 0 and i < 20 else "aa", "s" if i % 3 else None, len(t or ""), "own", "own", "own", "own", "own", "own", "own")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def run(name, spark, docs):
    out = dict(pipeline.STAGES)[name](spark, docs, "")
    rows = out.collect()
    if name != "token ids":
        assert out.columns == docs.columns and out.dtypes == docs.dtypes
        assert all(set(r[5:]) == {"own"} for r in rows)
    return rows


def test_language_rejects_only_texts_without_letters(spark, docs):
    assert {r.doc_id for r in run("language", spark, docs)} == {*range(26)} - {20, 21}


def test_repeated_lines_go_and_lengths_follow(spark, docs):
    before = {r.doc_id: r for r in docs.collect()}
    after = {r.doc_id: r for r in run("repeated lines", spark, docs)}
    assert 22 not in after  # nothing but a repeated passage
    assert after[25].text == f"{prose('aa', 71)}\n{prose('bb', 72)}" and after[25].n_chars == len(after[25].text)
    assert all(after[i] == before[i] for i in before if i not in (22, 25))


def test_one_document_of_each_group_stays(spark, docs):
    assert {r.doc_id for r in run("near copies", spark, docs)} == {*range(26)} - {22, 23}


def test_mix_takes_every_document_and_scarce_sources_twice(spark, docs):
    taken = [r.doc_id for r in run("source mix", spark, docs)]
    assert set(taken) == {*range(26)} and max(map(taken.count, taken)) == 2


def test_token_ids(spark, docs):
    library = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in run("token ids", spark, docs):
        assert [int.from_bytes(r.ids[i:i + 4], "little") for i in range(0, len(r.ids), 4)] == library.encode(
            texts[r.doc_id], add_special_tokens=False).ids


def test_tables_without_lengths_and_empty_ones(spark, docs):
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").collect() == []
        assert stage(spark, docs.select("doc_id", "text", "lang", "source"), "").count() > 0, name
