"""Groups among many texts that are alike, but mostly not enough to be linked. The tests make up all texts."""

import random

from pyspark.sql import functions as F

from jsonsieve.llm import jaccard_join


def test_many_texts_with_a_common_origin_are_not_all_compared(spark, monkeypatch):
    rng, texts = random.Random(7), []
    origin = [f"w{rng.randrange(10_000)}" for _ in range(120)]
    for i in range(240):  # some change the origin, some an earlier text, so that links also join texts far from the origin
        words = texts[rng.randrange(i)].split() if i % 3 == 2 else list(origin)
        for k in range(1 if i % 3 == 2 else rng.randint(2, 6)):
            words[rng.randrange(len(words))] = f"new{i}.{k}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                least, most = sorted((group[i], group[j]))
                group = [least if g == most else g for g in group]
    assert 20 < len(set(group)) < 220

    lengths, pair_by_pair = [], jaccard_join.other_pairs

    def watched(labelled, percent):
        lengths.append(labelled.groupBy("gram").count().agg(F.max("count")).first()[0] or 0)
        return pair_by_pair(labelled, percent)

    monkeypatch.setattr(jaccard_join, "other_pairs", watched)
    found = jaccard_join.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))
    assert max(lengths) <= 64


def test_large_texts_that_share_a_phrase_are_not_compared_by_their_changes(spark, monkeypatch):
    rng, phrase, texts = random.Random(3), [f"common{i}" for i in range(12)], []
    for i in range(160):
        words = [f"own{i}.{k}" for k in range(rng.randint(250, 400))]
        words[100:112] = phrase
        texts.append(" ".join(words))
        if i % 40 == 0:  # linked with the text before: its end is missing, or one of its words is another
            texts.append(" ".join(words[:-len(words) // 6] if i % 80 else ["new", *words[1:]]))
    compared, by_changes = [], jaccard_join.listed_changes

    def watched(sets, percent, commonness):
        compared.append(sets.count())
        return by_changes(sets, percent, commonness)

    met = []
    pair_by_pair = jaccard_join.other_pairs
    monkeypatch.setattr(jaccard_join, "listed_changes", watched)
    monkeypatch.setattr(jaccard_join, "with_first_sets", lambda labelled, first=jaccard_join.with_first_sets: (
        met.append(labelled.groupBy("gram").count().agg(F.max("count")).first()[0]), first(labelled))[1])
    # In small parts the phrase does not stand out as common, so it is listed.
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(40)
    found = jaccard_join.link_documents(documents)
    assert {r.doc_id for r in found.where("doc_id != component_id").collect()} == {1, 42, 83, 124}
    assert max(met) > jaccard_join.SHORT_LIST and compared == []
