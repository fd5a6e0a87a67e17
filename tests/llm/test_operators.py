"""Corpus operators against brute force and round trips, on small rows that the tests make up."""

import json
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from jsonsieve.llm import (
    bpe,
    jaccard_join,
    katz,
    language_id,
    line_chunks,
    mixing,
    order_minhash,
    repetition,
    sharding,
    unigram_counts,
)
from jsonsieve.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, size string, score string"
WORDS = [a + b for a in "ka lo mi ru te vo za".split() for b in "n r s t dal fen gor".split()]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = [None, "", " \n\t ", "one", "ÉTÉ 12", "tick " * 3000, prose(1, 300), prose(1, 300), "x" * 20_000, "日本語 😀"]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows and columns named like results."""
    rows = [(i, t, None, None if i % 3 else "s", "text", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def operators():
    merges = tokenizer_file("word_bpe_49k.json").decode()
    pieces = unigram_counts.pieces_of(tokenizer_file("piece_bpe_32k.model"))
    return {
        "repetition": repetition.repetition_rules, "mix": mixing.mix_sources,
        "unigram": lambda d: unigram_counts.count_tokens(d, pieces), "lines": line_chunks.remove_repeated_lines,
        "groups": jaccard_join.link_documents,
        "language": lambda d: language_id.identify_language(d, language_id.learn_languages(d)),
        "katz": lambda d: katz.score_documents(d, F.col("doc_id") % 2 == 0),
        "bpe": lambda d: bpe.encode_documents(d, merges), "fingerprints": order_minhash.compare_with_next,
        "shards": sharding.shard_documents}


@pytest.mark.parametrize("name", operators())
def test_odd_rows_each_give_a_row_and_empty_tables_none(name, odd, empty):
    run = operators()[name]
    assert Counter(r.doc_id for r in run(odd).collect()) == Counter([*range(len(ODD)), 6])
    assert run(empty).collect() == []


def test_repeats_match_brute_force():
    def brute(s, least):
        covered, longest = set(), 0
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                k = next((k for k in range(len(s) - j) if s[i + k] != s[j + k]), len(s) - j)
                if k >= least:
                    covered |= {*range(i, i + k), *range(j, j + k)}
                    longest = max(longest, k)
        return len(covered), longest

    rng = random.Random(5)
    for _ in range(300):
        s = [rng.randint(1, rng.choice([1, 2, 5, 400])) for _ in range(rng.randint(1, 30))]
        s += s[:rng.randint(0, len(s))] * rng.randint(0, 2)
        least = rng.randint(1, 9)
        assert repetition.repeats(np.array(s), least) == brute(s, least), (s, least)


def test_mix_meets_targets_and_caps(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), "en", "abc"[min(i % 9, 2)], "", "") for i in range(3000)], SCHEMA)
    got = mixing.mix_sources(docs).toPandas()
    taken = (got["size"] * got["copies"]).groupby(got["source"]).sum()
    target, size = got.groupby("source")["target"].first(), got.groupby("source")["source_size"].first()
    assert (abs(taken - target) <= 7).all() and got["copies"].max() <= 2
    assert (target <= 2 * size).all() and math.isclose(target.sum(), 1.5 * got["size"].sum())
    assert mixing.repeat_rows(mixing.mix_sources(docs, min_epochs=1.0)).select("doc_id").distinct().count() == 3000


def test_token_counts_equal_the_unigram_tokenizer():
    pieces = unigram_counts.pieces_of(tokenizer_file("piece_bpe_32k.model"))
    ties = [("a", -1.0), ("aa", -2.0), ("b", -1.0), ("ab", -2.0), ("▁", -1.0)]
    for vocabulary, texts in ((pieces, [prose(2, 60), " two  spaces ", "tab\there 😀 ß"]), (ties, ["aaab", "abab aab", "ac"])):
        bytes_ = [(f"<0x{b:02X}>", 0.0) for b in range(256)]
        lowest = min(s for _, s in vocabulary)
        tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary, *[(b, lowest) for b, _ in bytes_]], 0, True))
        counter = unigram_counts.PieceCounter(vocabulary)
        assert [counter.count(t) for t in texts] == [len(tokenizer.encode("▁" + t.replace(" ", "▁")).ids) for t in texts]


def test_repeated_passage_goes_and_first_stays(spark):
    passage = "\n".join(prose(100 + i, 12) for i in range(12))
    texts = ["\n".join([prose(i, 9), passage, prose(50 + i, 9)]) for i in range(4)] + [prose(7, 9) + "\n" + prose(8, 9)]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_lines(
        spark.createDataFrame([(i, t, "", "", "", "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert got[0].text == texts[0] and got[4].text == texts[4]
    for i in (1, 2, 3):
        assert got[i].removed_lines >= 6 and got[i].text.split("\n")[0] == texts[i].split("\n")[0]
        assert set(got[i].text.split("\n")) <= set(texts[i].split("\n"))


def test_long_repeated_line_goes_whatever_stands_beside_it(spark):
    line = prose(40, 60)
    docs = [(i, f"{prose(200 + i, 9)}\n{line}\n{prose(300 + i, 9)}", "", "", "", "") for i in range(30)]
    got = line_chunks.remove_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == {i: t if i == 0 else t.replace(line + "\n", "") for i, t, *_ in docs}


@pytest.mark.parametrize("n", range(2, 9))
def test_repeated_short_lines_go_whole_whatever_stands_beside_them(spark, n):
    passages = [[prose(1000 * n + 10 * p + i, 60 // n + 1) for i in range(n)] for p in range(10)]
    docs = [(i, "\n".join([prose(200 + i, 9), *passages[i % 10], prose(300 + i, 9)]), "", "", "", "") for i in range(30)]
    got = line_chunks.remove_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == {
        i: (t, 0) if i < 10 else (f"{prose(200 + i, 9)}\n{prose(300 + i, 9)}", n) for i, t, *_ in docs}


def test_one_passage_of_a_line_repeated_over_and_over_stays(spark):
    docs = [(i, "\n".join([prose(5, 10)] * 40), "", "", "", "") for i in range(2)]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got[0].text == "\n".join([prose(5, 10)] * 5) and got[1].text == "" and got[1].removed_lines == 40


def test_groups_match_all_pairs(spark):
    rng, texts = random.Random(3), []
    for g in range(12):  # copies with ever more changes, light and heavy
        words = prose(g, rng.choice([3, 6, 9, 12, 14, 40, 150])).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            words += [rng.choice(WORDS)] * rng.randint(0, 1)
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = jaccard_join.link_documents(spark.createDataFrame([(i, t, "", "", "", "") for i, t in enumerate(texts)], SCHEMA))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_held_out_languages_are_told_apart(spark):
    sounds = {"aa": ["bra", "dor", "kel"], "bb": ["shi", "mun", "tao"], "cc": ["øst", "våg", "fjæ"]}
    text = lambda lang, seed: " ".join(a + b for a, b in zip(*[iter(random.Random(seed).choices(sounds[lang], k=60))] * 2))
    rows = [(i, text(lang, 3 * i + k), lang, "", "", "") for i in range(40) for k, lang in enumerate(sounds)]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = language_id.learn_languages(docs.where("doc_id < 30"))
    got = language_id.identify_language(docs.where("doc_id >= 30"), known).collect()
    assert len(got) == 30 and all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in got)


def test_continuations_add_up_to_one(spark):
    training = ["a b a b a c", "a b c", "b a", "c c a b"]
    tried = [f"{h} {w}" for h in "abcq" for w in "abcq"] + list("abcq")
    rows = [(i, t, "", "", "", "") for i, t in enumerate([*training, *tried])]
    got = {r.doc_id: r for r in katz.score_documents(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 4).collect()}
    counts = Counter(w for t in training for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    score = {}
    for i, t in enumerate(tried, 4):
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in [*t.split(), None])
        assert math.isclose(got[i].base_score, base) and got[i].train_tokens == n
        score[t] = 10 ** got[i].score
    # P(h) P(w|h) P(end|w) over P(h) P(end|h) and P(w) P(end|w) leaves a sum that only the end token completes.
    total = sum(score[w] for w in "abcq")
    assert 0 < total < 1 and all(np.isfinite(r.score) for r in got.values())


def word_pair_model(training):
    """Plain word-pair probabilities with back-off: a function of two words, and its words."""
    pairs = Counter(p for t in training for p in zip([0, *t.split()], [*t.split(), None], strict=True))
    single = Counter()
    for (_, w), n in pairs.items():
        single[w] += n
    kept = np.append(katz.discounts(np.array([sum(n == r for n in pairs.values()) for r in range(1, 7)])), 1.0)
    p1 = lambda w: (single[w] + 1) / (sum(single.values()) + len(single) + 1)
    after = defaultdict(dict)
    for (h, w), n in pairs.items():
        after[h][w] = n

    def p(h, w):
        seen = after.get(h, {})
        if not seen:
            return p1(w)
        freed = sum(n * (1 - kept[min(n, 6) - 1]) for n in seen.values())
        whole = sum(seen.values()) + (freed == 0)
        return seen[w] * kept[min(seen[w], 6) - 1] / whole if w in seen else (
            (freed or 1) / whole / (1 - sum(map(p1, seen))) * p1(w))

    return p, [*single, "unknown"]


@pytest.mark.parametrize("per_part", [2_000_000, 20_000])
def test_scores_equal_a_plain_word_pair_model(spark, monkeypatch, per_part):
    monkeypatch.setattr(katz, "PAIRS_PER_PART", per_part)
    # One word makes up most of the text, so rare words are below one in 100,000.
    training = ["tick " * 150_000 + "tock", *["tick " * 500] * 20, "rare tick other", "seldom seldom tick", *(prose(i, 80) for i in range(30))]
    tried = ["tick rare", "tick seldom", "tick never", "other other", "tick tick tick", prose(99, 50), ""]
    p, words = word_pair_model(training)
    assert all(math.isclose(sum(p(h, w) for w in words), 1) for h in ("tick", "rare", "seldom", 0, "never"))
    rows = [(i, t, "", "", "", "") for i, t in enumerate([*training, *tried])]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in katz.score_documents(frame, F.col("doc_id") < len(training)).collect()}
    for i, t in enumerate([*training, *tried]):
        expected = sum(math.log10(p(*x)) * n for x, n in Counter(zip([0, *t.split()], [*t.split(), None], strict=True)).items())
        assert math.isclose(got[i].score, expected, rel_tol=1e-9), t[:40]


def test_a_pair_repeated_over_and_over_is_spread_over_parts(spark):
    rows = spark.createDataFrame([(i, i, "tick " * 1000, True) for i in range(64)], "row long, doc_id long, text string, trains boolean")
    names, firsts = katz.frequent_pairs(rows, 8)
    parts = katz.pairs_of(rows.repartition(16), 8, np.append(firsts, katz.START), names).toPandas()
    tick = [sum(map(len, katz.unpacked(katz.pa.table({"n": [n]}), "n", np.uint32))) for n in parts["n"]]
    assert parts["part"].nunique() > 3 and sum(tick) == 64 * 3


def test_what_is_sent_for_documents_does_not_grow_with_the_parts(spark):
    rows = spark.createDataFrame([(i, i, prose(i, 300), True) for i in range(200)], "row long, doc_id long, text string, trains boolean")
    none = np.zeros(0, np.uint64)
    few, many = (katz.pairs_of(rows.repartition(4), parts, none, none).toPandas() for parts in (2, 40))
    assert len(many) > 10 * len(few)
    assert few["docs"].notna().sum() == many["docs"].notna().sum() == 4
    assert few["docs"].dropna().map(len).sum() == many["docs"].dropna().map(len).sum()


def test_encoding_equals_the_tokenizer_and_decodes_back():
    definition = tokenizer_file("word_bpe_49k.json").decode()
    theirs, ours = Tokenizer.from_str(definition), bpe.PairMerger(definition)
    texts = [t or "" for t in ODD] + ["I'll <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>", "ΣΑΣ İ ﬁ ẛ̣ a\x1cb\x85c", "aaa aaaa aaaaa"]
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        want = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert ours.decode(ids) == theirs.decode(want, skip_special_tokens=False)


def test_fingerprints_see_order_and_next_document(spark):
    a = prose(1, 400).split()
    texts = [" ".join(a), " ".join(a[200:] + a[:200]), " ".join(a), " ".join(a[:390]), prose(9, 400)]
    docs = spark.createDataFrame([(7 * i, t, "", "", "", "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in order_minhash.compare_with_next(docs, rows_per_range=2).collect()}
    for i, t in enumerate(texts):
        after, half = texts[(i + 1) % len(texts)], len(t) // 2
        assert got[7 * i].edited == t[:len(t) - half] + after[:half]
    assert got[0].fingerprint == got[14].fingerprint
    assert got[14].near_next > 0.8 > got[0].near_next > got[21].near_next  # cut short, turned round, unrelated


def plain_fingerprint(text):
    """The same fingerprint with dictionaries and sorting."""
    def hashed(*values):
        h = 42
        for v in values:
            raw = v.encode() if isinstance(v, str) else int(v).to_bytes(4 if isinstance(v, np.int32) else 8, "little", signed=True)
            h = xxhash.xxh64_intdigest(raw, h)
        return h

    words, seen, slots = re.split("[\x20\x09-\x0d]+", text), Counter(), defaultdict(list)
    for i in range(max(len(words) - 1, 1)):
        code = hashed(*words[i:i + 2]) >> 1
        seen[code] += 1
        named = code if seen[code] == 1 else hashed(code, np.int32(seen[code] - 1)) >> 1
        slots[named >> 57].append((named, i))
    chosen = {s: [c for c, _ in sorted(sorted(found)[:2], key=lambda x: x[1])] for s, found in slots.items()}
    return [f"{s:X}:{hashed(*codes) >> 32:X}" for s, codes in sorted(chosen.items())]


def test_fingerprints_equal_a_plain_version(spark):
    texts = ["", " ", "one", "a a a a a a", "ab " * 300 + "end", *(prose(i, 3 * i) for i in range(40)), "É\tß\n\nx y x y x y"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in frame.select("t", order_minhash.fingerprint(F.col("t")).alias("f")).collect():
        assert r.f == plain_fingerprint(r.t), r.t[:40]


def test_the_next_document_is_found_over_any_number_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "CUTS", 3)
    rng = random.Random(4)
    ids = sorted({-2**62, 2**62, *(rng.randrange(100) for _ in range(60)), *(10**9 + rng.randrange(10**6) for _ in range(60))})
    docs = spark.createDataFrame([(i, f"{i} {i}", "", "", "", "") for i in rng.sample(ids, len(ids))], SCHEMA)
    for rows_per_range in (1, 4, 1000):
        got = {r.doc_id: r.edited for r in order_minhash.compare_with_next(docs, rows_per_range=rows_per_range).collect()}
        for i, after in zip(ids, [*ids[1:], ids[0]], strict=True):
            own, half = f"{i} {i}", len(f"{i} {i}") // 2
            assert got[i] == own[:len(own) - half] + f"{after} {after}"[:half]


def test_fingerprints_see_likeness_without_spaces(spark):
    # Random characters, made up for the test.
    signs = [chr(0x4E00 + random.Random(i).randrange(3000)) for i in range(600)]
    pairs = [("".join(signs), "".join([*signs[:300], "😀", *signs[301:]]), "".join(reversed(signs))),
             (prose(3, 400).replace(" ", "\n"), (prose(3, 399) + " new").replace(" ", "\n"), prose(4, 400).replace(" ", "\n"))]
    a, b, c = (order_minhash.fingerprint(F.col(x)) for x in "abc")
    for r in spark.createDataFrame(pairs, "a string, b string, c string").select(
            order_minhash.likeness(a, b).alias("near"), order_minhash.likeness(a, c).alias("far")).collect():
        assert r.near > 0.8 and r.far < 0.3


def test_shards_are_even_whole_and_gapless(spark):
    docs = spark.createDataFrame([(i, prose(i % 900, i % 50 + 1), "", "", "", "") for i in range(1500)], SCHEMA)
    rows, texts = sharding.shard_documents(docs, 4).collect(), {r.doc_id: r.text for r in docs.collect()}
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += len(texts[r.doc_id].encode()) + 1
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert len(rows) == 1500 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())


def test_best_fit_uses_the_tightest_bin():
    sizes = [7, 6, 5, 4, 3, 3, 2]
    bins = sharding.best_fit_decreasing(sizes, 10)
    assert len(set(bins)) == 3 and bins[0] == bins[4] and bins[1] == bins[3]
    assert json.dumps(sharding.pack_into([100, 1, 1, 1, 1], 3)) and os.environ["TOKENIZER_DIR"]
