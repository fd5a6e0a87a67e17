"""Score texts with a bigram model that backs off to single words (Katz).

A word pair seen in training has its count, discounted by Good-Turing for small counts,
over the count of its first word. What the discounts free goes to the unseen pairs of that
first word, in proportion to the single-word distribution and scaled so that all
continuations add up to exactly 1.

All pairs of the corpus, with the texts they stand in, are dealt to partitions by their
first word. A partition counts its pairs, weighs them and adds up what each text gets from
them, so neither texts nor counts are gathered anywhere whole. It asks for the counts of
its second words, which are kept by word. First words with a large part of all pairs are
spread over all partitions by their second word, and pairs with a large part by the texts
they stand in; only their sums meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonsieve.llm.text import cut, scrambled, slices, word_hashes

START, END = np.uint64(1), np.uint64(2)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Counts up to this one are discounted.
DISCOUNTED = 5
PAIRS_PER_PART = 2_000_000
SUMS = [f"s{i}" for i in range(DISCOUNTED + 3)]
TABLE = "part long, block long, docs binary, first binary, second binary, doc binary, n binary"
NULL_ID = np.iinfo(np.int64).min


@dataclass
class Words:
    """The single-word level: ``counts`` has ``word`` and ``n`` of every word, the other fields its sums."""

    tokens: int
    distinct: int
    end_count: int
    counts: DataFrame

    @property
    def total(self) -> int:
        """What one added to each count, and to that of all unknown words together, makes of the tokens."""
        return self.tokens + self.distinct + 1


def count_words(training: DataFrame) -> Words:
    """Counts over all texts of ``training``, each with one end token."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=16 << 20):
            hashes, counts = word_hashes(batch.column("text").to_pylist())
            found, n = np.unique(np.concatenate([hashes, np.full(len(counts), END)]), return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = cut(training.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    sums = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == int(END), F.col("n")))).first()
    return Words(sums[0] or 0, sums[1] or 0, sums[2] or 0, counts)


def found_at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 for those not among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def pair_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, second word and text of every token of a batch."""
    hashes, counts = word_hashes(batch.column("text").to_pylist())
    second = np.insert(hashes, np.cumsum(counts), END)
    first = np.concatenate([[START], second[:-1]]).astype(np.uint64)
    first[np.cumsum(counts + 1)[:-1]] = START
    return first, second, np.repeat(np.arange(len(counts), dtype=np.uint32), counts + 1)


def pair_names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first ^ first >> np.uint64(29)) * MIX + second) * MIX


def frequent_pairs(documents: DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Names, sorted, and first words of all pairs that are a quarter of a part or more; at most ``8 * parts``.

    Such a pair is as frequent in some blocks. What the blocks leave out as rare is less
    than half of it.
    """
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=16 << 20):
            first, second, _ = pair_tokens(batch)
            names, at, n = np.unique(pair_names(first, second), return_index=True, return_counts=True)
            often = n * 8 * parts > len(first)
            yield pa.record_batch([pa.array(np.append(names[often], np.uint64(0)).view(np.int64)), pa.array(
                np.append(first[at[often]], np.uint64(0)).view(np.int64)), pa.array(np.append(n[often], len(first)))], ["name", "first", "n"])

    found = cut(documents.select("text").mapInArrow(frequent, "name long, first long, n long").groupBy("name", "first").agg(
        F.sum("n").alias("n")))
    tokens = found.where("first = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    pairs = found.where((F.col("first") != 0) & (F.col("n") * 8 * parts > tokens)).orderBy("name").toPandas()
    names, firsts = (pairs[c].to_numpy(np.int64).view(np.uint64) for c in ("name", "first"))
    order = np.argsort(names)
    return names[order], firsts[order]


def pairs_of(documents: DataFrame, parts: int, hot: np.ndarray, hot_pairs: np.ndarray) -> DataFrame:
    """All word pairs by the part that counts them; ``documents`` has ``trains``.

    A row holds what one block of documents sends to one part: sorted arrays of the pairs'
    words, of the document's place in the block and of how often it has the pair, doubled and
    one more if the document trains, packed with zstd. The documents' ids go along once a block.
    """
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=16 << 20):
            first, second, doc = pair_tokens(batch)
            spread = np.where(np.isin(first, hot), first ^ second * MIX, first)
            names = pair_names(first, second)
            block = np.uint64(batch.column("row")[0].as_py() + 1)
            salted = (names ^ names >> np.uint64(31)) + scrambled(np.array([block]))
            spread = np.where(np.isin(names, hot_pairs), salted, spread) * MIX >> np.uint64(32)
            part = (spread * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((second, first, part))  # keeps the order of documents
            part, first, second, doc = (x[order] for x in (part, first, second, doc))
            new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (doc[1:] != doc[:-1])]))
            part, first, second, doc = (x[new] for x in (part, first, second, doc))
            trains = batch.column("trains").to_numpy(zero_copy_only=False)
            n = (2 * np.diff(np.append(new, len(order))) + trains[doc]).astype(np.uint32)
            bounds = np.searchsorted(part, np.arange(parts + 1))
            docs = zstandard.compress(batch.column("doc_id").fill_null(NULL_ID).to_numpy().tobytes(), 1)
            for p in np.flatnonzero(np.diff(bounds)):
                mine = np.s_[bounds[p]:bounds[p + 1]]
                packed = [zstandard.compress(x[mine].tobytes(), 1) for x in (first, second, doc, n)]
                yield pa.record_batch([pa.array([p]), batch.column("row")[:1], *(pa.array([x], pa.binary()) for x in (docs, *packed))],
                                      [c.split()[0] for c in TABLE.split(", ")])
                docs = None

    return documents.select("row", "doc_id", "text", "trains").mapInArrow(paired, TABLE)


def unpacked(table: pa.Table, name: str, kind: type | np.dtype) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(x), kind) for x in table.column(name).to_pylist()]


def second_word_counts(pairs: DataFrame, words: Words, parts: int) -> DataFrame:
    """Training counts of each part's second words: ``part``, ``bucket`` and packed ``word`` and ``n``.

    Words are kept in as many buckets as there are parts. Every part has a row of bucket 0.
    """
    def asked(table: pa.Table) -> pa.Table:
        wanted = np.unique(np.concatenate(unpacked(table, "second", np.uint64)))
        bucket = (wanted >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(parts + 1))
        buckets = [b for b in range(parts) if b == 0 or bounds[b] < bounds[b + 1]]
        return pa.table({"bucket": pa.array(buckets, pa.int64()), "part": pa.array([table.column("part")[0].as_py()] * len(buckets)),
                         "word": [zstandard.compress(wanted[order[bounds[b]:bounds[b + 1]]].tobytes(), 1) for b in buckets]})

    def answered(asked: pa.Table, counts: pa.Table) -> pa.Table:
        known, n = (counts.column(c).to_numpy() for c in ("word", "n"))
        order = np.argsort(known.view(np.uint64))
        known, n = known.view(np.uint64)[order], n[order]
        found = [zstandard.compress(found_at(known, n, w).astype(np.int64).tobytes(), 1) for w in unpacked(asked, "word", np.uint64)]
        return asked.select(["part", "bucket", "word"]).append_column("n", pa.array(found, pa.binary()))

    bucket = F.pmod(F.shiftrightunsigned("word", 32), F.lit(parts)).cast("long")
    return pairs.groupBy("part").applyInArrow(asked, "bucket long, part long, word binary").groupBy("bucket").cogroup(
        words.counts.select(bucket.alias("bucket"), "word", "n").groupBy("bucket")).applyInArrow(
        answered, "part long, bucket long, word binary, n binary")


class Part:
    """The pairs of one part, sorted by their words, with training counts."""

    def __init__(self, table: pa.Table, counts: pa.Table, total: int, hot_pairs: np.ndarray):
        doc = unpacked(table, "doc", np.uint32)
        first, second = (np.concatenate(unpacked(table, name, np.uint64)) for name in ("first", "second"))
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        self.doc = np.concatenate([d + np.uint64(i << 32) for i, d in enumerate(doc)])[order]  # block and place in it
        n = np.concatenate(unpacked(table, "n", np.uint32))[order].astype(np.int64)
        self.n = n >> 1
        new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        at = np.flatnonzero(new)
        self.pair = np.cumsum(new) - 1  # of each entry
        self.count = np.add.reduceat((n & 1) * self.n, at)
        first, second = first[at], second[at]
        self.name = pair_names(first, second)
        self.hot = np.isin(self.name, hot_pairs)  # their counts are spread over parts
        new = np.concatenate([[True], first[1:] != first[:-1]])
        self.firsts, self.first = first[new], np.cumsum(new) - 1  # of each pair
        known, n = np.concatenate(unpacked(counts, "word", np.uint64)), np.concatenate(unpacked(counts, "n", np.int64))
        order = np.argsort(known)
        self.probability = (found_at(known[order], n[order], second) + 1.0) / total  # of the second word
        seen = (self.count > 0) & ~self.hot
        self.sums = np.zeros((len(self.firsts), len(SUMS)))
        np.add.at(self.sums, self.first[seen], sums_of(self.count[seen], self.probability[seen]))


def sums_of(count: np.ndarray, probability: np.ndarray) -> np.ndarray:
    """What pairs add to the sums of their first word: pairs seen 1, 2, ... times, its count,
    and what its seen pairs have as single words."""
    return np.stack([*((count == r) * 1.0 for r in range(1, DISCOUNTED + 2)), count * 1.0, probability * (count > 0)], 1)


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing discounts for counts 1 to DISCOUNTED, from the number of pairs seen r times.

    Where these numbers do not fall as the method expects, as in small tables, a count
    loses one half instead."""
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        cut_off = (DISCOUNTED + 1) * seen[DISCOUNTED] / seen[0]
        found = ((r + 1) * seen[1:] / seen[:-1] / r - cut_off) / (1 - cut_off)
    return np.where((found > 0) & (found < 1), found, (r - 0.5) / r)


def score_parts(pairs: DataFrame, words: Words, parts: int, hot: np.ndarray, hot_pairs: np.ndarray) -> DataFrame:
    """The sums of every document: what its block gets from each part, added up block by block."""
    total, end_count = words.total, words.end_count

    def summed(table: pa.Table, counts: pa.Table) -> pa.Table:
        part = Part(table, counts, total, hot_pairs)
        spread = np.isin(part.firsts, hot)
        of = np.concatenate([np.zeros(1 + spread.sum(), np.uint64), part.firsts[part.first[part.hot]]])
        keys = np.concatenate([[np.uint64(0)], part.firsts[spread], part.name[part.hot]]).astype(np.uint64)
        own = np.zeros((part.hot.sum(), len(SUMS)))
        own[:, -2] = part.count[part.hot]
        sums = np.concatenate([part.sums.sum(0, keepdims=True), part.sums[spread], own])
        weight = np.concatenate([np.zeros(1 + spread.sum()), part.probability[part.hot]])
        return pa.table([pa.array(x) for x in (keys.view(np.int64), of.view(np.int64), weight, *sums.T)], ["key", "of", "weight", *SUMS])

    def scored(table: pa.Table, counts: pa.Table) -> pa.Table:
        rows = next(x for x in counts.column("totals").to_pylist() if x is not None)
        totals = {t["key"]: np.array([t[s] for s in SUMS]) for t in rows if not t["of"]}
        part = Part(table, counts, total, hot_pairs)
        shared = [t for t in rows if t["of"]]
        if shared:
            names = np.array([t["key"] for t in shared], np.int64).view(np.uint64)
            whole_counts = np.array([t[SUMS[-2]] for t in shared]).astype(np.int64)
            for t, more in zip(shared, sums_of(whole_counts, np.array([t["weight"] for t in shared])), strict=True):
                totals[0] += more
                totals[t["of"]] += more
            order = np.argsort(names)
            part.count[part.hot] = found_at(names[order], whole_counts[order], part.name[part.hot])
        for i, word in enumerate(part.firsts.view(np.int64).tolist()):
            if word in totals:
                part.sums[i] = totals[word]
        kept = np.append(discounts(totals[0][:DISCOUNTED + 1]), 1.0)  # the share of a count that stays
        r = np.arange(1, DISCOUNTED + 1)
        count, seen_words = part.sums[:, -2], part.sums[:, -1]
        freed = part.sums[:, :DISCOUNTED] @ (r * (1 - kept[:-1]))
        whole = count + (freed == 0)  # a word without small counts frees one count
        with np.errstate(divide="ignore"):
            back_off = np.log10(np.where(count > 0, (freed + (freed == 0)) / whole / (1 - seen_words), 1.0))
            pair = np.log10(part.count * kept[np.clip(part.count, 1, DISCOUNTED + 1) - 1] / whole[part.first])
        pair = np.where(part.count > 0, pair, back_off[part.first] + np.log10(part.probability))
        # Every word is the first of one pair, so its own count is known here; the end token's is not needed.
        own = np.where(part.firsts == START, end_count, count)
        of_entry = part.first[part.pair]
        docs, doc = np.unique(part.doc, return_inverse=True)
        add = lambda values: np.bincount(doc, values * part.n, len(docs))
        sums = np.stack([add(np.ones(len(doc))), add((own > 0)[of_entry] * 1.0), add(np.log10(own + 1)[of_entry]),
                         add(pair[part.pair])])
        bounds = np.searchsorted(docs >> np.uint64(32), np.arange(table.num_rows + 1))
        pack = lambda values: [zstandard.compress(values[..., a:b].tobytes(), 1) for a, b in zip(bounds, bounds[1:], strict=False)]
        return pa.table({"block": table.column("block"), "docs": table.column("docs"), "doc": pack(docs.astype(np.uint32)), "sums": pack(sums)})

    def added(table: pa.Table) -> pa.Table:
        (ids,) = unpacked(table.filter(table.column("docs").is_valid()), "docs", np.int64)
        sums = np.zeros((4, len(ids)))
        for doc, more in zip(unpacked(table, "doc", np.uint32), unpacked(table, "sums", np.float64), strict=True):
            sums[:, doc] += more.reshape(4, -1)
        return pa.table([pa.array(ids), *(pa.array(x.astype(np.int64)) for x in sums[:2]), *map(pa.array, sums[2:])],
                        ["doc_id", "n_tokens", "n_known", "base", "score"])

    counts = second_word_counts(pairs, words, parts)
    totals = pairs.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(
        summed, "key long, of long, weight double, " + ", ".join(f"{s} double" for s in SUMS)).groupBy("key", "of").agg(
        F.max("weight").alias("weight"), *[F.sum(s).alias(s) for s in SUMS]).agg(
        F.collect_list(F.struct("key", "of", "weight", *SUMS)).alias("totals"))
    informed = counts.withColumn("totals", F.when(F.col("bucket") == 0, totals.scalar()))
    return pairs.groupBy("part").cogroup(informed.groupBy("part")).applyInArrow(
        scored, "block long, docs binary, doc binary, sums binary").groupBy("block").applyInArrow(
        added, "doc_id long, n_tokens long, n_known long, base double, score double")


def score_documents(documents: DataFrame, trains: Column) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every text.

    The model learns from the rows for which ``trains`` holds. Tokens are words with
    capitals A-Z made small, then one end token, so a null text is a single token.
    ``score`` is the text's log10 probability; ``base_score`` is that of single words with
    one added to each count. Repeated rows are scored alike. Other columns are not carried.
    An empty table gives an empty result.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    words = count_words(rows.where("trains"))
    # Training tokens tell the size of the table near enough to set the number of parts.
    parts = words.tokens // PAIRS_PER_PART + 1
    hot_pairs, firsts = frequent_pairs(rows, parts)
    often = words.counts.where((F.col("n") * 4 * parts > words.tokens) & (F.col("word") != int(END))).toPandas()
    hot = np.unique(np.concatenate([often["word"].to_numpy(np.int64).view(np.uint64), firsts, [START]]).astype(np.uint64))
    pairs = pairs_of(rows, parts, hot, hot_pairs).repartition(parts, "part")
    total = F.col("n_tokens") * F.log10(F.lit(float(words.total)))
    return score_parts(pairs, words, parts, hot, hot_pairs).select(
        F.when(F.col("doc_id") != NULL_ID, F.col("doc_id")).alias("doc_id"), "n_tokens", "n_known",
        F.lit(words.tokens).cast("long").alias("train_tokens"), (F.col("base") - total).alias("base_score"), "score")
