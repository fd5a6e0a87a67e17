"""Remove passages of several lines that other documents repeat.

Two kinds of passages are looked at. Runs are the shortest ones of at least ``long_line``
words that begin or end at a line: whatever stands around a repeated passage of that many
words, runs inside it cover all of its lines. Chunks find many shorter passages. They are
cut at places that the lines themselves choose, where a rolling hash over the last lines'
hashes is divisible by a number, so a copied passage is cut at the same places. Passages
found again anywhere are removed after a comparison of their text; the first one stays.

Texts are read where they lie. What is sent on are hashes of passages, then each line of the
passages whose hash comes again, to compare the bytes, and in the end only texts that lose lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsonsieve.llm.text import cut, slices

ROW = ["doc_id", "version"]
SPAN = [*ROW, "start", "lines"]
#: A filter of hashes has at most so many words of 64 bits, whatever the size of a corpus.
FILTER_WORDS = 1 << 21


def chunk_ends(lines: list[bytes], is_long: np.ndarray, divisor: int, window: int) -> list[int]:
    """The last line of each chunk; every line belongs to exactly one.

    A line ends its chunk when the hash over it and the ``window - 1`` lines before it is
    divisible by ``divisor``. Long lines are chunks by themselves.
    """
    hashes = [xxhash.xxh64_digest(x, 42)[::-1] for x in lines]
    rolling = np.empty(len(lines), np.uint64)
    for i in range(len(lines)):
        mixed = 42
        for back in range(min(window, i + 1)):
            mixed = xxhash.xxh64_intdigest(hashes[i - back], mixed)
        rolling[i] = mixed
    ends = rolling.view(np.int64) % divisor == 0
    ends |= is_long
    ends[:-1] |= is_long[1:]
    ends[-1] = True
    return np.flatnonzero(ends).tolist()


def runs(words: list[int], least: int) -> set[tuple[int, int]]:
    """First and last line of the shortest runs of ``least`` words that begin or end at each line with words."""
    worded = np.flatnonzero(words)
    before = np.cumsum([0, *(words[i] for i in worded)])
    last = np.searchsorted(before, before[:-1] + least) - 1
    first = np.searchsorted(before, before[1:] - least, "right") - 1
    n = np.arange(len(worded))
    begin, end = last < len(worded), first >= 0
    return {*zip(worded[n[begin]].tolist(), worded[last[begin]].tolist(), strict=True),
            *zip(worded[first[end]].tolist(), worded[n[end]].tolist(), strict=True)}


def line_names(lines: list[bytes]) -> np.ndarray:
    """A hash for every line."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))


def passages(lines: list[bytes], names: bytes, divisor: int, window: int, long_line: int) -> Iterator[tuple[int, int, int, int]]:
    """Runs and chunks of a text as ``start`` line, ``lines``, ``skip`` and ``hash``. ``names``
    holds the lines' hashes.

    A chunk counts when it has two lines with words. ``skip`` first lines belong to an equal
    passage that begins earlier in the text, as where one line is repeated over and over.
    """
    words = [len(x.split(None, long_line - 1)) for x in lines]  # counts up to long_line
    spans = runs(words, long_line)
    a = 0
    for b in chunk_ends(lines, np.array(words) == long_line, divisor, window):
        if sum(n > 0 for n in words[a:b + 1]) >= 2:
            spans.add((a, b))
        a = b + 1
    first_end: dict[int, int] = {}
    for a, b in sorted(spans):
        name = xxhash.xxh3_64_intdigest(names[8 * a:8 * b + 8])
        yield a, b - a + 1, max(0, first_end.get(name, 0) - a), name
        first_end.setdefault(name, b + 1)


def filter_of(hashes: DataFrame) -> DataFrame:
    """The column ``hash`` as a filter of fixed size: ``word`` and its 64 ``bits``, where any is
    set. It tells for certain that a hash is not among them (see :func:`place`)."""
    word, bit = place(F.col("hash"))
    return hashes.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits")).groupBy("word").agg(
        F.bit_or("bits").alias("bits"))


def place(name: Column) -> tuple[Column, Column]:
    """Word and bit of a hash in a filter."""
    return F.shiftrightunsigned(name, 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int"), name.bitwiseAND(F.lit(63)).cast("int")


def repeated_passages(documents: DataFrame, divisor: int = 3, window: int = 2, long_line: int = 50) -> DataFrame:
    """Lines of passages that repeat an earlier one: ``doc_id``, ``version``, ``start`` and ``lines``.

    Earlier means a smaller ``doc_id``, then an earlier line. No line is in two rows.
    """
    def found(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray]]:
        """For each text with passages its row in the batch, lines, their hashes and the passages."""
        for i, text in enumerate(batch.column("text").to_pylist()):
            if text:
                lines = text.encode().split(b"\n")
                names = line_names(lines)
                own = np.array(list(passages(lines, names.tobytes(), divisor, window, long_line)), np.uint64).reshape(-1, 4)
                if len(own):
                    yield i, lines, names, own

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *(own[:, 3] for *_, own in found(batch))]), return_counts=True)
            yield pa.record_batch([pa.array(names.view(np.int64)), pa.array(n)], ["hash", "n"])

    def likely(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray]]:
        """Texts with the passages whose hash may come again."""
        for i, lines, names, own in found(batch):
            own = own[shared.value[own[:, 3] >> np.uint64(6) & np.uint64(FILTER_WORDS - 1)] >> (own[:, 3] & np.uint64(63)) & np.uint64(1) == 1]
            if len(own):
                yield i, lines, names, own

    def candidate_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            once: dict[int, bytes] = {}
            more = []
            for _, lines, names, own in likely(batch):
                for i in sorted({i for start, n in own[:, :2].tolist() for i in range(start, start + n)}):
                    if once.setdefault(name := int(names[i]), lines[i]) != lines[i]:
                        more.append((name, lines[i]))
            pairs = [*once.items(), *more]
            yield pa.record_batch([pa.array(np.array([p[0] for p in pairs], np.uint64).view(np.int64)),
                                   pa.array([p[1] for p in pairs], pa.binary())], ["line", "body"])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, spans, bodies = [], [], []
            for i, lines, names, own in likely(batch):
                number = names.tobytes()
                # Lines that are in no passage were not compared; any number does for them.
                tell = [b"" if (same := alike.value.get(int(name))) is None else (same.index(x) if x in same else len(same)).to_bytes(4)
                        for name, x in zip(names, lines, strict=True)] if alike.value else []
                for start, n, skip, _ in own.tolist():
                    rows.append(i)
                    spans.append((start, n, skip))
                    bodies.append(number[8 * start:8 * (start + n)] + b"".join(tell[start:start + n]))
            start, n, skip = np.array(spans, np.int32).reshape(-1, 3).T
            yield pa.record_batch([*(batch.column(c).take(pa.array(rows, pa.int64())) for c in ROW), *map(pa.array, (start, n, skip)),
                                   pa.array(bodies, pa.binary())], [*SPAN, "skip", "passage"])

    context = documents.sparkSession.sparkContext
    key = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, version long, start int, lines int"
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    again = texts.mapInArrow(hashed, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    bits = filter_of(again).toPandas()  # at most FILTER_WORDS rows
    words = np.zeros(FILTER_WORDS, np.uint64)
    words[bits["word"].to_numpy(int)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    shared = context.broadcast(words)

    # Lines with equal hashes are compared; those that differ all the same get numbers of their own.
    lines = texts.mapInArrow(candidate_lines, "line long, body binary")
    differ = lines.groupBy("line").agg(F.min("body").alias("a"), F.max("body").alias("b")).where("a != b").select("line")
    differ = cut(differ)
    same_hash = [] if differ.isEmpty() else lines.join(differ, "line").distinct().collect()
    others: dict[int, list[bytes]] = {}
    for r in sorted(same_hash):
        others.setdefault(r.line & (1 << 64) - 1, []).append(bytes(r.body))
    alike = context.broadcast(others)

    every = cut(texts.mapInArrow(numbered, f"{key}, skip int, passage binary"))
    first = every.groupBy("passage").agg(F.min(F.struct(*SPAN)).alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = every.join(first, "passage").where(~F.struct(*SPAN).eqNullSafe(F.col("first")))
    start, end = F.col("start") + F.col("skip"), F.col("start") + F.col("lines")
    before = F.max("end").over(Window.partitionBy(*ROW).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    return gone.select(*ROW, start.alias("start"), end.alias("end")).withColumn(
        "start", F.greatest("start", before)).where("start < end").select(*ROW, "start", (F.col("end") - F.col("start")).alias("lines"))


def remove_repeated_lines(documents: DataFrame, divisor: int = 3, window: int = 2, long_line: int = 50) -> DataFrame:
    """``documents`` with repeated passages taken out of ``text``.

    Adds ``removed_lines``; an input column of this name is replaced. All other columns
    and all rows stay, also those whose text becomes empty. A null text stays null. Rows
    equal in ``doc_id`` and ``text`` are one document and are treated alike. An empty
    table gives an empty result.
    """
    gone = cut(repeated_passages(documents, divisor, window, long_line).groupBy(*ROW).agg(
        F.sort_array(F.collect_list(F.struct("start", "lines"))).alias("gone")))
    kept = [c for c in documents.columns if c != "removed_lines"]
    # The row travels as one value, so that no name of its columns matters.
    rows = documents.select(F.struct(*kept).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_version"))
    name = lambda doc_id, version: F.xxhash64(doc_id, version)
    word, bit = place(name("id", "text_version"))
    losing = F.broadcast(filter_of(gone.select(name("doc_id", "version").alias("hash"))))
    marked = rows.join(losing, word == F.col("word"), "left").withColumn("loses", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False)))
    changed = marked.where("loses").join(gone, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_version") == F.col("version")), "left")

    end = lambda i: F.coalesce(F.get("gone", i)["start"] + F.get("gone", i)["lines"], F.lit(0))
    # What stands before each removed passage, and after the last one. The single-element array names the lines.
    between = lambda lines: F.flatten(F.transform(F.sequence(F.lit(0), F.size("gone")), lambda i: F.slice(
        lines, end(i - 1) + 1, F.coalesce(F.get("gone", i)["start"], F.size(lines)) - end(i - 1))))
    left = F.array_join(F.flatten(F.transform(F.array(F.split("row.text", "\n", -1)), between)), "\n")
    removed = F.coalesce(F.aggregate("gone", F.lit(0), lambda n, g: n + g["lines"]), F.lit(0))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(left)
    columns = [F.col("row")[c].alias(c) for c in kept]
    return marked.where("NOT loses").select(*columns, F.lit(0).alias("removed_lines")).union(
        changed.select(*[text.alias(c) if c == "text" else column for c, column in zip(kept, columns, strict=True)], removed.alias("removed_lines")))
