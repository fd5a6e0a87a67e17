"""Quality rules on how much a text repeats itself, from its suffix array.

Suffixes that share a long beginning stand next to each other in the sorted order, and
every maximal repeated substring is an interval of that order. Each suffix is covered as
far as it agrees with its nearer neighbour; the union of these spans is what the text
repeats anywhere in itself, whatever the length of the repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jsonsieve.llm.text import slices

SYMBOLS = "#*$%&|<>"
REPORT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, covered_chars long, longest_repeat long, kept boolean")


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """The suffix array of ``codes`` (integers from 1), and ranks of all suffixes by their first h symbols.

    The first sort compares as many symbols (a power of 2) as fit 62 bits. Then only suffixes that still
    tie are sorted again, by the rank of what follows, doubling h each time.
    """
    n = len(codes)
    bits, h = int(codes.max()).bit_length(), 1
    key = np.zeros(n + 64, np.int64)  # suffixes that have ended sort before all others
    key[:n] = codes
    while 2 * h * bits <= 62 and h < n:
        key[:n] = key[:n] << h * bits | key[h:n + h]
        h *= 2
    key = key[:n]
    order = np.argsort(key)
    new = _changes(key[order])
    first = np.maximum.accumulate(np.where(new[:-1], np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = first, -1
    levels = [(h, rank)]
    tied = np.flatnonzero(~(new[:-1] & new[1:]))
    while len(tied):
        suffixes = order[tied]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + h, n)] + 1
        by_key = np.argsort(key)
        order[tied] = suffixes = suffixes[by_key]
        new = _changes(key[by_key])
        rank = rank.copy()
        rank[suffixes] = tied[np.maximum.accumulate(np.where(new[:-1], np.arange(len(tied)), 0))]
        h *= 2
        levels.append((h, rank))
        tied = tied[~(new[:-1] & new[1:])]
    return order, levels


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a sorted array takes a new value; true at both ends."""
    new = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=new[1:-1])
    return new


def repeats(codes: np.ndarray, shortest: int) -> tuple[int, int]:
    """How many symbols lie in substrings of at least ``shortest`` symbols that occur more
    than once (they may overlap), and the length of the longest one."""
    if len(codes) <= shortest:
        return 0, 0
    order, levels = suffix_order(codes)
    a, b = order[:-1], order[1:]
    h, rank = max(((h, r) for h, r in levels if h <= shortest), key=lambda x: x[0], default=(0, None))
    if h:  # only neighbours that agree this far can be long enough
        near = np.flatnonzero(rank[a] == rank[b])
        a, b = a[near], b[near]
    if not len(a):
        return 0, 0
    n, common = len(codes), np.zeros(len(a), np.int64)
    for h, rank in reversed(levels):
        common += h * (rank[np.minimum(a + common, n)] == rank[np.minimum(b + common, n)])
    padded = np.concatenate([codes, [0, -1]])  # ends of the text agree with nothing
    going = np.arange(len(a))
    for _ in range(levels[0][0]):
        going = going[padded[np.minimum(a[going] + common[going], n)] == padded[np.minimum(b[going] + common[going], n)]]
        common[going] += 1
    long = common >= shortest
    if not long.any():
        return 0, 0
    change = np.zeros(n + 1, np.int64)
    for s in (a[long], b[long]):
        np.add.at(change, s, 1)
        np.add.at(change, s + common[long], -1)
    return int((np.cumsum(change) > 0).sum()), int(common.max())


def alphabet(texts: list[str]) -> np.ndarray:
    """Small numbers from 1 for the characters of some texts, by code point."""
    chars = sorted(set().union(*texts))
    numbers = np.zeros(ord(chars[-1]) + 1 if chars else 1, np.int64)
    numbers[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
    return numbers


def judge(text: str, numbers: np.ndarray, window: int, shortest: int, covered_percent: int,
          longest_percent: int) -> tuple:
    """One text's row of :func:`repetition_rules`, without its id."""
    words = text.encode().split()
    number = {w: i for i, w in enumerate(dict.fromkeys(words), 1)}
    word_codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    repeated_words, _ = repeats(word_codes, window)
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    covered, longest = repeats(numbers[np.frombuffer(text.encode("utf-32-le"), np.uint32)], shortest)
    fine = 100 * covered <= covered_percent * len(text) and 100 * longest <= longest_percent * len(text)
    return (len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words, failed, covered, longest, fine and not failed)


def repetition_rules(documents: DataFrame, window: int = 8, shortest: int = 50, covered_percent: int = 30,
                     longest_percent: int = 20) -> DataFrame:
    """Count words and repeats of every text and say whether it is ``kept``.

    A text fails at once (``base_failed``) with fewer than 20 words, or when more than 30 %
    of its words lie in windows of ``window`` words that occur twice. The others are kept
    unless repeated substrings of at least ``shortest`` characters cover more than
    ``covered_percent`` of the text, or the longest one is more than ``longest_percent`` of
    it. Null texts count as empty and fail. Repeated rows are judged alike; other columns
    are not carried; an empty table gives an empty result.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            numbers = alphabet(texts)
            rows = [judge(t, numbers, window, shortest, covered_percent, longest_percent) for t in texts]
            names = [c.split()[0] for c in REPORT.split(", ")]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], names)

    return documents.select("doc_id", "text").mapInArrow(judged, REPORT)
