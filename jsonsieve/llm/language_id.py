"""Tell a text's language by Bloom filters that answer for all languages at once.

The filter is an array in which every place holds one bit per language. An n-gram has
three places; the bitwise AND of what stands there is the set of languages that contain
it. A text's n-grams are looked up together, the bits of each language are counted, the
false hits that its filling leads one to expect are taken off, and the highest count wins.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonsieve.llm.text import slices

N = 4
UNKNOWN = "und"
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


@lru_cache(1)
def letters() -> np.ndarray:
    """The lower-case code point of each letter and mark, by code point; 0 for all else."""
    table = np.zeros(sys.maxunicode + 1, np.uint64)
    for c in range(sys.maxunicode + 1):
        if unicodedata.category(chr(c))[0] in "LM":
            table[c] = ord(chr(c).lower()[0])
    return table


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams and the index of each one's text.

    Everything but letters is a gap. An n-gram may begin or end with a gap but has none
    inside, so short words count with their borders.
    """
    joined = "\0" + "\0\0".join(texts) + "\0" * N
    codes = letters()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    n, inner = len(codes) - N + 1, codes != 0
    whole = np.logical_and.reduce([inner[i:i + n] for i in range(1, N - 1)])
    hashed = np.zeros(n, np.uint64)
    for i in range(N):
        hashed = hashed << np.uint64(21) ^ hashed >> np.uint64(43) ^ codes[i:i + n]
    at = np.flatnonzero(whole)
    ends = np.cumsum([len(t) + 2 for t in texts])
    return hashed[at] * np.uint64(MIX[0]), np.searchsorted(ends, at, "right")


@dataclass
class LanguageFilter:
    """``bits`` has one column of places for every 8 languages."""

    languages: list[str]
    bits: np.ndarray
    filling: np.ndarray
    fallback: str

    @classmethod
    def of(cls, members: dict[str, np.ndarray], fallback: str) -> LanguageFilter:
        """A filter over the n-gram hashes of each language, at most an eighth full."""
        languages = sorted(members)
        most = max((len(g) for g in members.values()), default=0)
        size = 1 << max(10, (8 * len(MIX) * most).bit_length())
        bits = np.zeros((-(-len(languages) // 8) or 1, size), np.uint8)
        for i, name in enumerate(languages):
            for place in cls.places(members[name], size):
                bits[i // 8, place] |= np.uint8(1 << i % 8)
        filling = np.array([(bits[i // 8] >> i % 8 & 1).mean() for i in range(len(languages))])
        return cls(languages, bits, filling ** len(MIX), fallback)

    @staticmethod
    def places(hashes: np.ndarray, size: int) -> list[np.ndarray]:
        shift = np.uint64(64 - (size.bit_length() - 1))
        return [((hashes ^ hashes >> np.uint64(31)) * np.uint64(m) >> shift).astype(np.int64) for m in MIX]

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text and the share of its n-grams that this language has."""
        hashes, of = grams(texts)
        places = self.places(hashes, self.bits.shape[1])
        total = np.bincount(of, minlength=len(texts))
        hits = np.empty((len(self.languages), len(texts)))
        for group, bits in enumerate(self.bits):
            found = bits[places[0]] & bits[places[1]] & bits[places[2]]
            for i in range(8 * group, min(8 * group + 8, len(self.languages))):
                hits[i] = np.bincount(of[(found >> i % 8 & 1).astype(bool)], minlength=len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        real = np.clip((hits - total * self.filling[:, None]) / (1 - self.filling[:, None]), 0, None)
        best, share = real.argmax(0), real.max(0) / np.maximum(total, 1)
        # Marks alone, as in the emoji of keys, are no letters.
        lettered = np.fromiter((any(map(str.isalpha, t)) for t in texts), bool, len(texts))
        names = [UNKNOWN if not some else self.languages[b] if s > 0 else self.fallback
                 for b, s, some in zip(best, share, lettered, strict=True)]
        return names, np.where(lettered, np.clip(share, 0, 1), 0.0).tolist()


def learn_languages(labelled: DataFrame, least_share: float = 2e-5) -> LanguageFilter:
    """A filter from all rows of ``labelled`` (``text``, ``lang``); null texts and languages are skipped.

    A language contains an n-gram that makes up at least ``least_share`` of its n-grams, so
    it has at most ``1 / least_share`` of them whatever the size of the table. Texts that
    share no n-gram with any language get the one with the most n-grams.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            hashes, of = grams(batch.column("text").to_pylist())
            for lang in sorted(set(langs)):
                found, n = np.unique(hashes[(langs == lang)[of]], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)),
                                       pa.array(n)], ["lang", "gram", "n"])

    counts = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang").mapInArrow(
        counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    shares = counts.join(F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total"))), "lang")
    frequent = shares.where(F.col("n") >= least_share * F.col("total")).select("lang", "gram").toPandas()
    counts.unpersist()
    members = {lang: g.to_numpy().view(np.uint64) for lang, g in frequent.groupby("lang")["gram"]}
    return LanguageFilter.of(members, min(totals, key=lambda x: (-totals[x], x), default=UNKNOWN))


def identify_language(documents: DataFrame, known: LanguageFilter) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``; input columns of these names are replaced.

    ``lang_pred`` is ``und`` for texts that are null or have no letter. Equal counts go to
    the first language by name. Repeated rows are treated alike; an empty table gives an
    empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(known)  # bounded by learn_languages
    rows = documents.drop("lang_pred", "score")
    schema = rows.selectExpr("*", "'' AS lang_pred", "0D AS score").schema

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = shared.value.predict([t or "" for t in batch.column("text").to_pylist()])
            yield pa.record_batch([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  [*batch.schema.names, "lang_pred", "score"])

    return rows.mapInArrow(identified, schema)
