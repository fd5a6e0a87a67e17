"""Encode and decode texts with a byte-pair vocabulary, merging many words at once.

The symbols of all new words of a batch lie in one flat array. A merge round looks up
every neighbouring pair by binary search over the sorted pair keys of the vocabulary and
merges, in each word, the pair of lowest rank. Words leave the array when nothing is left
to merge. Finished words are remembered, as most words of a text have been seen before.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from jsonsieve.llm.text import slices

NONE = np.iinfo(np.int32).max
#: Words remembered by one Python worker before it starts afresh.
REMEMBERED = 500_000
ENCODED = "doc_id long, ids binary, decoded string"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairMerger:
    """The vocabulary of a tokenizer file and the merge rounds over it."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or parts["decoder"] or model.get("continuing_subword_prefix") or model["dropout"]:
            raise ValueError("expected a byte-level BPE vocabulary without subword prefix, dropout and decoder")
        whole = Tokenizer.from_str(definition)  # its vocabulary is not needed a second time
        self.normalizer, self.pre_tokenizer = whole.normalizer, whole.pre_tokenizer
        vocab, self.end = model["vocab"], model.get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        self.inner, self.final = np.zeros((2, 512), np.int32)  # by the symbol's code point
        for s in symbols:
            self.inner[ord(s)], self.final[ord(s)] = vocab[s], vocab[s + self.end]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        if parts["normalizer"]["normalizers"][-1] != {"type": "Lowercase"}:
            raise ValueError("expected a vocabulary of lower-case words")
        self.marks = {s[:2].encode() for s in self.special}
        names = {i: t for t, i in (vocab | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.known: dict[bytes, bytes] = {}

    def merge(self, words: list[str]) -> list[bytes]:
        """The token ids of each word, given in byte symbols, as 32-bit integers."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        last = np.cumsum(lengths) - 1
        ids = self.inner[codes]
        ids[last] = self.final[codes[last]]
        word = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            rank = np.full(len(ids), NONE, np.int32)
            joined = np.flatnonzero(word[1:] == word[:-1])
            key = ids[joined].astype(np.int64) << 32 | ids[joined + 1]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            rank[joined[found]] = self.rank[at[found]]
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(ids)]))
            active = lowest != NONE
            if not active.all():
                done.append((word[~active], ids[~active]))
                ids, word, rank, lowest = (x[active] for x in (ids, word, rank, lowest))
            left = np.flatnonzero(rank == lowest)
            # Of overlapping pairs (a a a) the first, third, ... are merged.
            run = np.flatnonzero(np.r_[True, np.diff(left) != 1]) if len(left) else left
            left = left[(np.arange(len(left)) - np.repeat(run, np.diff(np.r_[run, len(left)]))) % 2 == 0]
            ids[left] = self.merged[rank[left]]
            keep = np.ones(len(ids), bool)
            keep[left + 1] = False
            ids, word = ids[keep], word[keep]
        word, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        packed = ids[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def pieces(self, chunk: str) -> Iterator[str | int]:
        """A text without white space as words in byte symbols, and ids of special tokens."""
        while chunk:
            at, name = min(((chunk.find(s), s) for s in self.special if s in chunk), default=(len(chunk), ""),
                           key=lambda x: (x[0], -len(x[1])))
            plain = self.normalizer.normalize_str(chunk[:at]) if at else ""
            yield from (w for w, _ in self.pre_tokenizer.pre_tokenize_str(plain) if w)
            if name:
                yield self.special[name]
            chunk = chunk[at + len(name):]

    def split_words(self, chunks: list[str]) -> list[list[str]]:
        """The words of chunks without white space and special tokens, in one library call."""
        text = self.normalizer.normalize_str(" ".join(chunks))
        found = self.pre_tokenizer.pre_tokenize_str(text)
        ends = np.cumsum([len(c) + 1 for c in text.split(" ")])
        of = np.searchsorted(ends, np.fromiter((a for _, (a, _) in found), np.int64, len(found)), "right")
        parts: list[list[str]] = [[] for _ in chunks]
        for i, (w, _) in zip(of.tolist(), found, strict=True):
            parts[i].append(w)
        return parts

    def learn(self, chunks: list[bytes]) -> None:
        """Encode chunks that are not known yet."""
        texts = [c.decode() for c in chunks]
        plain = [t.split() == [t] and not any(s in t for s in self.special) for t in texts]
        together = iter(self.split_words([t for t, p in zip(texts, plain, strict=True) if p]) if any(plain) else [])
        parts = [next(together) if p else list(self.pieces(t)) for t, p in zip(texts, plain, strict=True)]
        words = list({w for p in parts for w in p if isinstance(w, str)})
        ids = dict(zip(words, self.merge(words), strict=True))
        for chunk, p in zip(chunks, parts, strict=True):
            self.known[chunk] = b"".join(ids[w] if isinstance(w, str) else w.to_bytes(4, "little") for w in p)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as 32-bit little-endian integers. White space separates words and is itself dropped, so
        a text is the sum of its chunks between white space."""
        # Capitals A-Z may go at once, as long as they cannot turn into a special token.
        raw = [t.encode() for t in texts]
        split = [(r if any(s in r for s in self.marks) else r.lower()).split() for r in raw]
        distinct = set().union(*split)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([c for c in distinct if c not in self.known])
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' names joined by spaces, as the vocabulary has no decoder of its own."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` (unsigned 32-bit little-endian integers) and ``decoded``.

    ``definition`` is the text of a tokenizer file. Null texts count as empty and have no
    ids. Repeated rows are encoded alike; other columns are not carried; an empty table
    gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)  # a vocabulary file of a few MB

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(shared)
        for batch in slices(batches):
            ids = merger.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()),
                                   pa.array([merger.decode(i) for i in ids], pa.string())], ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(encoded, ENCODED)


_LOADED: WeakKeyDictionary[Broadcast, PairMerger] = WeakKeyDictionary()


def _merger(definition: Broadcast) -> PairMerger:
    """One merger for each worker process and vocabulary, with the words it remembers.

    It goes when the worker drops the vocabulary, which is when it turns to other work.
    """
    if definition not in _LOADED:
        _LOADED[definition] = PairMerger(definition.value)
    return _LOADED[definition]
