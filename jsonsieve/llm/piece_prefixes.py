"""Encode and decode texts with a sentencepiece BPE vocabulary, without running its merges.

However long a text is, the encoding of a prefix ends in one certain token, and what stands
before that token is the encoding of a shorter prefix. So a table of each prefix's last token
holds the encodings of all prefixes. An Aho-Corasick automaton lists the pieces that end at a
character; the one that belongs there is the one that the merges would leave beside the last
token before it. The ids are then read from the end backwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from jsonsieve.llm.text import slices

SPACE = "▁"
NEVER = 1 << 40
#: Bytes of encoded segments remembered by one Python worker before it starts afresh.
REMEMBERED = 64 << 20
#: Ways to cut a text, the finest first. One that cuts no piece cuts no merge either.
SEGMENTS = [rf"(?:{SPACE}*(?:\p{{L}}+|[^\p{{L}}{SPACE}]+)|{SPACE}+)", f"(?:{SPACE}*[^{SPACE}]+|{SPACE}+)", "(?s:.+)"]
ENCODED = "doc_id long, ids array<int>, decoded string"


@dataclass
class PieceTable:
    """What encoding needs of a model file. ``rank`` orders merges; single characters are where
    they begin. ``split`` holds the two parts that each piece is merged from. ``last`` are pieces
    of one score below all others, which are merged when nothing else is left."""

    ids: dict[str, int]
    byte_ids: list[int]
    texts: list[bytes]
    rank: dict[str, int] = field(default_factory=dict)
    split: dict[str, tuple[str, str]] = field(default_factory=dict)
    last: frozenset[str] = frozenset()

    @classmethod
    def load(cls, model: bytes) -> PieceTable:
        sp = SentencePieceProcessor(model_proto=model)
        numbers = range(sp.get_piece_size())
        names = [sp.id_to_piece(i) for i in numbers]
        raw = {i: int(names[i][1:-1], 16) for i in numbers if sp.is_byte(i)}
        plain = [i for i in numbers if i not in raw and not (sp.is_control(i) or sp.is_unknown(i))]
        if len(raw) != 256 or any(sp.is_unused(i) for i in plain):
            raise ValueError("expected a BPE model with byte fallback and without unused pieces")
        texts = [bytes([raw[i]]) if i in raw else names[i].replace(SPACE, " ").encode() for i in numbers]
        table = cls({names[i]: i for i in plain}, sorted(raw, key=raw.__getitem__), texts)

        merged = sorted((i for i in plain if len(names[i]) > 1), key=lambda i: (-sp.get_score(i), i))
        worst = sp.get_score(merged[-1])
        tied = [names[i] for i in merged if sp.get_score(i) == worst]
        if len(tied) > 1:
            table.last = frozenset(tied)
            merged = merged[:-len(tied)]
        if len({sp.get_score(i) for i in merged}) < len(merged) or any(set(t) != {SPACE} for t in table.last):
            raise ValueError("expected pieces of different scores, but for runs of spaces")
        for at, i in enumerate(merged):
            name = names[i]
            parts = [(name[:k], name[k:]) for k in range(1, len(name))]
            found = [p for p in parts if all(len(x) == 1 or x in table.split for x in p) and table.stay_apart(*p)]
            if found:  # other pieces cannot come out of merges
                table.rank[name], table.split[name] = at, found[0]
        return table

    def edge(self, piece: str, side: int) -> list[str]:
        """The tokens that stood at one end of ``piece`` while it was merged, itself last."""
        found = [piece]
        while piece in self.split:
            piece = self.split[piece][side]
            found.append(piece)
        return found[::-1]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merges leave the two tokens side by side: while both grew, no merge across
        their border was due first. Of equal merges, the first in the text comes first."""
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            grow_left = self.rank[a[i + 1]] if i + 1 < len(a) else NEVER
            grow_right = self.rank[b[j + 1]] if j + 1 < len(b) else NEVER
            across = self.rank.get(a[i] + b[j], NEVER)
            if across < grow_left and across <= grow_right and across < NEVER:
                return False
            if grow_left == grow_right == NEVER:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1


class PrefixEncoder:
    """Encodes and decodes with a :class:`PieceTable`, and remembers segments of texts."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.automaton = ahocorasick.Automaton()
        for piece in {*table.split, *(p for p in table.ids if len(p) == 1)}:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.segments = next(s for s in map(regex.compile, SEGMENTS) if all(s.fullmatch(p) for p in table.ids))
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.size = 0

    def last_tokens(self, segment: str) -> list[str | None]:
        """The last token of the prefix that ends at each character. None stands for a
        character that is no piece; nothing merges with it."""
        last: list[str | None] = [None] * len(segment)
        apart = self.apart
        for at, (piece, length) in self.automaton.iter(segment):
            if last[at] is None:
                if length <= at and (before := last[at - length]) is not None:
                    pair = before, piece
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.table.stay_apart(before, piece)
                    if not fits:
                        continue
                last[at] = piece
        return last

    def merge_last(self, tokens: list[str]) -> list[str]:
        """Merge runs of spaces, the first pair first."""
        out: list[str] = []
        for t in tokens:
            out.append(t)
            while len(out) > 1 and out[-2] + out[-1] in self.table.last:
                out[-2:] = [out[-2] + out[-1]]
        return out

    def segment_ids(self, segment: str) -> bytes:
        last, at, tokens = self.last_tokens(segment), len(segment) - 1, []
        while at >= 0:
            token = last[at] or segment[at]
            tokens.append(token)
            at -= len(token)
        tokens.reverse()
        if SPACE + SPACE in segment:
            tokens = self.merge_last(tokens)
        ids = self.table.ids
        try:
            found = [ids[t] for t in tokens]
        except KeyError:  # characters that are no piece are written as bytes
            found = [i for t in tokens for i in ([ids[t]] if t in ids else [self.table.byte_ids[b] for b in t.encode()])]
        return pack(f"<{len(found)}i", *found)

    def encode(self, text: str) -> bytes:
        """Token ids as 32-bit little-endian integers."""
        if not text:
            return b""
        parts = self.segments.findall(SPACE + text.replace(" ", SPACE))
        for new in set(parts).difference(self.known):
            self.known[new] = ids = self.segment_ids(new)
            self.size += len(ids) + len(new) + 150
        found = b"".join(map(self.known.__getitem__, parts))
        if self.size > REMEMBERED:
            self.known.clear()
            self.apart.clear()
            self.size = 0
        return found

    def decode(self, ids: list[int]) -> str:
        """The tokens' text, without the space that encoding puts first."""
        return b"".join(map(self.table.texts.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, token ``ids`` and the text they ``decoded`` to. ``model`` is a sentencepiece file.

    Null texts count as empty and have no ids. Repeated rows are encoded alike; other columns
    are not carried; an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(PieceTable.load(model))  # some ten thousand pieces

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in slices(batches):
            ids = [np.frombuffer(encoder.encode(t or ""), "<i4") for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            decoded = pa.array([encoder.decode(i.tolist()) for i in ids], pa.string())
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)), decoded],
                                  ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(encoded, ENCODED)


_LOADED: list[PrefixEncoder] = []


def _encoder(table: PieceTable) -> PrefixEncoder:
    """One encoder for each worker process, with the segments it remembers."""
    if not _LOADED or _LOADED[0].table.ids != table.ids:
        _LOADED[:] = [PrefixEncoder(table)]
    return _LOADED[0]
