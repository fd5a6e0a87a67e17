"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists every vocabulary piece that ends at a character; dynamic
programming carries only the best score and the number of pieces up to there. Of equal
scores the piece that starts first wins, as in the tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from jsonsieve.llm.text import slices

SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Segments remembered by one Python worker before it starts afresh.
REMEMBERED = 1_000_000


def pieces_of(model: bytes) -> list[tuple[str, float]]:
    """Text pieces and scores of a sentencepiece model file."""
    loaded = SentencePieceProcessor(model_proto=model)
    return [(loaded.id_to_piece(i), loaded.get_score(i)) for i in range(loaded.get_piece_size())
            if not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i))]


class PieceCounter:
    """Counts tokens of texts. Spaces become U+2581, with one more before the text; a
    character that no piece covers counts as one token for each of its UTF-8 bytes."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(s for _, s in pieces) - UNKNOWN_PENALTY
        # Where no piece has a space after another character, texts fall apart before spaces.
        apart = not any(SPACE in p.lstrip(SPACE) for p, _ in pieces)
        self.segments = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+")
        self.known: dict[str, int] = {}

    def best(self, segment: str) -> int:
        """Tokens in the best segmentation."""
        n = len(segment)
        score, count = [0.0] + [None] * n, [0] * (n + 1)
        matches = self.automaton.iter(segment)
        at, found = next(matches, (n, None))
        for end in range(1, n + 1):
            top, tokens, single = None, 0, False
            while at == end - 1:  # longest piece first
                length, value = found
                value += score[end - length]
                single |= length == 1
                if top is None or value > top:
                    top, tokens = value, count[end - length] + 1
                at, found = next(matches, (n, None))
            if not single:
                value = score[end - 1] + self.unknown
                if top is None or value > top:
                    top, tokens = value, count[end - 1] + len(segment[end - 1].encode())
            score[end], count[end] = top, tokens
        return count[n]

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(self.known) > REMEMBERED:
            self.known.clear()
        total, known = 0, self.known
        for segment in self.segments.findall(SPACE + text.replace(" ", SPACE)):
            if segment not in known:
                if len(segment) > 200:  # long ones seldom come again
                    total += self.best(segment)
                    continue
                known[segment] = self.best(segment)
            total += known[segment]
        return total


_LOADED: dict[int, PieceCounter] = {}


def count_tokens(documents: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """``doc_id``, ``n_chars`` (code points) and ``n_tokens`` of every text.

    Null and empty texts have no tokens. Repeated rows are counted alike; other columns
    are not carried; an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)  # a vocabulary of some ten thousand pieces

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tuple(shared.value))
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = PieceCounter(shared.value)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.array([len(t) for t in texts], np.int64)),
                                   pa.array(np.array([_LOADED[key].count(t) for t in texts], np.int64))],
                                  ["doc_id", "n_chars", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_chars long, n_tokens long")
