"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into units (a word with the white space before it), and two places between units,
drawn from a hash of the document's id, part it into prefix, middle and suffix. Documents are
sent as pieces of bounded size, keyed by document and place in the output. Partitions sorted by
both hold each output in one stream, whatever the length of a text: it is digested, or written,
piece by piece. To restore the texts, the places are read off the markers in the output and the
pieces sorted again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonsieve.llm.text import slices

PREFIX, SUFFIX, MIDDLE = MARKERS = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: The order of parts in an output, and in the text.
ORDERS = {PSM: (PREFIX, SUFFIX, MIDDLE), SPM: (SUFFIX, PREFIX, MIDDLE)}
IN_TEXT = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_BYTES = 64 << 10
DOCUMENT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"document binary, copy long, place long, {DOCUMENT}, piece binary"
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def unit_ends(text: np.ndarray) -> np.ndarray:
    """Where each unit of a text, given as UTF-8 bytes, ends."""
    white = WHITE[text]
    ends = np.flatnonzero(~white & np.r_[white[1:], True]) + 1
    return np.r_[ends, len(text)] if len(text) and white[-1] else ends


def characters(text: np.ndarray) -> int:
    return int(np.count_nonzero(text & 0xC0 != 0x80))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 for a document, always the same."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in (0, 4, 8, 12)]


def arrange(doc_id: int | None, text: bytes, seed: int, plain_share: int, spm_share: int) -> tuple[tuple, list[tuple[bytes, int, int]]]:
    """What :data:`DOCUMENT` says of a text, and its parts in the order of the output, each as
    marker, start and end. Shares are in percent."""
    raw = np.frombuffer(text, np.uint8)
    ends = np.r_[0, unit_ends(raw)]
    n, (a, b, c, d) = len(ends) - 1, draws(doc_id, seed)
    if not text or any(m in text for m in MARKERS) or c % 100 >= 100 - plain_share:
        return (n, PLAIN, None, None), [(b"", 0, len(text))]
    first, second = sorted((a % (n + 1), b % (n + 1)))
    first, second = int(ends[first]), int(ends[second])
    form = SPM if d % 100 < spm_share else PSM
    bounds = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, len(text))}
    return (n, form, characters(raw[:first]), characters(raw[first:second])), [(m, *bounds[m]) for m in ORDERS[form]]


def pieces_of(documents: DataFrame, seed: int = 42, plain_share: int = 50, spm_share: int = 80) -> DataFrame:
    """Every output as pieces with their ``place``. ``document`` and ``copy`` name the row, so
    that rows with the same id, or equal ones, are kept apart."""
    names = ["document", "copy", "place", "doc_id", "n", "form", "prefix_chars", "middle_chars", "piece"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, size = [], 0
            for key, copy, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("document", "copy", "doc_id", "text")), strict=True):
                raw, place = (text or "").encode(), 0
                about, parts = arrange(doc_id, raw, seed, plain_share, spm_share)
                for marker, start, end in parts:
                    for at in range(start, max(end, start + 1), PIECE_BYTES):
                        piece = (marker if at == start else b"") + raw[at:min(at + PIECE_BYTES, end)]
                        rows.append((key, copy, place, doc_id, *about, piece))
                        place, size = place + 1, size + len(piece)
                        if size > 16 * PIECE_BYTES:
                            yield packed(rows)
                            rows, size = [], 0
            if rows:
                yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.binary(), *[pa.int64()] * 4, pa.string(), *[pa.int64()] * 2, pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    # The content names the row wherever it is computed again; the number only tells equal rows apart.
    key = F.unhex(F.substring(F.sha2(F.concat_ws(" ", F.col("doc_id").cast("string"), "text"), 256), 1, 32))
    return documents.select("doc_id", "text", key.alias("document"), F.monotonically_increasing_id().alias("copy")).mapInArrow(cut, PIECES)


def in_order(pieces: DataFrame) -> DataFrame:
    """Pieces with each output in one stream: partitioned by document and sorted by place."""
    return pieces.repartition("document").sortWithinPartitions("document", "copy", "place")


def digest_outputs(pieces: DataFrame) -> DataFrame:
    """The digest of every output (``output_sha256``), and of the text restored from it.

    Takes the pieces of :func:`in_order`. A first pass digests outputs and finds each piece's
    place in the text from the form and the markers alone. Sorted by it, where they are, the
    pieces are digested again.
    """
    names = ["document", "copy", "place", *[c.split()[0] for c in DOCUMENT.split(", ")], "piece", "output_sha256"]
    kept = names[3:8]

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, digest, part, about = None, hashlib.sha256(), 0, None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("document", "copy", "form", "piece")]
            places, bodies, ended = [], [], []
            for i, (key, copy, form, piece) in enumerate(zip(*columns, strict=True)):
                if row != (key, copy):
                    if row:
                        ended.append((*row, about, digest.hexdigest()))
                    row, digest, part = (key, copy), hashlib.sha256(), 0
                    about = [batch.column(c)[i].as_py() for c in kept]
                digest.update(piece)
                if form != PLAIN and piece[:3] in IN_TEXT:
                    part, piece = IN_TEXT[piece[:3]], piece[3:]
                places.append(part << 40)
                bodies.append(piece)
            place = np.array(places, np.int64) + batch.column("place").to_numpy()
            yield pa.record_batch([*(batch.column(c) for c in names[:2]), pa.array(place), *(
                pa.nulls(len(places), batch.column(c).type) for c in kept), pa.array(bodies, pa.binary()), pa.nulls(len(places), pa.string())], names)
            yield from ends(ended, batch)
            last = batch
        if row:
            yield from ends([(*row, about, digest.hexdigest())], last)

    def ends(rows: list, like: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """A last piece for each finished document, which says what is known of it."""
        if rows:
            key, copy, about, digest = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(key, pa.binary()), pa.array(copy), pa.array([1 << 50] * len(key)), *(
                pa.array(v, like.column(c).type) for v, c in zip(zip(*about), kept, strict=True)),
                pa.nulls(len(key), pa.binary()), pa.array(digest)], names)

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256()
        for batch in batches:
            last, found = [], []
            for i, piece in enumerate(batch.column("piece").to_pylist()):
                if piece is None:
                    last.append(i)
                    found.append(digest.hexdigest())
                    digest = hashlib.sha256()
                else:
                    digest.update(piece)
            done = batch.take(pa.array(last, pa.int64()))
            yield pa.record_batch([*(done.column(c) for c in (*kept, "output_sha256")), pa.array(found, pa.string())],
                                  [*kept, "output_sha256", "restored_sha256"])

    first = pieces.mapInArrow(outputs, f"{PIECES}, output_sha256 string")
    return first.sortWithinPartitions("document", "copy", "place").mapInArrow(
        restored, f"{DOCUMENT}, output_sha256 string, restored_sha256 string")


def output_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and the whole output as ``text``, for training. Takes the pieces of
    :func:`in_order`; a task holds one output at a time."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, about, parts = None, None, []
        done = lambda: pa.record_batch([pa.array([about[0]], pa.int64()), pa.array([about[1]]), pa.array([b"".join(parts).decode()])],
                                       ["doc_id", "form", "text"])
        for batch in batches:
            for key, copy, doc_id, form, piece in zip(*(batch.column(c).to_pylist() for c in (
                    "document", "copy", "doc_id", "form", "piece")), strict=True):
                if row != (key, copy):
                    if row:
                        yield done()
                    row, about, parts = (key, copy), (doc_id, form), []
                parts.append(piece)
        if row:
            yield done()

    return pieces.mapInArrow(joined, "doc_id long, form string, text string")


def fill_in_middle(documents: DataFrame, seed: int = 42, plain_share: int = 50, spm_share: int = 80) -> DataFrame:
    """Pieces of every document's output, sorted (see :func:`in_order`).

    Null texts count as empty, and empty ones stay plain, as do those that contain a marker. A
    null ``doc_id`` draws as an empty text does. Every row has an output, repeated ones too; other
    columns are not carried; an empty table gives an empty result.
    """
    return in_order(pieces_of(documents, seed, plain_share, spm_share))
