"""Words as every operator here counts them, and small helpers they share."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonsieve.session import run_dir

#: A word is a run of characters other than the ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def training_rows(doc_id: Column, folds: int, held_out: int = 2) -> Column:
    """False for the fold of documents that is kept out of training."""
    return F.crc32(doc_id.cast("string")) % folds != held_out


def scrambled(numbers: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers, the same everywhere (the splitmix finaliser)."""
    x = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


#: A number for each byte, with capitals A-Z as small letters and 0 for white space; and one for each place in a word.
_BYTES = scrambled(np.frombuffer(bytes(range(256)).lower(), np.uint8))
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_PLACES = scrambled(np.arange(4096) + 1000) | np.uint64(1)


def word_hashes(texts: list[str | None], most: int = 2 << 20) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of all texts, in order, and the number of words of each text.

    Capitals A-Z count as small letters. A hash is the sum of the word's bytes, each
    weighted by its place, so all words of about ``most`` bytes are hashed at once.
    """
    raw = [(t or "").encode() for t in texts]
    groups = np.cumsum([len(r) for r in raw]) // most
    bounds = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(raw)]
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in zip(bounds, bounds[1:], strict=False):
        data = np.frombuffer(b" " + b" ".join(raw[a:b]) + b" ", np.uint8)
        values = _BYTES[data]
        inner = values != 0
        starts = np.flatnonzero(inner[1:] & ~inner[:-1]) + 1
        if len(starts):
            place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
            values *= _PLACES[place & 4095] + (place >> 12 << 1).astype(np.uint64)
            hashes.append(np.add.reduceat(values, starts))
        ends = np.cumsum([0, *(len(r) + 1 for r in raw[a:b])]) + 1
        counts.append(np.diff(np.searchsorted(starts, ends)))
    return np.concatenate(hashes), np.concatenate(counts)


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from a table in the shared checkpoint folder.

    Later steps start from the table, also after the loss of an executor. The table stays
    until the folder is cleared.
    """
    path = run_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def return_memory() -> None:
    """Give memory that is free again back to the system. Python workers live on from task to
    task, and would keep as much as the largest task of all needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 256 << 10) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``most`` bytes of text, so that a batch of long
    texts does not multiply a task's memory. A longer text is a piece of its own."""
    for batch in batches:
        return_memory()  # that of the batch before
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
        groups = np.cumsum(sizes) // most
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        for a, b in zip(starts, np.r_[starts[1:], batch.num_rows], strict=True):
            yield batch.slice(int(a), int(b - a))
