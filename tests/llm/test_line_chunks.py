"""Repeated passages against a comparison of every passage's text. Rows are made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark import cloudpickle

from jsonsieve.llm import line_chunks


def texts():
    rnd = random.Random(8)
    line = lambda n: " ".join(rnd.choices(["ka", "lo", "mi", "ru", "te", "vo"], k=n))
    shared = ["\n".join(line(rnd.randint(0, 30)) for _ in range(rnd.randint(1, 8))) for _ in range(12)]
    return ["\n".join(rnd.choice(shared) if rnd.random() < .4 else line(rnd.randint(0, 40)) for _ in range(rnd.randint(1, 9)))
            for _ in range(120)]


def by_text(texts):
    """Every text without the lines of passages that an earlier place has."""
    first, left = {}, []
    for i, text in enumerate(texts):
        lines = text.encode().split(b"\n")
        gone = set()
        for start, n, skip, _ in line_chunks.passages(lines, line_chunks.line_names(lines).tobytes(), 3, 2, 50):
            if first.setdefault(tuple(lines[start:start + n]), (i, start)) != (i, start):
                gone |= {*range(start + skip, start + n)}
        left.append((b"\n".join(x for k, x in enumerate(lines) if k not in gone).decode(), len(gone)))
    return left


@pytest.mark.parametrize("equal_hashes", [False, True])
def test_lines_that_go_are_those_of_equal_text(spark, monkeypatch, equal_hashes):
    rows = texts()
    want = by_text(rows)
    distinct = {x.encode() for t in rows for x in t.split("\n")}
    assert len({zlib.crc32(x) % 5000 for x in distinct}) < len(distinct)
    assert 20 < sum(n > 0 for _, n in want) < 110
    if equal_hashes:  # some different lines share a hash; workers get the changed function by value
        monkeypatch.setattr(line_chunks, "line_names", lambda lines: np.array([zlib.crc32(x) % 5000 for x in lines], np.uint64))
        cloudpickle.register_pickle_by_value(line_chunks)
    try:
        got = line_chunks.remove_repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    finally:
        if equal_hashes:
            cloudpickle.unregister_pickle_by_value(line_chunks)
    assert [(r.text, r.removed_lines) for r in sorted(got)] == want
