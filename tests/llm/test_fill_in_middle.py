"""Texts rearranged for filling in the middle, against a plain version. Rows are made up."""

import hashlib
import random
import re

from jsonsieve.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, piece string, form int"


def plain_version(doc_id, text):
    """Form, lengths of prefix and middle, and output."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return len(units), "plain", None, None, text
    i, j = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if d % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows():
    rnd = random.Random(3)
    parts = ["a", "né", "日本", "😀", " ", "  ", "\n", "\t\x0b", " ", "<", "P>", "<P", "<M>", "x" * 50]
    found = [(i, "".join(rnd.choices(parts[:10], k=rnd.randint(1, 30)))) for i in range(300)]
    found += [(i, "".join(rnd.choices(parts, k=8))) for i in range(300, 400)]
    found += [(400 + i, t) for i, t in enumerate([None, "", " ", "\n\n", "one"] * 4)]
    found += [(500 + i, "long text é " * 40_000) for i in range(8)]  # several pieces each
    return [*found, found[0], found[-1], found[-1], (None, "a b c d")]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_outputs_and_restored_texts(spark):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows()], SCHEMA).repartition(5)
    pieces = fim.fill_in_middle(table)
    got = sorted((tuple(r) for r in fim.digest_outputs(pieces).collect()), key=str)
    want = []
    for i, t in rows():
        *about, output = plain_version(i, t)
        want.append((i, *about, digest(output), digest(t or "")))
    assert got == sorted(want, key=str)
    assert {r[2] for r in want} == {"plain", "psm", "spm"}
    texts = sorted((r.doc_id or -1, r.form, r.text) for r in fim.output_texts(pieces).collect())
    assert texts == sorted((i or -1, plain_version(i, t)[1], plain_version(i, t)[-1]) for i, t in rows())


def test_empty_table(spark):
    pieces = fim.fill_in_middle(spark.createDataFrame([], SCHEMA))
    assert fim.digest_outputs(pieces).collect() == fim.output_texts(pieces).collect() == []
