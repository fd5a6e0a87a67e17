"""Hard negatives against a search through all rows. Rows are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jsonsieve.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, scores int"


def rows(n, width, copies, seed):
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, .3) for _ in range(width)] for _ in range(6)]
    made = []
    for i in range(n):
        label = rnd.randrange(4)
        vector = [c + rnd.gauss(0, .1) for c in centres[label]]
        if i < copies:  # a group of equal vectors in every class, so that scores tie
            vector = centres[0]
        made.append((i, vector, label, "x", 1))
    odd = [None, [], [1.0] * (width - 1) + [None], [float("nan")] * width, [float("inf")] * width, [.25] * (width - 2)]
    return made + [(n + i, v, 1, None, None) for i, v in enumerate(odd)] + [(n + 9, centres[1], None, None, None), (None, centres[1], 1, None, None)]


def by_search(table, width):
    kept = [(i, [math.floor(256 * x) for x in np.float32(v).astype(float)] + [0] * (width - len(v)), c) for i, v, c, *_ in table
            if i is not None and v is not None and c is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, vector, label in kept:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, c) for i, v, c in kept)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [(n, i) for n, i, c in scored if c != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            found += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("n,width,copies", [(700, 8, 0), (400, 6, 150), (3, 4, 0), (1, 5, 1)])
def test_equals_a_search_through_all_rows(spark, n, width, copies):
    table = rows(n, width, copies, n)
    usable = hn.usable(spark.createDataFrame(table, SCHEMA))
    got = hn.mine_hard_negatives(usable, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r[c] for c in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
                  for r in got.collect()) == by_search(table, width)


def test_empty_table(spark):
    assert hn.mine_hard_negatives(hn.usable(spark.createDataFrame([], SCHEMA)), F.col("vec_id") % 10 == 0).collect() == []


def test_cells_far_away_are_not_visited():
    rng = np.random.default_rng(1)
    centres = np.array([[900, 0, 900, 0], [-900, 0, -900, 0], [0, 900, 0, 900]], float)
    vectors = np.floor(np.repeat(centres, 400, 0) + rng.normal(0, 20, (1200, 4)))
    index = hn.CellIndex(np.arange(1200), np.zeros(1200, int), vectors, [hn.codebook(vectors[:, :2], 3), hn.codebook(vectors[:, 2:], 3)])
    asked = []
    found = list(index.search(vectors[0], lambda s: asked.append(s) or np.ones(s.stop - s.start, bool), [(-np.inf, np.inf)], 5))
    scores = vectors @ vectors[0]
    assert [i for _, i, _ in found] == np.lexsort((np.arange(1200), -scores))[:5].tolist()
    assert sum(s.stop - s.start for s in asked) <= 400
