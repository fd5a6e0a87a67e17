"""Find rows that are near an anchor but belong to another class, for contrastive training.

Vectors are cut into halves, and a codebook for each half puts every vector into one of many
cells. For an anchor, each half of a codebook entry has a bound: the score of its centre plus
what the entry's radius allows. A heap over pairs of entries visits cells by falling sum of both
bounds, so once enough rows have been found above the next cell's bound, no other row can matter.
Results are exact; how many cells are left out depends on how well the vectors cluster.

Rows are dealt to shards. Each task holds one shard's index, and the anchors stream past it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonsieve.llm.text import cut

#: Rows that codebooks are fitted on. All rows are indexed.
SAMPLE = 8192
#: Rows of a cell, about, when a shard is spread evenly.
CELL_ROWS = 128
FOUND = "vec_id long, window int, found_id long, found_score long"


def usable(table: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of rows with a label and finite components, each
    component as the whole number below 256 times its value."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
        F.transform(x, lambda c: F.floor(c.cast("double") * 256).cast("double")).alias("vector"))


def codebook(half: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``size`` groups of vectors (k-means from evenly spaced rows)."""
    if not len(half):
        return np.zeros((1, half.shape[1]))
    centres = half[np.linspace(0, len(half) - 1, min(size, len(half))).astype(int)]
    for _ in range(rounds):
        of = nearest(half, centres)
        centres = np.stack([half[of == i].mean(0) if (of == i).any() else c for i, c in enumerate(centres)])
    return centres


def nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(half @ centres.T - (centres ** 2).sum(1) / 2, axis=1)


class CellIndex:
    """One shard's rows, sorted by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        self.half, self.books = vectors.shape[1] // 2, books
        halves = vectors[:, :self.half], vectors[:, self.half:]
        of = [nearest(h, b) for h, b in zip(halves, books, strict=True)]
        self.radii = []
        for h, b, o in zip(halves, books, of, strict=True):
            radius = np.full(len(b), -np.inf)  # entries without rows are never worth a visit
            np.maximum.at(radius, o, np.sqrt(((h - b[o]) ** 2).sum(1)))
            self.radii.append(radius)
        cell = of[0] * len(books[1]) + of[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells with rows by falling bound on any row's score: bound, first row and end."""
        sides = []
        for q, book, radius in zip((anchor[:self.half], anchor[self.half:]), self.books, self.radii, strict=True):
            bound = book @ q + np.where(np.isinf(radius), -np.inf, radius * np.sqrt(q @ q))
            order = np.argsort(-bound)[:np.count_nonzero(~np.isinf(radius))]
            sides.append((bound[order].tolist(), order.tolist()))
        (left, left_of), (right, right_of) = sides
        width = len(self.books[1])
        heap = [(-left[0] - right[0], 0, 0)] if left else []
        while heap:
            bound, i, j = heappop(heap)
            if j == 0 and i + 1 < len(left):
                heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            if j + 1 < len(right):
                heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            cell = left_of[i] * width + right_of[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]

    def search(self, anchor: np.ndarray, wanted: Callable[[slice], np.ndarray],
               windows: list[tuple[float, float]], most: int) -> Iterator[tuple[int, int, int]]:
        """The ``most`` best rows of each window of scores, as window, id and score.

        ``wanted`` tells which rows of a cell may be found at all.
        """
        scores, rows, seen, checked = [np.zeros(0)], [np.zeros(0, np.int64)], 0, CELL_ROWS
        lowest, highest = min(w[0] for w in windows), max(w[1] for w in windows)
        for bound, start, end in self.cells(anchor):
            bound += 1e-6 * abs(bound) + 1e-6  # rounding
            if bound < lowest:
                break
            if seen >= checked:
                checked = 2 * seen
                known = np.concatenate(scores)
                if all(bound < low or self.certain(known, low, high, most, bound) for low, high in windows):
                    break
            part = self.vectors[start:end] @ anchor
            kept = np.flatnonzero((part >= lowest) & (part <= highest) & wanted(slice(start, end)))
            scores.append(part[kept])
            rows.append(kept + start)
            seen += end - start
        known, at = np.concatenate(scores), np.concatenate(rows)
        for w, (low, high) in enumerate(windows):
            inside = np.flatnonzero((known >= low) & (known <= high))
            if len(inside) > most:  # ties with the last one count
                inside = inside[known[inside] >= np.partition(known[inside], -most)[-most]]
            for i in inside[np.lexsort((self.ids[at[inside]], -known[inside]))][:most].tolist():
                yield w, int(self.ids[at[i]]), int(known[i])

    @staticmethod
    def certain(known: np.ndarray, low: float, high: float, most: int, bound: float) -> bool:
        """Whether no row below ``bound`` can be among the best ones of a window."""
        return np.count_nonzero((known >= max(low, bound)) & (known <= high) & (known > bound)) >= most


def search_shards(rows: DataFrame, anchors: DataFrame, books: list[np.ndarray], shards: int, most: int, same_label: bool) -> DataFrame:
    """The ``most`` best rows of each anchor's windows (:data:`FOUND`), of its label or of others.

    ``anchors`` have ``scores``: the positive score that each window follows from, or null for a
    single window that takes any score.
    """
    shared = rows.sparkSession.sparkContext.broadcast(books)  # a few hundred centres

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, index = None, [], None
        for batch in batches:
            of = batch.column("shard").to_numpy()
            for begin, end in zip(*(np.flatnonzero(x) for x in (np.r_[True, of[1:] != of[:-1]], np.r_[of[1:] != of[:-1], True])), strict=True):
                piece = batch.slice(begin, end - begin + 1)
                if of[begin] != shard:
                    shard, parts, index = of[begin], [], None
                is_anchor = piece.column("is_anchor").to_numpy(zero_copy_only=False)
                own = piece.filter(pa.array(~is_anchor))
                if own.num_rows:
                    parts.append((own.column("vec_id").to_numpy(), own.column("label").to_numpy(), matrix(own)))
                asking = piece.filter(pa.array(is_anchor))
                if asking.num_rows and parts:
                    index = index or CellIndex(*map(np.concatenate, zip(*parts, strict=True)), shared.value)
                    yield answers(index, asking)

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)

    def answers(index: CellIndex, asking: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for vec_id, label, scores, anchor in zip(*(asking.column(c).to_pylist() for c in ("vec_id", "label", "scores")), matrix(asking), strict=True):
            if same_label:
                wanted = lambda s, v=vec_id, x=label: (index.labels[s] == x) & (index.ids[s] != v)
            else:
                wanted = lambda s, x=label: index.labels[s] != x
            windows = [(-np.inf, np.inf)] if scores is None else [(p / 2, p * 95 // 100) for p in scores]
            found += [(vec_id, *f) for f in index.search(anchor, wanted, windows, most)]
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                               [c.split()[0] for c in FOUND.split(", ")])

    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_anchor"),
                        "vec_id", "label", "vector", F.lit(None).cast("array<long>").alias("scores"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_anchor"),
                           "vec_id", "label", "vector", "scores")
    return dealt.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "is_anchor").mapInArrow(searched, FOUND)


def best(most: int) -> Column:
    """The best of all shards' findings in a group, as an array of score and id."""
    pairs = F.sort_array(F.collect_list(F.struct((-F.col("found_score")).alias("behind"), F.col("found_id").alias("id"))))
    return F.transform(F.slice(pairs, 1, most), lambda p: F.struct((-p["behind"]).alias("score"), p["id"].alias("id")))


def mine_hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other
    labels that score between 50 and 95 % of that.

    ``table`` has ``vec_id``, ``label`` and whole-number ``vector`` (see :func:`usable`).
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; equal
    scores are ranked by id. Shorter vectors count as filled with zeros. A row is no neighbour
    of rows with its own id. Other columns are not carried; an empty table gives an empty result.
    """
    n, width = table.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(2, width or 0)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    rows = table.select("vec_id", "label", F.when(F.size("vector") < width, filled).otherwise(F.col("vector")).alias("vector"))
    # Both the shards and their rows grow with the root of the table, and so do the copies of an anchor.
    shards = max(1, ceil(sqrt(n) / 32))
    size = max(2, round(sqrt(n / shards / CELL_ROWS)))
    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()]).reshape(-1, width)
    books = [codebook(half, size) for half in (sample[:, :width // 2], sample[:, width // 2:])]

    anchors = rows.where(is_anchor)
    near = search_shards(rows, anchors.withColumn("scores", F.lit(None).cast("array<long>")), books, shards, positives, True)
    near = cut(near.groupBy(F.col("vec_id").alias("anchor_id")).agg(best(positives).alias("positives")))
    asking = anchors.join(near, F.col("vec_id") == F.col("anchor_id")).withColumn("scores", F.col("positives")["score"])
    hard = search_shards(rows, asking, books, shards, negatives, False)
    hard = hard.groupBy("vec_id", "window").agg(best(negatives).alias("negatives"))
    positive = F.get("positives", F.col("window"))
    return hard.join(near, F.col("vec_id") == F.col("anchor_id")).select(
        "anchor_id", positive["id"].alias("positive_id"), positive["score"].alias("positive_score"), F.posexplode("negatives").alias("at", "negative")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"), "positive_score",
        F.col("negative.score").alias("negative_score"))
