"""Link documents whose word n-grams overlap, by a size-aware join of light and heavy sets.

Two sets are linked when their Jaccard similarity reaches a threshold, that is, when they
share a certain number of n-grams, which follows from their sizes. Light sets have few
subsets of that size: all are written out, and equal subsets are links. Heavy sets are
found through inverted lists: only each set's rarest n-grams are listed, enough for linked
sets to meet in a list. The size that separates the two is the one at which subsets become
dearer than lists.

The result is each document's group. Within a list, sets first compare with one other set
only, until that links nothing new, and then with all sets of other groups, so a large group
of copies never becomes all of its pairs. Sets that stand in many long lists are found by the
changes that they share, seen from one set of the list; all others also meet in a short list,
as linked sets meet more than once. Sets are named by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsonsieve.llm.components import components
from jsonsieve.llm.text import cut, slices, word_hashes
from jsonsieve.operators.joins import small_side

#: n-grams are ordered by how common they are; this many counters tell.
COUNTERS = 1 << 21
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Sets in lists of up to this length are compared pair by pair.
SHORT_LIST = 64


def shared_needed(a: int, b: int, percent: int) -> int:
    """The least overlap at which sets of sizes ``a`` and ``b`` are linked."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(n: int, percent: int) -> range:
    """Sizes that a set linked with one of size ``n`` can have."""
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def least_meetings(n: Any) -> Any:
    """How often sets of size ``n`` meet linked ones that are not smaller, at least. Takes
    numbers, arrays and columns of whole numbers."""
    return (n - n % 32) / 32 + 1


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of all ``width`` words in a row, sorted; of the whole text if it is
    shorter. Takes the hashes of the words."""
    if len(hashes) < width:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())] if len(hashes) else [], np.uint64).view(np.int64)
    n, grams = len(hashes) - width + 1, np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        grams = (grams ^ grams >> np.uint64(29)) * MIX + hashes[i:i + n]
    return np.unique(((grams ^ grams >> np.uint64(32)) * MIX).view(np.int64))


def set_builder(width: int, with_grams: bool = True) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of ``doc_id`` and ``text`` into small batches of :func:`sets_of`."""
    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts = word_hashes(batch.column("text").to_pylist())
            sets = [shingles(h, width) for h in np.split(hashes, np.cumsum(counts)[:-1])]
            names = np.array([xxhash.xxh3_64_intdigest(g.tobytes()) for g in sets], np.uint64).view(np.int64)
            out = {"doc_id": batch.column("doc_id"), "node": pa.array(names), "n": pa.array([len(g) for g in sets], pa.int64())}
            if with_grams:
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                out["grams"] = pa.ListArray.from_arrays(ends, np.concatenate(sets))
            yield pa.record_batch(list(out.values()), list(out))

    return built


def sets_of(documents: DataFrame, width: int, with_grams: bool = True) -> DataFrame:
    """``doc_id``, ``node`` (the set's name), ``n`` (its size) and ``grams`` of every document."""
    return documents.select("doc_id", "text").mapInArrow(
        set_builder(width, with_grams), "doc_id long, node long, n long" + ", grams array<long>" * with_grams)


def common_grams(documents: DataFrame, width: int) -> np.ndarray:
    """How common n-grams are, on a log scale, by the top bits of their hash.

    Every document is counted. A task tells of counters that stand out among its own, so what
    is sent on stays small; all others count as rare.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        for batch in set_builder(width)(batches):
            np.add.at(counts, _cell(batch.column("grams").flatten().to_numpy()), 1)
        cells = np.flatnonzero(counts > 8 + 4 * counts.mean())
        yield pa.record_batch([pa.array(cells), pa.array(counts[cells].astype(np.int64))], ["cell", "n"])

    found = documents.select("doc_id", "text").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).toPandas()
    scale = np.zeros(COUNTERS, np.uint8)
    scale[found["cell"].to_numpy(int)] = 4 * np.log2(found["n"].to_numpy(float) + 1)
    return scale


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def subset_links(light: DataFrame, percent: int, largest: int) -> DataFrame:
    """Links among sets of up to ``largest`` n-grams, from equal subsets."""
    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"pair": [], "subset": [], "node": [], "first": []}
            for node, grams in zip(batch.column("node").to_pylist(), batch.column("grams").to_pylist(), strict=True):
                n = len(grams)
                for other in partner_sizes(n, percent):
                    if 0 < other <= largest:
                        for s in combinations(grams, shared_needed(n, other, percent)):
                            out["pair"].append(min(n, other) * 1000 + max(n, other))
                            out["subset"].append(np.array(s, np.int64).tobytes())
                            out["node"].append(node)
                            out["first"].append(n <= other)
            yield pa.record_batch([pa.array(out["pair"], pa.int64()), pa.array(out["subset"], pa.binary()),
                                   pa.array(out["node"], pa.int64()), pa.array(out["first"], pa.bool_())], list(out))

    found = light.select("node", "grams").mapInArrow(subsets, "pair long, subset binary, node long, first boolean")
    # Every smaller set of a list is linked with every larger one: links to the least of each side say it all.
    ends = found.groupBy("pair", "subset").agg(
        F.min(F.when(F.col("first"), F.col("node"))).alias("small"),
        F.min(F.when(~F.col("first") | (F.col("pair") % 1001 == 0), F.col("node"))).alias("large"), F.count("*").alias("k"))
    many = ends.where("k > 1 AND small IS NOT NULL AND large IS NOT NULL").drop("k")
    return found.join(many, ["pair", "subset"]).select(
        F.col("node").alias("a"), F.when(F.col("first"), F.col("large")).otherwise(F.col("small")).alias("b")).union(
        many.select("small", "large")).where("a != b").distinct()


def listed(documents: DataFrame, width: int, percent: int, commonness: np.ndarray, smallest: int) -> DataFrame:
    """Inverted lists (``gram``, ``node``, ``n``) of the rarest n-grams of each set of ``smallest`` or more.

    Linked sets of size n share at least ``percent`` of n, so they meet among the first
    ``n - percent * n / 100 + 1`` n-grams of any common order, and once more for each further one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(commonness)  # COUNTERS bytes

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in set_builder(width)(batches):
            grams = batch.column("grams").flatten().to_numpy()
            sizes = batch.column("n").to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((grams, shared.value[_cell(grams)], row))
            place = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = (place < (sizes - -(-percent * sizes // 100) + least_meetings(sizes))[row]) & (sizes >= smallest)[row]
            yield pa.record_batch([pa.array(grams[order][kept]), pa.array(batch.column("node").to_numpy()[row[kept]]),
                                   pa.array(sizes[row[kept]])], ["gram", "node", "n"])

    return documents.select("doc_id", "text").mapInArrow(
        postings, "gram long, node long, n long").repartition("gram").distinct()


def light_size(width: int, percent: int) -> int:
    """The largest size up to which subsets cost less than lists: a listed n-gram costs about
    ``width`` times what a subset does, as it is sorted, sent and looked through."""
    def subsets(n: int) -> int:
        return sum(comb(n, shared_needed(n, m, percent)) for m in partner_sizes(n, percent))

    n = 1
    while subsets(n + 1) <= width * (n + 2 - -(-percent * (n + 1) // 100)):
        n += 1
    return n


def _fitting(a: str, b: str, percent: int) -> Column:
    return (100 * F.col(a) >= percent * F.col(b)) & (100 * F.col(b) >= percent * F.col(a))


def _meetings_needed(a: str, b: str, percent: int) -> Column:
    """How often sets of these sizes meet in lists at least, if they are linked.

    What two sets share lies in the listed parts of both or in the rest of one of them, so
    they must meet as often as the rest leaves open."""
    rest = lambda n: F.ceil(F.col(n) * percent / 100) - least_meetings(F.col(n))
    return F.ceil(percent * (F.col(a) + F.col(b)) / (100 + percent)) - F.greatest(rest(a), rest(b), F.lit(0))


def with_first_sets(labelled: DataFrame) -> DataFrame:
    """Lists with the first set of each: ``other``, its ``size`` and the group it is ``of``.

    That is the one that meets the most others in all its lists: the text that others were
    copied from, as each copy's own changes meet nobody."""
    meeting = labelled.groupBy("node").agg(F.sum("k").alias("meets"))
    first = labelled.join(meeting, "node").groupBy("gram").agg(F.max(F.struct("meets", "node", "n", "label")).alias("first"))
    return labelled.join(first.select("gram", F.col("first.node").alias("other"), F.col("first.n").alias("size"),
                                      F.col("first.label").alias("of")), "gram")


def leading_pairs(labelled: DataFrame, percent: int) -> DataFrame:
    """For each set the one it meets most often among the first sets of its lists, if that
    is of another group and they meet often enough to be linked."""
    meetings = with_first_sets(labelled).where((F.col("label") != F.col("of")) & _fitting("n", "size", percent))
    return meetings.groupBy("node", "n", "other", "size").count().where(
        F.col("count") >= _meetings_needed("n", "size", percent)).groupBy("node").agg(
        F.max_by("other", F.struct("count", "other")).alias("other")).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def with_long_lists(labelled: DataFrame, percent: int) -> DataFrame:
    """Lists with the number of long ones that a set is in, ``long``, and whether it could meet
    a linked set in these alone, ``only_long``."""
    long = labelled.where(F.col("k") > SHORT_LIST).groupBy("node").agg(F.count("*").alias("long"))
    smallest = F.ceil(F.col("n") * percent / 100)
    return labelled.join(long, "node", "left").withColumn("long", F.coalesce("long", F.lit(0))).withColumn(
        "only_long", F.col("long") >= least_meetings(smallest))


def other_pairs(labelled: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets of different groups that meet often enough to be linked, from short lists.

    They may also meet in long ones, unless both could meet in these alone: such pairs are found there."""
    columns = ("node", "n", "label", "long", "only_long")
    a, b = (labelled.select("gram", *[F.col(c).alias(f"{c}_{side}") for c in columns]) for side in "ab")
    elsewhere = F.when(F.col("only_long_a") & F.col("only_long_b"), 0).otherwise(F.least("long_a", "long_b"))
    return a.join(b, "gram").where((F.col("node_a") < F.col("node_b")) & (F.col("label_a") != F.col("label_b")) & _fitting(
        "n_a", "n_b", percent)).groupBy("node_a", "node_b", (_meetings_needed("n_a", "n_b", percent) - elsewhere).alias("needed")).count().where(
        "count >= needed").select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def listed_changes(compared: DataFrame, percent: int, commonness: np.ndarray) -> DataFrame:
    """What sets (``grams``) change in the ``other`` set they are compared with (``other_grams``):
    the n-grams they add, rarest first, then those they leave out, as far as links need them.

    If a and b are linked, but not both with the other set, they share changes to it: their
    distance is that of their changes, so it takes shared ones to bring two sets together of
    which one is far from the other set. Every change is ``indexed`` that a set must share
    with one that is far, and all are listed that a far set (``far``) must share with any.
    ``changes`` says how many a set has in all, and ``rest`` how many from this one on.
    """
    shared = compared.sparkSession.sparkContext.broadcast(commonness)  # COUNTERS bytes

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, found, far, indexed, sizes, rest = [], [np.zeros(0, np.int64)], [], [], [], []
            for i, (own, other) in enumerate(zip(batch.column("grams"), batch.column("other_grams"), strict=True)):
                own, other = own.values.to_numpy(), other.values.to_numpy()
                added, left = np.setdiff1d(own, other, True), np.setdiff1d(other, own, True)
                n, all_changes = len(own), len(added) + len(left)
                apart = (100 + percent) * all_changes > (100 - percent) * (n + len(other))
                most = (100 - percent) * n // percent  # n-grams in which a linked set can differ
                must_share = ((100 + percent) * all_changes + (100 - percent) * (len(other) - n)) // (200 + 2 * percent) + 1
                to_index = min(all_changes - must_share, most) + 1
                listed = min(all_changes, most + 1) if apart else to_index
                found.append(np.r_[added[np.lexsort((added, shared.value[_cell(added)]))], left][:listed])
                row += [i] * listed
                far += [apart] * listed
                indexed += [place < to_index for place in range(listed)]
                sizes += [all_changes] * listed
                rest += range(all_changes, all_changes - listed, -1)
            kept = batch.select(["node", "n", "label", "other"]).take(pa.array(row, pa.int64()))
            yield pa.record_batch([*kept.columns, pa.array(np.concatenate(found)), pa.array(far, pa.bool_()), pa.array(indexed, pa.bool_()),
                                   pa.array(sizes, pa.int64()), pa.array(rest, pa.int64())],
                                  [*kept.schema.names, "change", "far", "indexed", "changes", "rest"])

    return compared.select("node", "n", "label", "other", "grams", "other_grams").mapInArrow(
        changes, "node long, n long, label long, other long, change long, far boolean, indexed boolean, changes long, rest long")


def long_list_pairs(labelled: DataFrame, rows: DataFrame, documents: DataFrame, width: int, percent: int,
                    commonness: np.ndarray) -> DataFrame:
    """Pairs of sets of different groups that can be linked, from lists too long for all their pairs.

    Each set is compared with the first one of its lists, and with sets that share changes to it."""
    compared = cut(with_first_sets(labelled).where("node != other").select("node", "n", "label", "other", "of").distinct())
    nodes = compared.select("node").union(compared.select("other")).distinct()
    sets = cut(sets_named(nodes, rows, documents, width).dropDuplicates(["node"]))
    others = sets.select(F.col("node").alias("other"), F.col("grams").alias("other_grams"))
    changes = cut(listed_changes(compared.join(sets, "node").join(others, "other"), percent, commonness))
    a, b = (changes.where(kind).select("other", "change", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "label", "far", "changes", "rest")])
            for side, kind in (("a", "far"), ("b", "indexed")))
    # The first change that two sets share has all others behind it. Two far sets would meet twice.
    enough = 2 * (100 + percent) * F.least("rest_a", "rest_b") >= (100 + percent) * (
        F.col("changes_a") + F.col("changes_b")) - (100 - percent) * (F.col("n_a") + F.col("n_b"))
    sharing = a.join(b, ["other", "change"]).where((F.col("label_a") != F.col("label_b")) & _fitting(
        "n_a", "n_b", percent) & enough & (~F.col("far_b") | (F.col("node_a") < F.col("node_b"))))
    found = sharing.select("node_a", "node_b").union(compared.where("label != of").select("node", "other"))
    return found.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def sets_named(nodes: DataFrame, rows: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """``node`` and ``grams`` of some sets, built from one text each. A document in the table
    twice has its set twice."""
    texts = rows.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = small_side(texts.withColumnRenamed("node", "compared"))
    sets = sets_of(documents.join(texts.select("doc_id"), "doc_id", "left_semi"), width).join(texts, "doc_id")
    return sets.where("node = compared").select("node", "grams")


def similar(pairs: DataFrame, rows: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets are linked, by their full sets, which are built for these pairs only."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    sets = sets_named(ends.select("node").distinct(), rows, documents, width)
    return sets.join(ends, "node").groupBy("a", "b").agg(
        F.array_distinct(F.collect_list("grams")).alias("sets")).where(
        (100 + percent) * F.size(F.array_intersect(F.get("sets", F.lit(0)), F.get("sets", F.lit(1))))
        >= percent * (F.size(F.get("sets", F.lit(0))) + F.size(F.get("sets", F.lit(1))))).select("a", "b")


def link_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group of similar ones: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the
    document's own included. Documents without words, or without text, are linked with
    nothing. Repeated rows each give a row. Other columns are not carried. An empty table
    gives an empty result.
    """
    rows = cut(sets_of(documents, width, with_grams=False))
    commonness = common_grams(documents, width)
    light = light_size(width, percent)
    few = small_side(rows.where((F.col("n") > 0) & (F.col("n") <= light)).groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    links = cut(subset_links(cut(sets_of(documents.join(few, "doc_id", "left_semi"), width)), percent, light))

    lists = listed(documents, width, percent, commonness, -(-percent * light // 100))
    met = cut(lists.withColumn("k", F.count("*").over(Window.partitionBy("gram"))).where("k > 1"))
    tested = None
    groups = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    leading = True
    while True:
        labelled = met.join(groups, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
        if leading:
            pairs = leading_pairs(labelled, percent)
        else:
            labelled = cut(with_long_lists(labelled, percent))
            pairs = other_pairs(labelled.where(F.col("k") <= SHORT_LIST), percent)
            long = labelled.where((F.col("k") > SHORT_LIST) & F.col("only_long")).drop("long", "only_long")
            if not long.isEmpty():
                pairs = pairs.union(long_list_pairs(long, rows, documents, width, percent, commonness)).distinct()
        pairs = cut(pairs.join(tested, ["a", "b"], "left_anti") if tested else pairs)
        found = cut(similar(pairs, rows, documents, width, percent))
        some = not found.isEmpty()
        if some or tested is None:
            links = links.union(found)
            groups = components(links)
            # Lists whose sets are all in one group have nothing more to tell.
            labels = met.join(groups, "node", "left").groupBy("gram").agg(
                F.min(F.coalesce("component", "node")).alias("x"), F.max(F.coalesce("component", "node")).alias("y"))
            met = cut(met.join(labels.where("x != y").select("gram"), "gram"))
        tested = tested.union(pairs) if tested else pairs
        if not leading:
            break
        leading = some

    # Only documents whose set is linked or comes again need a name from elsewhere, and each set once.
    sets = rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    named = cut(sets.join(groups, "node", "left").where("copies > 1 OR component IS NOT NULL"))
    least = small_side(named.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("least")))
    known = small_side(named.join(least, "component", "left").select("node", F.coalesce("least", "first").alias("component_id")))
    return rows.join(known, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
