"""Pack documents into shards of nearly equal bytes by best-fit decreasing.

Documents with equal texts form a group that no shard boundary may split. Groups are
packed from the largest down, each into the shard with the least room that still holds
it; a balanced search tree over the shards' room finds that shard. Small groups are
first put together by hash into bundles, so the packing handles a bounded number of
items however many documents there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsonsieve.llm.text import cut

#: Bundles per shard. A group larger than the mean bundle is packed on its own, so there
#: are at most twice as many items as bundles.
BUNDLES_PER_SHARD = 256
#: Parts in which the rows of a shard are numbered side by side.
SLOT_PARTS = 1024


@dataclass
class _Node:
    key: tuple[int, int]
    left: _Node | None = None
    right: _Node | None = None
    height: int = 1


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _balanced(node: _Node) -> _Node:
    def turned(top: _Node, up: str, across: str) -> _Node:
        child = getattr(top, up)
        setattr(top, up, getattr(child, across))
        setattr(child, across, top)
        for n in (top, child):
            n.height = 1 + max(_height(n.left), _height(n.right))
        return child

    node.height = 1 + max(_height(node.left), _height(node.right))
    for up, across in (("left", "right"), ("right", "left")):
        child = getattr(node, up)
        if child and child.height > _height(getattr(node, across)) + 1:
            if _height(getattr(child, across)) > _height(getattr(child, up)):
                setattr(node, up, turned(child, across, up))
            return turned(node, up, across)
    return node


def _added(node: _Node | None, key: tuple[int, int]) -> _Node:
    if not node:
        return _Node(key)
    side = "left" if key < node.key else "right"
    setattr(node, side, _added(getattr(node, side), key))
    return _balanced(node)


def _removed(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key == node.key:
        if not (node.left and node.right):
            return node.left or node.right
        least = node.right
        while least.left:
            least = least.left
        node.key, key = least.key, least.key
        node.right = _removed(node.right, key)
    else:
        side = "left" if key < node.key else "right"
        setattr(node, side, _removed(getattr(node, side), key))
    return _balanced(node)


def _tightest(node: _Node | None, size: int) -> tuple[int, int] | None:
    """The smallest (room, shard) with room for ``size``."""
    found = None
    while node:
        if node.key[0] >= size:
            found, node = node.key, node.left
        else:
            node = node.right
    return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """A bin for each size. A new bin is opened only where no open one has room; a size
    above ``capacity`` gets a bin of its own."""
    tree, bins, opened = None, [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        spot = _tightest(tree, sizes[i])
        if spot:
            tree = _removed(tree, spot)
        else:
            spot, opened = (max(capacity, sizes[i]), opened), opened + 1
        bins[i] = spot[1]
        tree = _added(tree, (spot[0] - sizes[i], spot[1]))
    return bins


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size. The capacity starts at the mean and grows in doubling steps
    until ``shards`` are enough, so shards end nearly equal.

    A size above the mean share of what is left fills a shard alone, so that it does not
    raise the capacity of the others.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    rest, left, alone = sum(sizes), shards, 0
    while alone < len(order) and left > 1 and sizes[order[alone]] * left > rest:
        rest, left, alone = rest - sizes[order[alone]], left - 1, alone + 1
    others = order[alone:]
    own, mean = [sizes[i] for i in others], -(-rest // left)
    packed, more = best_fit_decreasing(own, mean), 1 + mean // 4096
    while max(packed, default=0) >= left:
        packed, more = best_fit_decreasing(own, mean + more), 2 * more
    return [s for _, s in sorted([(i, k) for k, i in enumerate(order[:alone])]
                                 + [(i, alone + b) for i, b in zip(others, packed, strict=True)])]


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Every document's shard and its place in it.

    Returns ``doc_id``, ``size`` (bytes of the text in UTF-8 plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (0, 1, 2, ... within the shard). Null texts have no bytes and
    stay together with empty ones. Equal texts stay together even if that makes one
    shard larger than the others. Repeated rows each get a slot. An empty table gives an
    empty result. Other columns are not carried.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")))
    bundles = shards * BUNDLES_PER_SHARD
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    large = cut(rows.groupBy("group").agg(F.sum("size").alias("group_size")).where(
        F.col("group_size") * bundles > total))  # fewer than ``bundles`` rows
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles))
    small = rows.join(F.broadcast(large), "group", "left_anti").groupBy(bundle.cast("string").alias("item")).agg(
        F.sum("size").alias("item_size"))
    items = sorted(tuple(r) for r in small.unionByName(
        large.select(F.col("group").alias("item"), F.col("group_size").alias("item_size"))).collect())
    packed = documents.sparkSession.createDataFrame(
        [(item, shard) for (item, _), shard in zip(items, pack_into([s for _, s in items], shards), strict=True)],
        "item string, shard int")
    item = F.when(F.col("is_large"), F.col("group")).otherwise(bundle.cast("string"))
    part = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(SLOT_PARTS))
    placed = rows.join(F.broadcast(large.select("group", F.lit(True).alias("is_large"))), "group", "left").withColumn(
        "item", item).join(F.broadcast(packed), "item").withColumn("part", part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "group")) - 1
    return placed.withColumn("within", within).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).cast("long").alias("slot"))
