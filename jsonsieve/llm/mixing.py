"""Mix sources of documents to target weights with hash-threshold histograms.

Every document has a fixed hash. A source that must shrink to a share of its words
keeps the documents whose hash lies below a threshold, so a larger budget only adds
documents and a rerun takes the same ones. The threshold is found without sorting
documents: words are summed by source and hash bucket, the bucket in which the budget
ends is found from these sums, and only that bucket is split further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsonsieve.llm.text import cut, word_count

#: The hash has LEVELS groups of BITS bits; each level refines one bucket of the last.
BITS, LEVELS = 12, 5


def hash_position(doc_id: Column, seed: int) -> Column:
    """A document's place in 0 .. 2**60-1, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                   max_epochs: float = 2.0, min_epochs: float = 0.0) -> DataFrame:
    """Words each source gives to the mix.

    ``sizes`` has one row per source (``source``, ``source_size``). All targets add up
    to ``total_share`` of all words. Each source first gets ``min_epochs`` times its
    size; the rest is shared by weight. Sources in code-point order, null last, take the
    weights in turn. No target passes ``max_epochs`` times its source's size: what a
    source cannot take goes to the others by weight, as often as needed.
    """
    # Sources are few beside documents, so these windows see one small row for each.
    everything = Window.partitionBy(F.lit(0))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    size = F.col("source_size").cast("double")
    rows = sizes.withColumn("weight", weight).withColumn("room", size * (max_epochs - min_epochs)).withColumn(
        "to_share", F.sum(size).over(everything) * (total_share - min_epochs))
    # A source is full when the level (words per weight) at which it fills up is reached.
    up_to = Window.partitionBy(F.lit(0)).orderBy("fills_at").rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("fills_at", F.col("room") / F.col("weight")).withColumn(
        "spent", F.sum("room").over(up_to) + F.col("fills_at") * (
            F.sum("weight").over(everything) - F.sum("weight").over(up_to)))
    full = F.col("spent") <= F.col("to_share")
    level = (F.col("to_share") - F.sum(F.when(full, F.col("room")).otherwise(0.0)).over(everything)) / F.sum(
        F.when(~full, F.col("weight"))).over(everything)
    return rows.select("source", "source_size", (size * min_epochs + F.when(full, F.col("room")).otherwise(
        F.least("room", F.col("weight") * level))).alias("target"))


def source_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``epochs`` of all its documents, and the hash ``threshold``
    below which a document is taken once more.

    ``sized`` has ``source``, ``place`` and ``size`` of every document. The document at
    the threshold itself is taken if that comes closer to the target.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    bounds = targets.select("source", "source_size", "target", epochs.cast("int").alias("epochs"),
                            F.lit(0).cast("long").alias("prefix")).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    for level in range(LEVELS):
        shift = BITS * (LEVELS - 1 - level)
        inside = bounds.select(F.col("source").alias("of"), F.col("prefix").alias("inside"))
        histogram = sized.join(inside, F.col("source").eqNullSafe(F.col("of")) & (
            F.shiftright("place", shift + BITS) == F.col("inside"))).groupBy(
            "source", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        ends = histogram.withColumn("before", running - F.col("words")).select(
            F.col("source").alias("of"), "bucket", "before", "words")
        # The budget ends in the first bucket that it cannot pay for; past the last one, all are taken.
        found = ends.join(bounds.select(F.col("source").alias("budget_of"), "budget"),
                          F.col("of").eqNullSafe(F.col("budget_of"))).groupBy("of").agg(
            F.min(F.when(F.col("before") + F.col("words") > F.col("budget"),
                         F.struct("bucket", "before", "words"))).alias("end"))
        bounds = bounds.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "epochs",
            F.coalesce("end.bucket", F.lit(-1)).alias("prefix"),
            (F.col("budget") - F.coalesce("end.before", F.lit(0))).alias("budget"),
            F.coalesce("end.words", F.lit(0)).alias("last_words"))
        # A source without a boundary bucket keeps the prefix -1, which no place has: it is settled.
        bounds = cut(bounds)
    nearer = F.col("budget") * 2 >= F.col("last_words")
    return bounds.select("source", "source_size", "target", "epochs", F.when(
        F.col("prefix") >= 0, F.col("prefix") + nearer.cast("long")).otherwise(0).alias("threshold"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                max_epochs: float = 2.0, min_epochs: float = 0.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``documents`` with ``size`` (words), ``source_size``, ``target`` and
    ``copies``; input columns of these names are replaced. Nulls: a null text has no
    words, null sources form one source. Repeated rows share one hash and are taken
    alike. Documents without words cost nothing; a source that has no others is taken once. An
    empty table gives an empty result.
    """
    # The row travels as one value, so that no name of its columns matters.
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col("source").alias("own_source"),
                            word_count(F.col("text")).alias("words"), hash_position(F.col("doc_id"), seed).alias("place"))
    sized = cut(rows.select(F.col("own_source").alias("source"), F.col("words").alias("size"), "place"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut(source_targets(sizes, weights, total_share, max_epochs, min_epochs))
    kept = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    copies = F.col("epochs") + (F.col("place") < F.col("threshold")).cast("int")
    return rows.join(source_thresholds(sized, targets), F.col("own_source").eqNullSafe(F.col("source"))).select(
        *[F.col("row")[c].alias(c) for c in kept], F.col("words").alias("size"), "source_size", "target", copies.cast("int").alias("copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say."""
    return mixed.select(F.struct("*").alias("row"), F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
