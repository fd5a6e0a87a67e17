"""Moving topics to another cluster, where their records get new offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import COORDINATES
from .commits import PARTITION_KEYS
from .joins import small_side


def renumber(records: DataFrame, blocks: int | None = None) -> DataFrame:
    """Each record once, with ``new_offset``: its place in its partition, from 0 without gaps.

    Records are sorted by their old offsets over ``blocks`` ranges of about equal size, so that a
    busy partition is spread over many tasks. A record's number is its place in its range, after
    the records that earlier ranges hold of the partition. ``block`` names the range.
    """
    spark = records.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    # Copies have equal coordinates, so they meet in one range.
    placed = (records.repartitionByRange(n, *COORDINATES).withColumn("block", F.spark_partition_id())
              .dropDuplicates(list(COORDINATES))
              .sortWithinPartitions(*COORDINATES).withColumn("place", F.monotonically_increasing_id()).checkpoint())
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("topic", "partition", "block").agg(F.min("place").alias("first"), F.count("*").alias("rows")).select(
        "topic", "partition", "block", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(small_side(starts), ["topic", "partition", "block"]).select(
        *records.columns, "block", (F.col("place") + F.col("shift")).alias("new_offset"))


def translate_positions(commits: DataFrame, renumbered: DataFrame) -> DataFrame:
    """Each group's latest position per partition as ``old_offset`` and ``new_offset``, with its
    ``commit_time`` and the ``remaining`` records from there on.

    Most ranges of :func:`renumber` lie wholly before or after a position and count by their
    summary; only records of the range that a position falls into are compared with it.
    """
    positions = commits.groupBy(*PARTITION_KEYS).agg(F.max(F.struct("commit_time", "committed_offset")).alias("last")).select(
        *PARTITION_KEYS, F.col("last.commit_time").alias("commit_time"), F.col("last.committed_offset").alias("old_offset"))
    ranges = renumbered.groupBy("topic", "partition", "block").agg(
        F.count("*").alias("rows"), F.min("offset").alias("lowest"), F.max("offset").alias("highest"))
    spans = positions.join(small_side(ranges), ["topic", "partition"], "left")
    before = F.col("highest") < F.col("old_offset")
    whole = spans.groupBy(*PARTITION_KEYS, "commit_time", "old_offset").agg(
        F.coalesce(F.sum(F.when(before, F.col("rows"))), F.lit(0)).alias("passed"), F.coalesce(F.sum("rows"), F.lit(0)).alias("all"))
    split = spans.where(~before & (F.col("lowest") < F.col("old_offset"))).select(*PARTITION_KEYS, "block", "old_offset")
    part = renumbered.select("topic", "partition", "block", "offset").join(
        small_side(split), ["topic", "partition", "block"]).where("offset < old_offset").groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("more"))
    return whole.join(part, list(PARTITION_KEYS), "left").withColumn(
        "new_offset", F.col("passed") + F.coalesce("more", F.lit(0))).select(
        *PARTITION_KEYS, "commit_time", "old_offset", "new_offset", (F.col("all") - F.col("new_offset")).alias("remaining"))
