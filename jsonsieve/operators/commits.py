"""Consumer-group commits: latest positions, lag, rewinds and resume points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .joins import small_side

PARTITION_KEYS = ("group_id", "topic", "partition")


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit per group, topic and partition (latest time, then larger offset)."""
    last = F.max(F.struct("commit_time", "committed_offset"))
    return (commits.groupBy(*PARTITION_KEYS).agg(last.alias("_last"))
            .select(*PARTITION_KEYS, F.col("_last.committed_offset").alias("committed")))


def log_ends(*topics: DataFrame) -> DataFrame:
    """One more than the largest offset per topic and partition, over several dumps."""
    union = None
    for t in topics:
        part = t.select("topic", "partition", "offset")
        union = part if union is None else union.unionByName(part)
    return union.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))


def consumer_lag(commits: DataFrame, *topics: DataFrame) -> DataFrame:
    """Committed position, log end and lag per group and partition with a commit."""
    return (latest_commits(commits).join(small_side(log_ends(*topics)), ["topic", "partition"], "left")
            .select(*PARTITION_KEYS, "committed", "log_end",
                    (F.col("log_end") - F.col("committed")).alias("lag")))


def commit_rewinds(commits: DataFrame, blocks: int | None = None) -> DataFrame:
    """Commits whose offset is smaller than that of the commit just before them.

    Distinct commits are ordered by time, then offset, per group and partition.
    The ordered history is cut into ``blocks`` ranges of about equal size
    (range partitioning on the full order, so one busy partition or hour is
    spread over many blocks); the previous commit is found inside a block with
    a window and across block edges from the last commit of the previous block.
    """
    spark = commits.sparkSession
    order = ["commit_time", "committed_offset"]
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = commits.select(*PARTITION_KEYS, *order).dropDuplicates()
    ranged = (distinct.repartitionByRange(n, *PARTITION_KEYS, *order)
              .withColumn("_block", F.spark_partition_id()))
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    w = Window.partitionBy(*PARTITION_KEYS, "_block").orderBy(*order)
    ranged = ranged.withColumn("_prev", F.lag("committed_offset").over(w))
    lasts = ranged.groupBy(*PARTITION_KEYS, "_block").agg(
        F.max(F.struct(*order)).committed_offset.alias("_last"))
    edge = Window.partitionBy(*PARTITION_KEYS).orderBy("_block")
    lasts = lasts.select(*PARTITION_KEYS, "_block", F.lag("_last").over(edge).alias("_prev_block_last"))
    joined = ranged.join(lasts, [*PARTITION_KEYS, "_block"])
    prev = F.coalesce("_prev", "_prev_block_last")
    return (joined.filter(F.col("committed_offset") < prev)
            .select(*PARTITION_KEYS, "commit_time", "committed_offset",
                    prev.alias("previous_offset"),
                    (prev - F.col("committed_offset")).alias("replayed")))


def resume_points(commits: DataFrame, records: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Where ``group_id`` resumes on each partition of ``topic``: its last commit, else earliest."""
    parts = (records.filter(F.col("topic") == topic).groupBy("topic", "partition")
             .agg(F.min("offset").alias("_earliest")))
    last = latest_commits(commits.filter((F.col("group_id") == group_id) & (F.col("topic") == topic)))
    return (parts.join(last.drop("group_id"), ["topic", "partition"], "left")
            .select("topic", "partition",
                    F.coalesce("committed", "_earliest").alias("resume_offset")))


def remaining_records(commits: DataFrame, records: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records of ``topic`` at or after the group's resume point, with ``resume_offset``."""
    points = small_side(resume_points(commits, records, group_id, topic))
    return (records.filter(F.col("topic") == topic)
            .join(points, ["topic", "partition"])
            .filter(F.col("offset") >= F.col("resume_offset"))
            .select(*records.columns, "resume_offset"))


def time_to_processing(records: DataFrame, commits: DataFrame, blocks: int | None = None) -> DataFrame:
    """Every record once per group that commits on its partition, with ``processed_at``: the
    first commit time past the record's offset, null while there is none. Rewinds change nothing.

    Records and commits are sorted together by offset and cut into ``blocks`` ranges. A running
    minimum from the end of a range finds the earliest commit in it, and the minimum of the
    later ranges, one row each, continues it; so no task holds a whole partition.
    """
    spark = commits.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = commits.select(*PARTITION_KEYS).distinct()
    read = records.select("topic", "partition", "offset", "timestamp").dropDuplicates(["topic", "partition", "offset"]).join(
        small_side(groups), ["topic", "partition"])
    # A commit at offset n covers the offsets below n.
    done = commits.groupBy(*PARTITION_KEYS, (F.col("committed_offset") - 1).alias("offset")).agg(F.min("commit_time").alias("done_at"))
    events = read.unionByName(done, allowMissingColumns=True).repartitionByRange(n, *PARTITION_KEYS, "offset").withColumn(
        "block", F.spark_partition_id())
    ensure_checkpoint_dir(spark)
    events = events.checkpoint()
    later = Window.partitionBy(*PARTITION_KEYS).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    after = events.groupBy(*PARTITION_KEYS, "block").agg(F.min("done_at").alias("first")).select(
        *PARTITION_KEYS, "block", F.min("first").over(later).alias("done_later"))
    within = Window.partitionBy(*PARTITION_KEYS, "block").orderBy(F.desc("offset"))  # a range: equal offsets count together
    return events.withColumn("done_here", F.min("done_at").over(within)).where("timestamp IS NOT NULL").join(
        small_side(after), [*PARTITION_KEYS, "block"]).select(
        *PARTITION_KEYS, "offset", "timestamp", F.least("done_here", "done_later").alias("processed_at"))


def daily_latency(processed: DataFrame) -> DataFrame:
    """Latency in microseconds per group, topic and day of :func:`time_to_processing` rows.

    The 95th percentile is a latency whose rank is within 0.1 % of the exact one."""
    took = F.unix_micros("processed_at") - F.unix_micros("timestamp")
    return processed.groupBy("group_id", "topic", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("records"), F.count_if(F.col("processed_at").isNull()).alias("pending"),
        F.percentile_approx(took, 0.95, 1000).alias("p95_us"), F.max(took).alias("max_us"))


def lag_history(commits: DataFrame, appends: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """How far each group was behind its topics at every full hour from ``first`` to ``last``.

    Commits and appends are first reduced to the last of each hour, so what is carried from
    hour to hour is one row per partition and hour, whatever the size of the logs.
    """
    def by_hour(log: DataFrame, time: str) -> DataFrame:
        start = F.date_trunc("hour", time)
        end = F.when(F.col(time) == start, start).otherwise(start + F.expr("INTERVAL 1 HOUR"))
        return log.withColumn("hour", F.greatest(end, F.lit(first))).where(F.col("hour") <= F.lit(last))

    positions = by_hour(commits, "commit_time").groupBy(*PARTITION_KEYS, "hour").agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("position"))
    ends = by_hour(appends, "append_time").groupBy("topic", "partition", "hour").agg((F.max("offset") + 1).alias("end"))
    hours = positions.groupBy(*PARTITION_KEYS).agg(F.min("hour").alias("since")).select(
        *PARTITION_KEYS, "since", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    so_far = Window.partitionBy(*PARTITION_KEYS).orderBy("hour")
    held = hours.join(positions, [*PARTITION_KEYS, "hour"], "left").join(ends, ["topic", "partition", "hour"], "left").select(
        "group_id", "topic", "hour", "since", F.max("position").over(so_far)["committed_offset"].alias("committed"),
        F.max("end").over(so_far).alias("end")).where("hour >= since")
    lag = F.greatest(F.coalesce(F.col("end") - F.col("committed"), F.lit(0)), F.lit(0))
    return held.groupBy("group_id", "topic", "hour").agg(
        F.count("*").alias("partitions"), F.sum(lag).alias("total_lag"), F.max(lag).alias("max_lag"))
