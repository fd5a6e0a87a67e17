"""Batch runs of an application that starts from the positions it committed itself.

The commit log is a folder with one entry per run and partition. A run reads from where the
last entry ended, writes what its rules forward, and only then adds its own entry. A run that
ends before that leaves no entry; the next one does its work again and replaces its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.routing import RulePlan
from ..plans.rules import Rule, require_valid
from ..sources.sinks import write_run
from .commits import latest_commits
from .joins import small_side

ENTRY = ["topic", "partition", "start_offset", "next_offset", "read_count", "forwarded_count"]
LOG_SCHEMA = ("topic string, partition int, start_offset bigint, next_offset bigint, read_count bigint, "
              "forwarded_count bigint, committed_at timestamp, run int")


def read_commit_log(spark: SparkSession, folder: str) -> DataFrame:
    """All entries of a commit log, with the number of their ``run``."""
    return spark.read.schema(LOG_SCHEMA).parquet(folder)


def start_commit_log(partitions: DataFrame, commits: DataFrame, folder: str) -> None:
    """Begin a log as run 0: after the latest of one group's ``commits``, or with the ``earliest``
    offset of a partition without any. A log that exists is left as it is."""
    last = latest_commits(commits).select("topic", "partition", "committed")
    start = F.coalesce("committed", "earliest")
    (partitions.join(last, ["topic", "partition"], "left").select(
        "topic", "partition", start.alias("start_offset"), start.alias("next_offset"), F.lit(0).cast("long").alias("read_count"),
        F.lit(0).cast("long").alias("forwarded_count"), F.current_timestamp().alias("committed_at"), F.lit(0).alias("run"))
     .write.mode("ignore").partitionBy("run").parquet(folder))


def run_application(available: DataFrame, rules: Sequence[Rule], log: str, topics: str) -> int:
    """Forward the ``available`` records that no earlier run has read, and commit.

    Survivors are added to one folder per output topic under ``topics``. Returns the run's number.
    """
    spark = available.sparkSession
    require_valid(spark, rules)
    run = read_commit_log(spark, log).agg(F.max("run")).first()[0] + 1
    starts = small_side(read_commit_log(spark, log).where(F.col("run") == run - 1).select(
        "topic", "partition", F.col("next_offset").alias("start_offset")))
    left = available.join(starts, ["topic", "partition"]).where("offset >= start_offset").select(*available.columns)
    write_run(RulePlan(rules).route(left), topics, run)

    forwarded = spark.read.schema("topic string, partition int, folder string, run int").parquet(topics).where(
        F.col("run") == run).groupBy("topic", "partition").agg(F.count("*").alias("forwarded_count"))
    read = left.groupBy("topic", "partition").agg(F.count("*").alias("read_count"), (F.max("offset") + 1).alias("past"))
    entry = starts.join(read, ["topic", "partition"], "left").join(forwarded, ["topic", "partition"], "left").select(
        "topic", "partition", "start_offset", F.coalesce("past", "start_offset").alias("next_offset"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("read_count", "forwarded_count")])
    entry.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("overwrite").parquet(f"{log}/run={run}")
    return run
