"""What a run of rules wrote: copies, per-topic summaries, top keys, compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.rules import Rule
from ..sources.tables import COORDINATES

VIEW_SCHEMA = "key string, topic string, partition int, offset bigint, timestamp timestamp, value string"


def duplicate_outputs(routed: DataFrame) -> DataFrame:
    """Source records written more than once into the same output topic."""
    return (routed.groupBy("output_topic", *COORDINATES).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def sink_summary(spark: SparkSession, routed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows, distinct source records and contributing rules per configured output topic."""
    topics = spark.createDataFrame(sorted({(r.output_topic,) for r in rules if r.output_topic}),
                                   "output_topic string")
    got = routed.groupBy("output_topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*COORDINATES).alias("source_records"),
        F.count_distinct("rule_name").alias("rules"))
    return topics.join(got, "output_topic", "left").select(
        "output_topic", *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
                          for c in ("rows", "source_records", "rules")])


def top_keys(routed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most forwarded rows per output topic (ties by key).

    ``row_number() <= k`` lets Spark keep only ``k`` rows per topic in every
    task before the ranking shuffle.
    """
    counts = (routed.filter(F.col("key").isNotNull()).groupBy("output_topic", "key")
              .agg(F.count(F.lit(1)).alias("forwarded")))
    w = Window.partitionBy("output_topic").orderBy(F.col("forwarded").desc(), F.col("key").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("output_topic", F.col("rank").cast("int"), "key", "forwarded"))


def latest_per_key(records: DataFrame) -> DataFrame:
    """Latest record per non-null key (timestamp, then coordinates), null payloads included."""
    latest = F.max(F.struct("timestamp", "topic", "partition", "offset", "value"))
    return (records.filter(F.col("key").isNotNull()).groupBy("key").agg(latest.alias("_l"))
            .select("key", "_l.topic", "_l.partition", "_l.offset", "_l.timestamp", "_l.value"))


def compacted(records: DataFrame) -> DataFrame:
    """Latest record of every key that is not deleted by a null payload."""
    return latest_per_key(records).where("value IS NOT NULL")


def merge_latest(records: DataFrame, table: str) -> None:
    """Bring the compacted view in ``table`` up to date with ``records``.

    Every merge writes the whole view, into the older one of two slots, so the view before it
    can be read until the new one is complete. Deleted keys stay as null payloads, so that an
    older record which comes later does not bring them back.
    """
    spark = records.sparkSession
    new = latest_per_key(records)
    new.limit(0).withColumn("version", F.lit(0)).write.mode("ignore").parquet(f"{table}/slot=0")
    versions = spark.read.schema(f"{VIEW_SCHEMA}, version int").parquet(table)
    last = versions.agg(F.max("version")).first()[0] or 0
    kept = versions.where(F.col("version") == last).drop("version")
    (latest_per_key(kept.select(*new.columns).unionByName(new)).withColumn("version", F.lit(last + 1))
     .write.mode("overwrite").parquet(f"{table}/slot={(last + 1) % 2}"))


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The compacted view: the latest record of every key that is not deleted."""
    versions = spark.read.schema(f"{VIEW_SCHEMA}, version int").option("ignoreMissingFiles", "true").parquet(table)
    last = versions.agg(F.max("version").alias("last"))
    return versions.join(F.broadcast(last), F.col("version") == F.col("last")).where("value IS NOT NULL").select(
        "key", "topic", "partition", "offset", "timestamp", "value")
