"""Kafka endpoints: a topic read as records and a topic written from survivors.

Reading uses Spark's Kafka source from the earliest offset with headers; the
binary key and value are decoded with :func:`jsonsieve.sources.frames.decode_frames`.
Writing sends only ``key``, ``value`` and ``headers``: Spark's Kafka sink would
take a ``topic`` or ``partition`` column as routing, so the source's are dropped.
The connector jar must be on the classpath; without it ``format("kafka")`` fails.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.routing import RulePlan
from ..plans.rules import require_valid
from .frames import with_text


#: Settings of Spark's Kafka source and sink, which are no settings of the Kafka client.
SPARK_OPTIONS = frozenset("""assign subscribe subscribePattern startingOffsets endingOffsets startingTimestamp endingTimestamp
    startingOffsetsByTimestamp endingOffsetsByTimestamp startingOffsetsByTimestampStrategy failOnDataLoss includeHeaders
    maxOffsetsPerTrigger minOffsetsPerTrigger maxTriggerDelay minPartitions maxRecordsPerPartition groupIdPrefix
    kafkaConsumer.pollTimeoutMs fetchOffset.numRetries fetchOffset.retryIntervalMs topic""".split())


def kafka_options(bootstrap_servers: str, settings: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source and sink: its own as they are, those of the Kafka client
    with the prefix ``kafka.``."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    for k, v in (settings or {}).items():
        opts[k if k.startswith("kafka.") or k in SPARK_OPTIONS else f"kafka.{k}"] = v
    return opts


def read_options(topics: str, bootstrap_servers: str, settings: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options that read ``topics`` (separated by commas) with headers, from the earliest offset
    unless the settings say otherwise. ``maxOffsetsPerTrigger`` bounds the batches of a backlog."""
    return {"subscribe": topics, "startingOffsets": "earliest", "includeHeaders": "true"} | kafka_options(bootstrap_servers, settings)


def starting_offsets(positions: DataFrame) -> str:
    """The ``startingOffsets`` option for an application's own positions: ``topic``, ``partition``
    and ``next_offset``, one row per partition, as its commit log holds them."""
    offsets: dict[str, dict[str, int]] = {}
    for r in positions.select("topic", "partition", "next_offset").collect():
        offsets.setdefault(r.topic, {})[str(r.partition)] = r.next_offset
    return json.dumps(offsets)


def read_topic(spark: SparkSession, topic: str, bootstrap_servers: str,
               settings: Mapping[str, str] | None = None, streaming: bool = True) -> DataFrame:
    """Frames of one topic: binary key, value and headers (see :func:`read_options`)."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**read_options(topic, bootstrap_servers, settings)).load()


def sink_columns(df: DataFrame) -> DataFrame:
    """Only what a Kafka sink should receive: key, value and headers, unchanged."""
    def as_binary(c: str):
        return F.col(c) if dict(df.dtypes)[c] == "binary" else F.col(c).cast("binary")
    return df.select(as_binary("key").alias("key"), as_binary("value").alias("value"), "headers")


def write_topic(df: DataFrame, topic: str, bootstrap_servers: str, checkpoint: str,
                settings: Mapping[str, str] | None = None):
    """Start appending a stream of survivors to a Kafka topic."""
    return (sink_columns(df).writeStream.format("kafka")
            .options(**kafka_options(bootstrap_servers, settings)).option("topic", topic)
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def routed_frames(frames: DataFrame, rules, on_null: str = "unreadable") -> DataFrame:
    """What a Kafka sink receives from a rule set over binary frames.

    Rules match on the repaired payload text; the sink gets the original key,
    value and header bytes, and ``topic`` set to the rule's output topic, which
    is how Spark's Kafka sink routes rows. Chains are not fused: a rule reading
    another rule's output topic reads it back from Kafka.
    """
    plan = RulePlan(rules, payload="value_text", on_null=on_null, fuse_chains=False)
    return (plan.route(with_text(frames))
            .select("key", "value", "headers", F.col("output_topic").alias("topic")))


def start_kafka_rules(spark: SparkSession, rules, bootstrap_servers: str, checkpoint: str,
                      settings: Mapping[str, str] | None = None, on_null: str = "unreadable"):
    """Run a rule set between Kafka topics: one query reads every input topic once
    from the earliest offset and writes each survivor to its rule's output topic."""
    require_valid(spark, rules)
    topics = ",".join(sorted({r.input_topic for r in rules}))
    source = read_topic(spark, topics, bootstrap_servers, settings)
    return (routed_frames(source, rules, on_null).writeStream.format("kafka")
            .options(**kafka_options(bootstrap_servers, settings))
            .option("checkpointLocation", checkpoint).outputMode("append").start())
