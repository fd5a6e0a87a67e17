"""The filter service: every rule of a set over a growing feed, kept in one folder.

Three kinds of streaming queries hand records on to each other, each with a checkpoint of
its own beside what it writes:

* *decide* parses every record of an input once, for all rules that read it, and writes
  forwarded records by output topic, and for each record a list of what the rules decided;
* *deliver* appends what all of them forwarded to one output topic to that topic's folder;
* *count* adds up each rule's totals from these lists.

The feed is one input. Every output topic that other rules read is another: its folder is
read back as a stream while it grows. All writes go through Spark's file sink, whose log a
reading stream follows, so a batch repeated after a failure is neither written nor read
twice. No query shuffles records or keeps state.

A folder outlives its runs. A new run continues where the last one ended, and may bring
other patterns, paths or actions: they decide the records that come after. Rules that add or
change *topics* need a new folder, as streams cannot change their inputs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from graphlib import TopologicalSorter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.counts import COUNT_COLUMNS, rules_frame
from ..plans.routing import RulePlan
from ..plans.rules import Rule, require_valid
from ..sources.sinks import ROUTED_COLUMNS, ROUTED_SCHEMA
from ..sources.tables import RECORD_COLUMNS, read_folder_stream
from .runner import stop_all, with_session_conf

#: The input that does not come from a rule.
FEED = "feed"
#: Where the lists of decisions are kept, one for each record.
LISTS, LIST_SCHEMA = "decisions", "decided array<struct<rule_name:string,forwarded:boolean>>, fate string"
SENT, REMOVED = "sent", "removed"
#: A task writes to so many folders at once. Only if it needs more does it sort its rows by folder.
OPEN_FOLDERS = 32
TOTALS_SCHEMA = "rule_name string, in_count bigint, out_count bigint, filtered_count bigint, last_batch bigint"


def checkpoint_of(folder: str) -> str:
    """Checkpoint folder kept inside an output folder, where readers skip it."""
    return folder.rstrip("/") + "/_checkpoint"


def topic_name(topic: str) -> str:
    """A topic's name as part of a path; any text can be a topic, also an empty one."""
    return "topic-" + quote(topic, safe="")


def topic_folder(root: str, topic: str) -> str:
    """Output folder of one topic under a service's folder."""
    return f"{root.rstrip('/')}/{topic_name(topic)}"


def append_to_folder(df: DataFrame, folder: str, name: str, every: str | None = None,
                     partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Start appending a stream to a parquet folder, checkpoint kept with it.

    Looks for new input ``every`` so often; without it, takes what there is and stops.
    """
    w = (df.writeStream.format("parquet").outputMode("append").queryName(f"{name}-{uuid.uuid4().hex[:8]}")
         .option("path", folder).option("checkpointLocation", checkpoint_of(folder)).option("compression", "zstd"))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return (w.trigger(processingTime=every) if every else w.trigger(availableNow=True)).start()


class FilterService:
    """All rules of a set over one feed, writing under ``root``. Rules are checked first."""

    def __init__(self, spark: SparkSession, rules: Sequence[Rule], root: str, on_null: str = "unreadable"):
        require_valid(spark, rules)
        self.spark, self.rules, self.root, self.on_null = spark, list(rules), root.rstrip("/"), on_null
        self.queries: list[StreamingQuery] = []

    def start(self, feed: DataFrame, every: str = "10 seconds") -> FilterService:
        """Start every query, those first whose output others read."""
        written, read = ({getattr(r, side) for r in self.rules} for side in ("output_topic", "input_topic"))
        order = TopologicalSorter({})
        for r in self.rules:
            order.add(r.output_topic, r.input_topic)
        try:
            self._decide(FEED, feed, self.rules, every)
            for topic in order.static_order():
                if topic in written:
                    self._deliver(topic, sorted({topic_name(r.input_topic) for r in self.rules
                                                 if r.output_topic == topic and r.input_topic in written}), every)
                if topic in written & read:
                    again = read_folder_stream(self.spark, topic_folder(self.root, topic), ROUTED_SCHEMA)
                    self._decide(topic_name(topic), again.select(*RECORD_COLUMNS).withColumn("read_from", F.lit(topic)),
                                 [r for r in self.rules if r.input_topic == topic], every)
        except Exception:
            self.stop()
            raise
        return self

    def _decide(self, source: str, records: DataFrame, rules: Sequence[Rule], every: str) -> None:
        if source == FEED:
            records = records.withColumn("read_from", F.col("topic"))
        plan = RulePlan(rules, topic="read_from", on_null=self.on_null, fuse_chains=False)
        sent = F.col("output_topic").isNotNull()
        decided = plan.decisions(records, listed=True).select(
            "rule_name", *[F.when(sent, F.col(c)).alias(c) for c in RECORD_COLUMNS], "output_topic", "decided",
            F.when(sent, F.concat(F.lit("to-"), "output_topic")).otherwise(LISTS).alias("fate"))
        self.queries.append(append_to_folder(decided, self._decided(source), f"decide-{source}", every, ["fate"]))

        totals = f"{self.root}/totals/input={source}"
        self.spark.createDataFrame([], TOTALS_SCHEMA).write.mode("ignore").parquet(f"{totals}/slot=0")
        lists = read_folder_stream(self.spark, self._decided(source), LIST_SCHEMA).where(F.col("fate") == LISTS)
        fates = lists.select(F.explode("decided").alias("rule")).where("rule IS NOT NULL").select(
            "rule.rule_name", F.when(F.col("rule.forwarded"), SENT).otherwise(REMOVED).alias("fate"))
        self.queries.append(fates.writeStream.queryName(f"count-{source}-{uuid.uuid4().hex[:8]}").foreachBatch(
            lambda batch, batch_id: add_to_totals(batch, batch_id, totals)).option(
            "checkpointLocation", checkpoint_of(totals)).trigger(processingTime=every).start())

    def _deliver(self, topic: str, inputs: Sequence[str], every: str) -> None:
        parts = [read_folder_stream(self.spark, self._decided(source), f"{ROUTED_SCHEMA}, fate string").where(
            F.col("fate") == f"to-{topic}") for source in (FEED, *inputs)]
        routed = reduce(DataFrame.unionByName, parts).select(*ROUTED_COLUMNS)
        self.queries.append(append_to_folder(routed, topic_folder(self.root, topic), f"deliver-{topic}", every))

    def _decided(self, source: str) -> str:
        return f"{self.root}/decided/{source}"

    def process_all(self) -> None:
        """Wait until every query has processed all there is, in the order in which they hand on.

        If one fails, stops them all and raises.
        """
        for q in self.queries:
            try:
                q.processAllAvailable()
            except Exception as err:
                stop_all(self.queries, f"query {q.name} failed: {err}")

    def stop(self) -> None:
        for q in self.queries:
            q.stop()

    def totals(self) -> DataFrame:
        """In, out and filtered counts per rule since the first start, zeros included. Can be
        read while the service runs."""
        kept = read_totals(self.spark, f"{self.root}/totals").groupBy("rule_name").agg(
            *[F.sum(c).alias(c) for c in COUNT_COLUMNS])
        return rules_frame(self.spark, self.rules).select("rule_name").join(kept, "rule_name", "left").select(
            "rule_name", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNT_COLUMNS])

    def outputs(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Everything in the folders of ``topics``, by default of all output topics."""
        folders = [self.spark.read.schema(ROUTED_SCHEMA).parquet(topic_folder(self.root, t)).select(*ROUTED_COLUMNS)
                   for t in topics or sorted({r.output_topic for r in self.rules})]
        return reduce(DataFrame.unionByName, folders, self.spark.createDataFrame([], ROUTED_SCHEMA).select(*ROUTED_COLUMNS))


def add_to_totals(decided: DataFrame, batch_id: int, folder: str) -> None:
    """Add a batch to the totals in ``folder``, unless they hold it already.

    Totals remember the last batch in them. Two slots are written in turn, so the earlier
    totals stand until the new ones are complete, and there are never more than two.
    """
    spark = decided.sparkSession
    kept = read_totals(spark, folder)
    last = kept.agg(F.max("last_batch")).first()[0]
    if last is not None and last >= batch_id:
        return
    removed = F.col("fate") == REMOVED
    counts = decided.groupBy("rule_name").agg(
        F.count("*").alias("in_count"), F.count_if(~removed).alias("out_count"), F.count_if(removed).alias("filtered_count"))
    (kept.select("rule_name", *COUNT_COLUMNS).unionByName(counts).groupBy("rule_name")
     .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]).withColumn("last_batch", F.lit(batch_id).cast("long"))
     .coalesce(1).write.mode("overwrite").parquet(f"{folder}/slot={batch_id % 2}"))


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The newest totals of one input, or of each input below ``folder``."""
    every = spark.read.schema(TOTALS_SCHEMA).option("ignoreMissingFiles", "true").option("recursiveFileLookup", "true") \
        .parquet(folder).withColumn("input", F.regexp_extract(F.col("_metadata.file_path"), "/input=([^/]*)/", 1))
    # Newer totals hold all rules of the earlier ones, and no count ever falls.
    return every.groupBy("input", "rule_name").agg(*[F.max(c).alias(c) for c in (*COUNT_COLUMNS, "last_batch")])


def run_service(spark: SparkSession, feed: DataFrame, rules: Sequence[Rule], root: str,
                on_null: str = "unreadable", every: str = "50 milliseconds") -> FilterService:
    """Run the service until it has processed all there is, then stop it."""
    def run() -> FilterService:
        service = FilterService(spark, rules, root, on_null).start(feed, every)
        try:
            service.process_all()
        finally:
            service.stop()
        return service

    # The file sink asks the session for this at every batch, so it holds until the queries have stopped.
    return with_session_conf(feed.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FOLDERS)}, run)
