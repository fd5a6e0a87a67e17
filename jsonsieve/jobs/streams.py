"""Streaming jobs: the filter service run continuously over growing feeds.

Each job processes everything available, stops, and returns what its sinks hold, so a run
can be checked against the batch job of the same name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.walk import field_status
from ..operators.frames import PASSTHROUGH_COLUMNS, passthrough
from ..plans.rules import upstream_rules
from ..session import run_dir
from ..sources.arrivals import ARRIVAL_SCHEMA
from ..sources.tables import FRAME_SCHEMA, RECORD_COLUMNS, read_folder_stream, read_records_stream, read_table_stream
from ..streaming.late_rates import late_rates, start_late_rates
from ..streaming.runner import await_all, start_stateful
from ..streaming.service import append_to_folder, checkpoint_of, run_service
from .common import HOME_TOPIC, configured_rules, rules_named, rules_reading
from .frames import WIDTH_RULE
from .service_runs import UTC, replay

#: Where the runs over late arrivals are cut.
WEEKS = [dt.datetime(2026, 3, day, tzinfo=UTC) for day in (8, 15, 22, 29)]


def stream_filter_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rules over the sensor topics as a stream; what every output topic's folder then holds."""
    rules = configured_rules(spark, tables_dir)
    return run_service(spark, read_records_stream(spark, tables_dir), rules, run_dir(spark, "stream-rules")).outputs()


def stream_metered_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rule in, out and filtered counts of the same run, added up batch by batch."""
    rules = configured_rules(spark, tables_dir)
    return run_service(spark, read_records_stream(spark, tables_dir), rules, run_dir(spark, "stream-metered")).totals()


def stream_fan_out_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home topic's rules fed by one read of the stream, a folder per output."""
    rules = rules_reading(configured_rules(spark, tables_dir), HOME_TOPIC)
    return run_service(spark, read_records_stream(spark, tables_dir), rules, run_dir(spark, "stream-fan-out")).outputs()


def stream_chained_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``home.clean`` is streamed into its folder by its rules, while ``clean_celsius`` reads
    that folder as it grows and writes ``home.clean.celsius``."""
    rules = configured_rules(spark, tables_dir, validate=False)
    (last,) = rules_named(rules, "clean_celsius")
    service = run_service(spark, read_records_stream(spark, tables_dir), upstream_rules(rules, last), run_dir(spark, "stream-chain"))
    return service.outputs([last.output_topic]).select(*RECORD_COLUMNS)


def stream_binary_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue frames filtered as a stream, as written to the topic, with where each came from.

    The topic's folder receives key, value, headers and timestamp only. It is fed from a
    folder beside it that keeps every survivor's source coordinates.
    """
    root = run_dir(spark, "stream-catalog")
    survivors, sink = root + "/survivors", root + "/topic"
    kept = passthrough(read_table_stream(spark, tables_dir, "topic_frames", FRAME_SCHEMA), WIDTH_RULE)
    await_all(spark, [append_to_folder(kept, survivors, "catalog-survivors")])
    sent = read_folder_stream(spark, survivors, kept.schema).select("key", "value", "headers", "timestamp")
    await_all(spark, [append_to_folder(sent, sink, "catalog-topic")])
    return spark.read.schema(kept.schema).parquet(survivors).select(*PASSTHROUGH_COLUMNS)


def filter_rates_stream_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rule rates per minute over the sensor topics as they arrived; records behind the
    watermark of their day of arrival are left out. A run takes a week of arrivals."""
    rules = configured_rules(spark, tables_dir)
    arriving, root = replay(spark, tables_dir), run_dir(spark, "stream-rates")
    for moment in (*WEEKS, None):
        arriving.advance(moment)
        feed = spark.readStream.schema(ARRIVAL_SCHEMA).parquet(arriving.feed)
        await_all(spark, [start_late_rates(feed, rules, root)])
    return late_rates(spark, root)


def status_totals(spark: SparkSession, feed: DataFrame, folder: str) -> DataFrame:
    """Running counts per topic and status of ``entity_id``. They live in the state kept in
    ``folder``, so a later call with the same folder adds only what is new in the feed."""
    table = folder + "/totals"
    counts = (feed.groupBy("topic", field_status("value", "entity_id")["status"].alias("status"))
              .agg(F.count(F.lit(1)).alias("rows")))

    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    q = start_stateful(spark, lambda: (
        counts.writeStream.outputMode("complete").foreachBatch(replace_totals)
        .option("checkpointLocation", checkpoint_of(folder)).trigger(availableNow=True).start()))
    await_all(spark, [q])
    return spark.read.parquet(table)


def stream_payload_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload status counts of the sensor topics, kept up over a stream."""
    return status_totals(spark, read_records_stream(spark, tables_dir), run_dir(spark, "stream-status"))
