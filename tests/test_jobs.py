"""Jobs over the tables whose sinks or errors matter as much as their result, and Kafka options."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from jsonsieve.jobs import frames, payloads, rule_runs, streams
from jsonsieve.operators import outputs
from jsonsieve.operators.filters import apply_rule
from jsonsieve.plans import Rule
from jsonsieve.sources import kafka
from jsonsieve.sources.sinks import read_output_topics, write_by_output_topic
from jsonsieve.sources.tables import RECORD_SCHEMA as REC
from tests import model


def ts(seconds):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_a_strict_run_names_the_null_record(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    home = spark.read.parquet(f"{folder}/state_changes.parquet").where("topic = 'home.states.raw'")
    first = home.where("value IS NULL").orderBy("partition", "offset").first()
    assert [tuple(r) for r in payloads.strict_null_filter(spark, folder).collect()] == [("failed", first.partition, first.offset, 0)]
    clean = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{folder}/state_changes.parquet").where("topic != 'home.states.raw' OR value IS NOT NULL").write.parquet(
        f"{clean}/state_changes.parquet")
    kept = payloads.drop_matching_job(spark, clean).count()
    assert [tuple(r) for r in payloads.strict_null_filter(spark, clean).collect()] == [("completed", None, None, kept)]
    with pytest.raises(PySparkException, match="null payload .* home.states.raw, partition [0-9]+, offset [0-9]+"):
        apply_rule(home, Rule.keep("r", "home.states.raw", "state", "1"), on_null="fail").count()


def test_compacted_view_over_several_runs(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/view"
    record = lambda key, at, value: ("t", 0, at, ts(at), key, value, [])
    for rows, want in (([record("a", 1, "x"), record("b", 2, "y"), record(None, 3, "z")], {"a": "x", "b": "y"}),
                       ([record("a", 5, None), record("c", 4, "w")], {"b": "y", "c": "w"}),
                       ([record("a", 3, "old"), record("b", 1, "old"), record("c", 6, "v")], {"b": "y", "c": "v"}),
                       ([], {"b": "y", "c": "v"})):
        outputs.merge_latest(spark.createDataFrame(rows, REC), table)
        assert {r.key: r.value for r in outputs.read_latest(spark, table).collect()} == want
    assert len(os.listdir(table)) == 2


def test_fan_out_and_topic_folders(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = pq.read_table(f"{folder}/state_changes.parquet").to_pylist()
    rules = [r for r in pq.read_table(f"{folder}/filter_rules.parquet").to_pylist() if r["input_topic"] == "home.states.raw"]
    key = lambda name, topic, r: (name, topic, r["partition"], r["offset"], r["key"], r["value"])
    want = Counter(key(n, t, r) for n, t, r in model.run_rules(rows, rules))
    for job in (rule_runs.fan_out_route, streams.stream_fan_out_route):
        assert Counter(key(r.rule_name, r.output_topic, r) for r in job(spark, folder).collect()) == want
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    write_by_output_topic(spark.createDataFrame([("r", t, "p") for t in ("", "a/b", "c")], "rule_name string, output_topic string, key string"), out)
    assert {r.output_topic for r in read_output_topics(spark, out).collect()} == {"", "a/b", "c"}


def test_binary_passthrough_sinks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    content = lambda r: (r.timestamp, r.key and bytes(r.key), r.value and bytes(r.value),
                         None if r.headers is None else tuple((h.key, h.value and bytes(h.value)) for h in r.headers))
    stored = {(r.topic, r.partition, r.offset): content(r) for r in spark.read.parquet(f"{folder}/topic_frames.parquet").collect()}
    found = []
    for job in (frames.passthrough_binary_frames, streams.stream_binary_passthrough):
        got = job(spark, folder)
        rows = got.collect()
        assert rows and all(content(r) == stored[r.topic, r.partition, r.offset] for r in rows)
        sink = spark.read.parquet(os.path.dirname(os.path.dirname(got.inputFiles()[0])) + "/topic")
        assert sink.columns == ["key", "value", "headers", "timestamp"]
        assert Counter(map(content, sink.collect())) == Counter(map(content, rows))
        found.append(sorted((r.partition, r.offset) for r in rows))
    assert found[0] == found[1]


def test_kafka_options(spark):
    own = {"maxOffsetsPerTrigger": "1000", "failOnDataLoss": "false", "security.protocol": "SSL", "kafka.group.id": "g"}
    assert kafka.read_options("a,b", "host:9092", own) == {
        "kafka.bootstrap.servers": "host:9092", "subscribe": "a,b", "startingOffsets": "earliest", "includeHeaders": "true",
        "maxOffsetsPerTrigger": "1000", "failOnDataLoss": "false", "kafka.security.protocol": "SSL", "kafka.group.id": "g"}
    log = spark.createDataFrame([("a", 0, 5), ("a", 1, 7)], "topic string, partition int, next_offset long")
    positions = kafka.starting_offsets(log)
    assert json.loads(positions) == {"a": {"0": 5, "1": 7}}
    assert kafka.read_options("a", "h", {"startingOffsets": positions})["startingOffsets"] == positions
