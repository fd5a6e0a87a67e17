"""Readers and sinks: dump text files and Kafka-shaped frames. Rows are made up for the tests."""

import datetime as dt
import os
import tempfile

from jsonsieve.operators.frames import passthrough
from jsonsieve.plans import Rule
from jsonsieve.sources.files import read_dump_files, write_dump_lines
from jsonsieve.sources.frames import decode_frames
from jsonsieve.sources.kafka import kafka_options, sink_columns


def test_dump_files_keep_lines_as_stored(spark):
    # many small splits, so line numbers must be stitched across splits
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "battery_a.json"), "wb") as f:
        f.write('﻿{"a":1}\r\n\r\n{"b":2}\r\n\n\n'.encode("utf-8"))
    with open(os.path.join(folder, "thermal_comfort_b.json"), "wb") as f:
        f.write(b'{"c":3}\n{"d":')
    got = sorted(tuple(r) for r in read_dump_files(spark, folder).collect())
    assert got == [("battery_a.json", 1, '﻿{"a":1}\r'), ("battery_a.json", 2, "\r"),
                   ("battery_a.json", 3, '{"b":2}\r'), ("battery_a.json", 4, ""), ("battery_a.json", 5, ""),
                   ("thermal_comfort_b.json", 1, '{"c":3}'), ("thermal_comfort_b.json", 2, '{"d":')]
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_kafka_shaped_frames_pass_through(spark):
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int, headers array<struct<key:string,value:binary>>")
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(bytearray(b"7"), bytearray(b'{"image":{"width":200},"name":"\xe9"}'), "c", 3, 10, t, 0,
             [{"key": "retry", "value": None}]),
            (None, bytearray(b'{"image":{"width":201}}'), "c", 3, 11, t, 1, [])]
    frames = spark.createDataFrame(rows, schema)
    decoded = decode_frames(frames).collect()
    assert decoded[0].value_text.endswith('"name":"�"}') and decoded[0].valid_utf8 is False
    assert decoded[1].key_text is None
    out = sink_columns(passthrough(frames, Rule.keep("w", "c", "image.width", "200")))
    assert out.columns == ["key", "value", "headers"]
    got = out.collect()
    assert len(got) == 1 and bytes(got[0].value) == bytes(rows[0][1])
    assert dict(out.dtypes) == {"key": "binary", "value": "binary",
                                "headers": "array<struct<key:string,value:binary>>"}
    assert kafka_options("b:9092", {"security.protocol": "SASL_SSL"}) == {
        "kafka.bootstrap.servers": "b:9092", "kafka.security.protocol": "SASL_SSL"}


def test_text_sink_keeps_lines(spark):
    lines = spark.createDataFrame([("battery_x.json", 2, '{"b":2}\r'), ("battery_x.json", 1, "﻿x")],
                                  "file_name string, line_no bigint, line string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    write_dump_lines(lines, folder)
    text = spark.read.text(folder, wholetext=True).select("value").first()[0]
    assert text == '﻿x\n{"b":2}\r\n'


def test_kafka_sink_frame_routes_by_topic(spark, data_dir):
    from jsonsieve.sources.kafka import routed_frames
    frames = spark.read.parquet(os.path.join(data_dir, "sf0.01", "topic_frames.parquet"))
    rules = [Rule.keep("wide", "catalog.items.raw", "image.width", "200", "catalog.wide"),
             Rule.keep("again", "catalog.wide", "id", ".*", "catalog.again")]
    out = routed_frames(frames, rules)
    assert out.columns == ["key", "value", "headers", "topic"]
    got = out.groupBy("topic").count().collect()
    assert {r.topic for r in got} == {"catalog.wide"}
    kept = passthrough(frames, rules[0])
    assert sorted(bytes(r.value) for r in out.collect()) == sorted(bytes(r.value) for r in kept.collect())


def test_dump_lines_round_trip_through_files(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "dump_lines.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/dumps"
    write_dump_lines(lines, folder)
    back = read_dump_files(spark, folder, named_folders=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in lines.collect())
