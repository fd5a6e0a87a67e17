"""Whole runs of small rule sets. The charging-station events are made up for the tests."""

import gzip
import json

import pytest
from pyspark.sql import Observation

from jsonsieve.jobs.rule_runs import rule_overlap_counts
from jsonsieve.operators.sketches import approx_distinct, size_quantiles
from jsonsieve.plans import Rule, RulePlan, observed_counts
from jsonsieve.sources.files import read_dump_files

SCHEMA = "topic string, partition int, offset bigint, key string, value string"


def plug(number, status, **more):
    return json.dumps({"plug": {"number": number, "status": status}, "tariff": {"zone": "north-7"}} | more)


RULES = [
    Rule.keep("faults", "plugs", "plug.status", "(?i)fault.*", "alarms"),
    Rule.dropping("not_idle", "plugs", "plug.status", "idle", "busy"),
    Rule.keep("second_plug", "alarms", "plug.number", "2", "alarms.second"),
]
EVENTS = [plug(1, "idle"), plug(2, "Faulted: earth leak"), plug(2, "charging"), plug(1, "fault"), "{broken", None]


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame([("plugs", 0, i, f"k{i}", v) for i, v in enumerate(EVENTS)], SCHEMA)


def test_plain_and_metered_runs_route_alike(feed):
    plan, seen = RulePlan(RULES), Observation("plugs")
    got = lambda df: sorted((r.output_topic, r.offset, r.value) for r in df.collect())
    plain = got(plan.route(feed))
    assert plain == got(plan.route(feed, seen))
    assert [(t, o) for t, o, _ in plain] == [
        ("alarms", 1), ("alarms", 3), ("alarms.second", 1), ("busy", 1), ("busy", 2), ("busy", 3), ("busy", 4), ("busy", 5)]
    assert all(v == EVENTS[o] for _, o, v in plain)  # text for text
    assert sorted(observed_counts(plan, seen)) == [("faults", 6, 2, 4), ("not_idle", 6, 5, 1), ("second_plug", 2, 1, 1)]


def test_compressed_dump_keeps_its_first_line(spark, tmp_path):
    for name, opened in (("a.json", open), ("b.json.gz", gzip.open)):
        with opened(tmp_path / name, "wb") as file:
            file.write(b'{"a":1}\n{"a":2}\n')
    got = {(r.file_name, r.line_no): r.line for r in read_dump_files(spark, str(tmp_path)).collect()}
    assert got == {(f, n): f'{{"a":{n}}}' for f in ("a.json", "b.json.gz") for n in (1, 2)}


def test_empty_keys_and_topics_without_payloads_are_counted(spark):
    df = spark.createDataFrame([("t", "", None), ("t", "a", None), ("t", None, None)], "topic string, key string, value string")
    assert approx_distinct(df, ["topic"], "key").collect()[0].approx_keys == 2
    row = size_quantiles(df, ["topic"], df["value"].cast("int")).collect()
    assert [(r.topic, r.p50, r.max_bytes) for r in row] == [("t", None, None)]


def test_overlap_counts_add_up(spark, sf001):
    for r in rule_overlap_counts(spark, sf001).collect():
        assert r.both + r.only_a + r.only_b + r.neither > 0, r
