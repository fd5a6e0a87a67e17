"""Jobs over whole feeds against plain Python: field catalog, lost records, migration, corrections."""

import bisect
import collections
import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest

from jsonsieve.jobs import payloads, rule_runs, service_runs, topic_shape
from jsonsieve.jobs.common import configured_rules, records, rules_named
from jsonsieve.operators.corrections import correct_output, write_by_day
from jsonsieve.operators.migration import renumber
from jsonsieve.plans import RuleError
from jsonsieve.sources.sinks import read_output_topics
from tests import model
from tests.test_service_runs import COLS, coords, forwarded, plain, table, utc


def folder_of(data_dir, sf):
    return os.path.join(data_dir, sf)


def members(obj, prefix=""):
    for key, v in obj.items():
        if "." in key:
            continue
        if isinstance(v, dict):
            yield prefix + key, "object"
            yield from members(v, f"{prefix}{key}.")
        else:
            small = type(v) is int and -2**31 <= v < 2**31
            yield prefix + key, ("integer" if small else "number" if type(v) in (int, float) else
                                 {str: "string", bool: "boolean", type(None): "null", list: "array"}[type(v)])


def catalog(rows):
    want = {}
    for r in {coords(r): r for r in rows}.values():
        for path, kind in members(model.parse_object(r["value"]) or {}):
            n, first, last = want.get((r["topic"], path, kind), (0, r["timestamp"], r["timestamp"]))
            want[r["topic"], path, kind] = n + 1, min(first, r["timestamp"]), max(last, r["timestamp"])
    return {k: (n, a.replace(tzinfo=None), b.replace(tzinfo=None)) for k, (n, a, b) in want.items()}


def by_key(df, keys):
    rows = [tuple(r) for r in df.collect()]
    found = {r[:keys]: r[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_field_catalog(spark, data_dir, sf):
    folder = folder_of(data_dir, sf)
    text = lambda raw: None if raw is None else raw.decode("utf-8", "replace")
    rows = table(folder, "state_changes") + [r | {"value": text(r["value"])} for r in table(folder, "topic_frames")]
    assert by_key(payloads.payload_field_catalog(spark, folder), 3) == catalog(rows)


def test_fields_at_any_depth(spark):
    """Payloads made up for the test."""
    deep = '{"a":' * 40 + "1" + "}" * 40
    texts = [deep, "{}", "[]", "", None, '{"a.b":{"c":1},"":{"":true},"x":[{"y":1}],"X":{}}', '﻿{"a":1}', '{"a":1,"a":2}',
             '{"n":1.0,"m":2147483648,"o":-2147483648,"p":1e3,"q":null,"r":"{{{"} tail', '{"k":99999999999999999999999}']
    time = dt.datetime(2026, 3, 1)
    rows = [("t", 0, i, time, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows * 2, "topic string, partition int, offset long, timestamp timestamp, value string")
    want = catalog([dict(zip(df.columns, r)) for r in rows])
    assert by_key(payloads.A.field_catalog(df), 3) == want
    assert ("t", ".".join("a" * 40), "integer") in want


def test_lost_records(spark, data_dir):
    folder = folder_of(data_dir, "sf0.01")
    rows = list({coords(r): r for r in table(folder, "state_changes")}.values())
    rules = [r for r in table(folder, "filter_rules") if r["input_topic"] != "lab.states.raw"]

    def expected(rules):
        kept = {coords(r) for _, _, r in model.run_rules(rows, rules)}
        want = collections.defaultdict(lambda: [0, 0, 0])
        for r in rows:
            lost = coords(r) not in kept
            bad = model.parse_object(r["value"]) is None
            for i, n in enumerate((1, lost, lost and bad)):
                want[r["topic"], r["key"]][i] += n
        return {k: tuple(v) for k, v in want.items() if v[1]}

    assert by_key(rule_runs.records_lost_by_all_rules(spark, folder), 2) == expected(table(folder, "filter_rules"))
    some = [r for r in configured_rules(spark, folder) if r.input_topic != "lab.states.raw"]
    assert by_key(rule_runs.A.lost_records(records(spark, folder), some), 2) == expected(rules)
    assert by_key(rule_runs.A.lost_records(records(spark, folder), []), 2) == expected([])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_positions_point_to_the_same_record(spark, data_dir, sf):
    folder = folder_of(data_dir, sf)
    old = collections.defaultdict(set)
    for name in ("state_changes", "topic_frames"):
        for r in table(folder, name):
            old[r["topic"], r["partition"]].add(r["offset"])
    old = collections.defaultdict(list, {k: sorted(v) for k, v in old.items()})
    last = {}
    for c in sorted(table(folder, "committed_offsets"), key=lambda c: (c["commit_time"], c["committed_offset"])):
        last[c["group_id"], c["topic"], c["partition"]] = c["committed_offset"]
    want = {}
    for key, at in last.items():
        new = bisect.bisect_left(old[key[1:]], at)
        want[key] = at, new, len(old[key[1:]]) - new
    assert by_key(topic_shape.migrate_topics_and_positions(spark, folder), 3) == want


def test_copied_topics_keep_order_and_content(spark, data_dir):
    folder = folder_of(data_dir, "sf0.01")
    rows = sorted({coords(r): r for r in table(folder, "state_changes")}.values(), key=coords)
    number, want = collections.Counter(), []
    for r in rows:
        want.append(r | {"new_offset": number[coords(r)[:2]]})
        number[coords(r)[:2]] += 1
    for blocks in (1, 7):
        got = renumber(records(spark, folder), blocks).collect()
        assert plain(got, (*COLS, "new_offset")) == plain(want, (*COLS, "new_offset"))


def corrected_run(folder):
    """Forwarded rows with the right pattern in the period and the old one at other times."""
    rows, rules = table(folder, "state_changes"), table(folder, "filter_rules")
    right = [r | {"filter_pattern": r"sensor\..*_humidex"} if r["rule_name"] == "no_dewpoint" else r for r in rules]
    inside = [r for r in rows if utc(9) <= r["timestamp"] < utc(12)]
    outside = [r for r in rows if not utc(9) <= r["timestamp"] < utc(12)]
    return forwarded(inside, right) + forwarded(outside, rules)


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(root) for f in fs if f.startswith("part-")}


def test_written_output_is_corrected(spark, data_dir):
    folder = folder_of(data_dir, "sf0.01")
    assert plain(service_runs.correct_written_output(spark, folder).collect(), ("rule_name", "output_topic", *COLS)) == corrected_run(folder)


def test_corrections_leave_the_rest_and_can_be_repeated(spark, data_dir):
    folder = folder_of(data_dir, "sf0.01")
    cols = ("rule_name", "output_topic", *COLS)
    rules, feed = configured_rules(spark, folder), records(spark, folder)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    write_by_day(rule_runs.routed_rows(spark, folder), root)
    (wrong,) = rules_named(rules, "no_dewpoint")
    before = files(root)
    with pytest.raises(RuleError):
        correct_output(feed, rules, replace(wrong, filter_pattern="("), utc(9), utc(12), root)
    assert files(root) == before
    for _ in range(2):
        correct_output(feed, rules, replace(wrong, filter_pattern=r"sensor\..*_humidex"), utc(9), utc(12), root)
        assert plain(read_output_topics(spark, root).collect(), cols) == corrected_run(folder)
    after = files(root)
    touched = {f for f in before.keys() | after.keys() if before.get(f) != after.get(f)}
    assert touched and all(any(f"/folder=topic-{t}/day=2026-03-{d}/" in f for t in ("home.clean", "home.clean.celsius")
                               for d in ("09", "10", "11")) for f in touched)


def test_a_correction_can_empty_a_day(spark, data_dir):
    folder = folder_of(data_dir, "sf0.01")
    (rule,) = [replace(r, output_topic="home: battery") for r in configured_rules(spark, folder) if r.name == "battery_only"]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    feed = records(spark, folder)
    write_by_day(rule_runs.RulePlan([rule]).route(feed), root)
    whole = read_output_topics(spark, root)
    noon = utc(10, 12)
    in_period = whole.where((whole.timestamp >= utc(9)) & (whole.timestamp < noon)).count()
    total = whole.count()
    correct_output(feed, [rule], replace(rule, filter_pattern="no such class"), utc(9), noon, root)
    left = read_output_topics(spark, root)
    assert in_period and left.count() == total - in_period
    assert left.where((left.timestamp >= utc(9)) & (left.timestamp < noon)).isEmpty()
