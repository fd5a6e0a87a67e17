"""Jobs over the sf0.01 tables against the Python model of the same rules."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from jsonsieve.jobs import payloads, rule_runs, streams, topic_shape
from jsonsieve.plans import RuleError
from tests import model

SF = "sf0.01"


@pytest.fixture(scope="module", params=[SF, "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def rows(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "state_changes.parquet")).to_pylist()


@pytest.fixture(scope="module")
def rules(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "filter_rules.parquet")).to_pylist()


def coords(r):
    return (r["topic"], r["partition"], r["offset"])


def unique(rows):
    return {coords(r): r for r in rows}


def test_field_extract_and_status(spark, tables_dir, rows):
    got = {(r.topic, r.partition, r.offset): r.field
           for r in payloads.json_field_extract(spark, tables_dir).collect()}
    want = {c: model.field(r["value"], "attributes.friendly_name") for c, r in unique(rows).items()}
    assert got == want
    got = {(r.topic, r.partition, r.offset): (r.status, r.field)
           for r in payloads.payload_status_rows(spark, tables_dir).collect()}
    want = {c: model.walk(r["value"], "attributes.friendly_name") for c, r in unique(rows).items()}
    assert got == want
    statuses = collections.Counter(s for s, _ in want.values())
    assert set(statuses) == {"ok", "missing", "unsupported", "malformed", "null_payload"}


def test_multi_path(spark, tables_dir, rows):
    got = {(r.topic, r.partition, r.offset): r.asDict()
           for r in payloads.json_field_multi_path(spark, tables_dir).collect()}
    for c, r in unique(rows).items():
        for name, path in payloads.MULTI_PATHS.items():
            assert got[c][name] == model.field(r["value"], path), (c, name)


def test_full_match_flags(spark, tables_dir, rows):
    got = {(r.topic, r.partition, r.offset): r.matched
           for r in payloads.field_full_match(spark, tables_dir).collect()}
    want = {c: model.full_match(model.field(r["value"], "state"), "[0-9]{1,2}")
            for c, r in unique(rows).items()}
    assert got == want


def _multiset(df_rows, cols):
    return collections.Counter(tuple(_plain(r[c]) for c in cols) for r in df_rows)


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple((h["key"], bytes(h["value"]) if h["value"] is not None else None)
                     if isinstance(h, dict) else (h.key, bytes(h.value) if h.value is not None else None)
                     for h in v)
    return v


COLS = ("topic", "partition", "offset", "timestamp", "key", "value", "headers")


def test_keep_and_drop_split_the_topic(spark, tables_dir, rows):
    home = [r for r in rows if r["topic"] == "home.states.raw"]
    keep = [r.asDict() for r in payloads.keep_matching_job(spark, tables_dir).collect()]
    drop = [r.asDict() for r in payloads.drop_matching_job(spark, tables_dir).collect()]
    want_keep = [r for r in home if model.forwards(
        r["value"], "attributes.friendly_name", ".*Temperature/Humidity Sensor (.*) Battery", False)]
    want_drop = [r for r in home if model.forwards(
        r["value"], "entity_id", "sensor.(.*)_thermal_comfort_dewpoint", True)]
    assert _multiset(keep, COLS) == _multiset(want_keep, COLS)
    assert _multiset(drop, COLS) == _multiset(want_drop, COLS)
    metered = payloads.metered_filter_job(spark, tables_dir).first()
    assert (metered.in_count, metered.out_count, metered.filtered_count) == (
        len(home), len(want_drop), len(home) - len(want_drop))


def test_run_all_rules(spark, tables_dir, rows, rules):
    if refuses(spark, rule_runs.run_filter_rules, tables_dir, rules):
        return
    want = model.run_rules(rows, rules)
    want_rows = _multiset([{"rule_name": n, "output_topic": o, **r} for n, o, r in want],
                          ("rule_name", "output_topic") + COLS)
    got = [r.asDict() for r in rule_runs.run_filter_rules(spark, tables_dir).collect()]
    assert _multiset(got, ("rule_name", "output_topic") + COLS) == want_rows
    streamed = [r.asDict() for r in streams.stream_filter_rules(spark, tables_dir).collect()]
    assert _multiset(streamed, ("rule_name", "output_topic") + COLS) == want_rows

    outs = collections.Counter(n for n, _, _ in want)
    ins = collections.Counter()
    by_out = collections.defaultdict(int)
    for n, o, _ in want:
        by_out[o] += 1
    for r in rules:
        ins[r["rule_name"]] = (sum(1 for x in rows if x["topic"] == r["input_topic"])
                               + sum(1 for n, o, _ in want if o == r["input_topic"]))
    for job in (rule_runs.run_filter_rules_metered, streams.stream_metered_counts):
        got = {r.rule_name: (r.in_count, r.out_count, r.filtered_count)
               for r in job(spark, tables_dir).collect()}
        assert got == {n: (ins[n], outs[n], ins[n] - outs[n]) for n in ins}


def test_chain_and_fan_in(spark, tables_dir, rows, rules):
    rules = [r for r in rules if r["rule_name"] in ("no_dewpoint", "garage_power", "clean_celsius")]
    want = model.run_rules(rows, rules)
    chained = [r for n, _, r in want if n == "clean_celsius"]
    got = [r.asDict() for r in rule_runs.chained_rules(spark, tables_dir).collect()]
    assert _multiset(got, COLS) == _multiset(chained, COLS)
    got = [r.asDict() for r in streams.stream_chained_rules(spark, tables_dir).collect()]
    assert _multiset(got, COLS) == _multiset(chained, COLS)
    fan_in = [{"rule_name": n, **r} for n, _, r in want if n in ("no_dewpoint", "garage_power")]
    got = [r.asDict() for r in rule_runs.fan_in_merge(spark, tables_dir).collect()]
    assert _multiset(got, ("rule_name",) + COLS) == _multiset(fan_in, ("rule_name",) + COLS)


def test_rule_change_diff(spark, tables_dir, rows):
    want = {}
    for c, r in unique(rows).items():
        if c[0] != "home.states.raw":
            continue
        f = model.field(r["value"], "entity_id")
        old = not model.full_match(f, "sensor.(.*)_thermal_comfort_dewpoint")
        new = not model.full_match(f, "sensor\\..*_dewpoint")
        if old != new:
            want[c] = ("gained" if new else "lost", f)
    got = {(r.topic, r.partition, r.offset): (r.change, r.field)
           for r in payloads.rule_change_diff(spark, tables_dir).collect()}
    assert got == want


def test_walk_differences(spark, tables_dir, rows):
    want = collections.Counter()
    recs = collections.Counter()
    for c, r in unique(rows).items():
        for p in payloads.DIFF_PATHS:
            recs[(c[0], p)] += 1
            if model.field(r["value"], p) != model.strict(r["value"], p):
                want[(c[0], p)] += 1
    got = {(r.topic, r.path): (r.records, r.differing)
           for r in payloads.lenient_vs_strict_walk_diff(spark, tables_dir).collect()}
    assert got == {k: (recs[k], want[k]) for k in recs}


def test_resume_and_restart(spark, tables_dir, rows, rules):
    got = topic_shape.resume_from_committed(spark, tables_dir).collect()
    assert all(r.offset >= r.resume_offset for r in got)
    remaining = [r.asDict() for r in got]
    home_rules = [r for r in rules if r["input_topic"] == "home.states.raw"]
    if refuses(spark, topic_shape.restart_from_group_commits, tables_dir, home_rules):
        return
    want = model.run_rules([{k: v for k, v in r.items() if k != "resume_offset"} for r in remaining],
                           home_rules)
    restarted = [r.asDict() for r in topic_shape.restart_from_group_commits(spark, tables_dir).collect()]
    assert _multiset(restarted, ("rule_name",) + COLS) == _multiset(
        [{"rule_name": n, **r} for n, _, r in want], ("rule_name",) + COLS)


def refuses(spark, job, tables_dir, rules):
    """True (after checking the job stops and names them) when some rule is incomplete."""
    bad = model.incomplete(rules)
    if not bad:
        return False
    with pytest.raises(RuleError, match=bad[0]):
        job(spark, tables_dir)
    return True
