"""The running service, its restarts and positions against plain Python over the same tables."""

import bisect
import collections
import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from jsonsieve.jobs import rule_runs, service_runs, streams, topic_shape
from jsonsieve.jobs.common import configured_rules, records
from jsonsieve.operators import applications
from jsonsieve.sources.tables import RECORD_SCHEMA, read_folder_stream
from jsonsieve.streaming.service import FilterService, run_service
from tests import model

COLS = ("topic", "partition", "offset", "timestamp", "key", "value")
HOUR = dt.timedelta(hours=1)


def utc(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def table(folder, name):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                r[k] = v.replace(tzinfo=dt.timezone.utc)
    return rows


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def rules(tables_dir):
    return table(tables_dir, "filter_rules")


@pytest.fixture(scope="module")
def arrived(tables_dir):
    """Records with the time they arrived."""
    return with_arrival(tables_dir)


def coords(r):
    return r["topic"], r["partition"], r["offset"]


def with_arrival(folder):
    log = {coords(r): r["append_time"] for r in table(folder, "log_appends")}
    return [r | {"arrived": log.get(coords(r), r["timestamp"])} for r in table(folder, "state_changes")]


def plain(rows, cols):
    """Counted rows; times as the session shows them, without a zone."""
    naive = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
    return collections.Counter(tuple(naive(r[c]) for c in cols) for r in rows)


def forwarded(rows, rules):
    return plain([{"rule_name": n, "output_topic": t, **r} for n, t, r in model.run_rules(rows, rules)],
                 ("rule_name", "output_topic", *COLS))


def test_totals_at_every_stop(spark, tables_dir, rules, arrived):
    got = {(r.stop, r.rule_name): (r.in_count, r.out_count, r.filtered_count)
           for r in service_runs.service_run_with_restarts(spark, tables_dir).collect()}
    want = {}
    for stop, moment in enumerate((utc(11), utc(21), utc(31) + 9 * 24 * HOUR), 1):
        rows = [r for r in arrived if r["arrived"] < moment]
        out = collections.Counter(n for n, _, _ in model.run_rules(rows, rules))
        sent = collections.Counter(t for _, t, _ in model.run_rules(rows, rules)) + collections.Counter(r["topic"] for r in rows)
        for r in rules:
            n_in, n_out = sent[r["input_topic"]], out[r["rule_name"]]
            want[stop, r["rule_name"]] = n_in, n_out, n_in - n_out
    assert got == want


def test_a_changed_rule_decides_later_arrivals_only(spark, tables_dir, rules, arrived):
    changed = [r | {"filter_pattern": r"sensor\..*_(dewpoint|humidex)"} if r["rule_name"] == "no_dewpoint" else r for r in rules]
    want = (forwarded([r for r in arrived if r["arrived"] < utc(16)], rules)
            + forwarded([r for r in arrived if r["arrived"] >= utc(16)], changed))
    got = service_runs.redeploy_with_changed_rule(spark, tables_dir).collect()
    assert plain(got, ("rule_name", "output_topic", *COLS)) == want


def test_backlog_in_small_batches_and_restart_without_input(spark, tables_dir):
    inbox, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") + x for x in ("/inbox", "/out"))
    records(spark, tables_dir).repartition(4).write.parquet(inbox)
    rules = configured_rules(spark, tables_dir)
    for _ in range(2):
        feed = read_folder_stream(spark, inbox, RECORD_SCHEMA, max_bytes=1)
        service = run_service(spark, feed, rules, root)
        want = sorted(map(tuple, rule_runs.run_filter_rules_metered(spark, tables_dir).collect()))
        assert sorted(map(tuple, service.totals().collect())) == want
        cols = ("rule_name", "output_topic", *COLS)
        assert plain(service.outputs().collect(), cols) == plain(rule_runs.run_filter_rules(spark, tables_dir).collect(), cols)
    assert len(os.listdir(f"{root}/decided/feed/_checkpoint/commits")) >= 8  # four batches and their checksums


def test_totals_can_be_read_while_the_service_runs(spark, tables_dir):
    rules = configured_rules(spark, tables_dir)
    inbox, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") + x for x in ("/inbox", "/out"))
    records(spark, tables_dir).write.parquet(inbox)
    service = FilterService(spark, rules, root).start(read_folder_stream(spark, inbox, RECORD_SCHEMA), "50 milliseconds")
    try:
        first = service.totals().collect()
        service.process_all()
        last = {r.rule_name: r.in_count for r in service.totals().collect()}
        assert all(q.isActive for q in service.queries)
    finally:
        service.stop()
    assert len(first) == len(last) == len(rules) and all(r.in_count <= last[r.rule_name] for r in first)


def test_runs_start_where_the_last_one_ended(spark, tables_dir, rules, arrived):
    home = [r for r in arrived if r["topic"] == "home.states.raw"]
    reading = [r for r in rules if r["input_topic"] == "home.states.raw"]
    start = {}
    for r in home:
        start[r["partition"]] = min(r["offset"], start.get(r["partition"], r["offset"]))
    own = [c for c in table(tables_dir, "committed_offsets")
           if (c["group_id"], c["topic"]) == ("sieve-home", "home.states.raw") and c["commit_time"] < utc(16)]
    for c in sorted(own, key=lambda c: (c["commit_time"], c["committed_offset"])):
        if c["partition"] in start:
            start[c["partition"]] = c["committed_offset"]
    want = set()
    for run, rows in ((1, [r for r in home if r["arrived"] < utc(16)]), (2, home)):
        for p in list(start):
            read = [r for r in rows if r["partition"] == p and r["offset"] >= start[p]]
            end = max((r["offset"] + 1 for r in read), default=start[p])
            out = sum(model.forwards(r["value"], q["field_path"], q["filter_pattern"], model.drop_flag(q["action_drop"]))
                      for r in read for q in reading)
            want.add((run, p, start[p], end, len(read), out))
            start[p] = end
    assert {tuple(r) for r in topic_shape.commit_and_resume_cycle(spark, tables_dir).collect()} == want


def test_a_run_without_new_input_forwards_nothing_and_a_broken_one_is_replaced(spark, tables_dir):
    rules = [r for r in configured_rules(spark, tables_dir) if r.input_topic == "garage.states.raw"]
    garage = records(spark, tables_dir).where("topic = 'garage.states.raw'")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log, topics = root + "/log", root + "/topics"
    partitions = garage.groupBy("topic", "partition").agg({"offset": "min"}).toDF("topic", "partition", "earliest")
    applications.start_commit_log(partitions, topic_shape.commits(spark, tables_dir).limit(0), log)
    assert applications.run_application(garage, rules, log, topics) == 1
    whole = spark.read.parquet(topics).count()
    assert applications.run_application(garage, rules, log, topics) == 2
    last = applications.read_commit_log(spark, log).where("run = 2")
    assert last.where("read_count > 0 OR forwarded_count > 0 OR start_offset != next_offset").isEmpty()
    assert spark.read.parquet(topics).count() == whole
    os.rename(f"{log}/run=2", f"{log}/_lost2")  # as if both runs had ended before their commits
    os.rename(f"{log}/run=1", f"{log}/_lost1")
    assert applications.run_application(garage, rules, log, topics) == 1
    assert spark.read.parquet(topics).count() == whole


def test_unreadable_payloads_are_set_aside(spark, tables_dir, rules):
    rows = table(tables_dir, "state_changes")
    status = [model.walk(r["value"], "entity_id")[0] for r in rows]
    bad = ("null_payload", "malformed")
    want = collections.Counter({(*k[:2], None, *k[2:]): n for k, n in forwarded(
        [r for r, s in zip(rows, status) if s not in bad], rules).items()})
    read = {r["input_topic"] for r in rules}
    want += plain([{"rule_name": None, "output_topic": None, "reason": s, **r} for r, s in zip(rows, status)
                   if s in bad and r["topic"] in read], ("rule_name", "output_topic", "reason", *COLS))
    got = rule_runs.run_rules_with_quarantine(spark, tables_dir).collect()
    assert plain(got, ("rule_name", "output_topic", "reason", *COLS)) == want


def test_late_arrivals_miss_closed_windows(spark, tables_dir, rules, arrived):
    minute = lambda t: t.replace(second=0, microsecond=0)
    latest = {}
    for r in arrived:
        day = r["arrived"].date()
        latest[day] = max(r["timestamp"], latest.get(day, r["timestamp"]))
    mark = lambda day: max((t for d, t in latest.items() if d < day), default=None)
    marks = {day: mark(day) for day in latest}
    timely = [r for r in arrived if (m := marks[r["arrived"].date()]) is None
              or minute(r["timestamp"]) + dt.timedelta(minutes=1) > m - dt.timedelta(minutes=10)]
    assert len(timely) < len(arrived)
    passed = model.run_rules(timely, rules)
    out = collections.Counter((n, minute(r["timestamp"])) for n, _, r in passed)
    seen = collections.Counter((t, minute(r["timestamp"])) for _, t, r in passed)
    seen += collections.Counter((r["topic"], minute(r["timestamp"])) for r in timely)
    want = {(q["rule_name"], m.replace(tzinfo=None)): (n, out[q["rule_name"], m], n - out[q["rule_name"], m], n / 60)
            for q in rules for (t, m), n in seen.items() if t == q["input_topic"]}
    got = {(r.rule_name, r.window_start): (r.in_count, r.out_count, r.filtered_count, r.in_rate)
           for r in streams.filter_rates_stream_late(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_latency(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    times = {coords(r): r["timestamp"] for name in ("state_changes", "topic_frames") for r in table(folder, name)}
    commits = collections.defaultdict(list)
    for c in table(folder, "committed_offsets"):
        commits[c["group_id"], c["topic"], c["partition"]].append((c["committed_offset"], c["commit_time"]))
    took, pending = collections.defaultdict(list), collections.Counter()
    for (group, topic, part), own in commits.items():
        own.sort()
        offsets, first = [o for o, _ in own], None
        best = [first := t if first is None else min(first, t) for _, t in reversed(own)][::-1]
        for (t, p, offset), stamp in times.items():
            if (t, p) == (topic, part):
                i = bisect.bisect_right(offsets, offset)
                key = group, topic, stamp.date()
                took[key] += [(best[i] - stamp) // dt.timedelta(microseconds=1)] if i < len(own) else []
                pending[key] += i == len(own)
    got = {(r.group_id, r.topic, r.day): r for r in topic_shape.end_to_end_latency(spark, folder).collect()}
    assert set(got) == set(took)
    for key, r in got.items():
        own = sorted(took[key])
        assert (r.records, r.pending, r.max_us) == (len(own) + pending[key], pending[key], own[-1] if own else None)
        if own:
            rank = .95 * len(own)
            assert own[max(0, int(rank - .01 * len(own)) - 1)] <= r.p95_us <= own[min(len(own) - 1, int(rank + .01 * len(own)) + 1)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_lag_at_every_hour(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    commits = sorted(table(folder, "committed_offsets"), key=lambda c: (c["commit_time"], c["committed_offset"]))
    appends = sorted(table(folder, "log_appends"), key=lambda a: a["append_time"])
    position, end, want, i, j = {}, {}, {}, 0, 0
    for h in range(1, 31 * 24 + 1):
        hour = utc(1) + h * HOUR
        while i < len(commits) and commits[i]["commit_time"] <= hour:
            c, i = commits[i], i + 1
            position[c["group_id"], c["topic"], c["partition"]] = c["committed_offset"]
        while j < len(appends) and appends[j]["append_time"] <= hour:
            a, j = appends[j], j + 1
            end[a["topic"], a["partition"]] = max(a["offset"] + 1, end.get((a["topic"], a["partition"]), 0))
        lags = collections.defaultdict(list)
        for (group, topic, part), at in position.items():
            lags[group, topic].append(max(0, end.get((topic, part), at) - at))
        want |= {(*k, hour.replace(tzinfo=None)): (len(v), sum(v), max(v)) for k, v in lags.items()}
    got = {(r.group_id, r.topic, r.hour): (r.partitions, r.total_lag, r.max_lag)
           for r in topic_shape.consumer_lag_history(spark, folder).collect()}
    assert got == want
