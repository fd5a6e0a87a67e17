"""Operators on small hand-built rows, including odd ones. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from jsonsieve.functions.text import invalid_byte_count, utf8_text
from jsonsieve.operators import commits, dumps, filters, frames, outputs, sketches, topics
from jsonsieve.plans import Rule, RuleError, RulePlan, require_valid, rule_chains, rule_problems
from jsonsieve.sources.sinks import merge_new_records, read_merged
from jsonsieve.session import run_dir

REC = ("topic string, partition int, offset bigint, timestamp timestamp, key string, "
       "value string, headers array<struct<key:string,value:binary>>")
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_late_records_across_blocks(spark):
    # offsets 0..9 in blocks of 3; the maximum of earlier blocks must reach later ones
    times = [0, 50, 10, 20, 30, 5, 60, 40, 70, 65]
    rows = [("t", 0, o, ts(s), None, "{}", []) for o, s in enumerate(times)]
    rows.append(("t", 0, 3, ts(20), None, "{}", []))  # a redelivered copy
    df = spark.createDataFrame(rows, REC)
    got = {r.offset: r.lateness_us for r in topics.late_records(df, block=3).collect()}
    best, want = None, {}
    for o, s in enumerate(times):
        if best is not None and best > s:
            want[o] = (best - s) * 1_000_000
        best = s if best is None else max(best, s)
    assert got == want


def test_commit_rewinds_across_blocks(spark):
    rows = [("g", "t", 0, ts(d * 86400 + 10), off, None) for d, off in
            [(0, 10), (0, 20), (1, 15), (1, 30), (1, 30), (2, 5), (2, 50)]]
    df = spark.createDataFrame(rows, "group_id string, topic string, partition int, "
                                     "commit_time timestamp, committed_offset bigint, metadata string")
    for blocks in (1, 3, 7):
        got = sorted((r.committed_offset, r.previous_offset, r.replayed)
                     for r in commits.commit_rewinds(df, blocks).collect())
        assert got == [(5, 30, 25), (15, 20, 5)]


def test_latest_commit_ties_take_larger_offset(spark):
    rows = [("g", "t", 0, ts(5), 7, None), ("g", "t", 0, ts(5), 9, None), ("g", "t", 0, ts(1), 99, None)]
    df = spark.createDataFrame(rows, "group_id string, topic string, partition int, "
                                     "commit_time timestamp, committed_offset bigint, metadata string")
    assert commits.latest_commits(df).first().committed == 9


def test_utf8_repair_per_cut_off_sequence(spark):
    cases = [(b"ab\xe2\x82", "ab�", 2), (b"\xe2\x82A", "�A", 2), (b"\xff\xff", "��", 2), (b"\xf0\x9f\x98z\x80", "�z�", 4), (b"\xe9t\xe9", "�t�", 2),
             (b"\xef\xbb\xbf{}", "﻿{}", 0), (b"ok \xe2\x82\xac", "ok €", 0),
             (None, None, None)]
    df = spark.createDataFrame([(bytearray(b) if b is not None else None,) for b, _, _ in cases],
                               "raw binary")
    fixed = utf8_text(F.col("raw"))
    got = df.select(fixed.alias("t"), invalid_byte_count(F.col("raw")).alias("n")).collect()
    assert [(r.t, r.n) for r in got] == [(t, n) for _, t, n in cases]


def test_invalid_frames_and_passthrough(spark):
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int, headers array<struct<key:string,value:binary>>")
    rows = [
        (b"1", b'{"image":{"width":200}}', "c", 0, 1, ts(0), 0, None),
        (b"2", b'{"image":{"width":"200"},"name":"caf\xe9"}', "c", 0, 2, ts(0), 0, []),
        (b"3", b'\xef\xbb\xbf{"image":{"width":200}}', "c", 0, 3, ts(0), 0, []),
        (b"4", b'{"image":{"width":200.0}}', "c", 0, 4, ts(0), 0, []),
        (None, None, "c", 0, 5, ts(0), 1, []),
    ]
    df = spark.createDataFrame([tuple(bytearray(x) if isinstance(x, bytes) else x for x in r) for r in rows],
                               schema)
    kept = frames.passthrough(df, Rule.keep("w", "c", "image.width", "200"))
    got = {r.offset: bytes(r.value) for r in kept.collect()}
    assert got == {1: rows[0][1], 2: rows[1][1]}  # bytes forwarded as stored
    bad = frames.invalid_utf8(df).collect()
    assert [(r.offset, r.column_name, r.bad_bytes) for r in bad] == [(2, "value", 1)]
    audit = frames.frame_audit(df).first()
    assert (audit.frames, audit.null_keys, audit.null_values, audit.invalid_utf8, audit.with_bom,
            audit.with_headers, audit.header_entries) == (5, 1, 1, 1, 1, 0, 0)


def test_header_profile_counts_rows_once(spark):
    def h(k, v):
        return {"key": k, "value": bytearray(v) if v is not None else None}

    rows = [("t", [h("retry", None), h("retry", b"2"), h("ct", b"x")]), ("t", [h("retry", b"1")]),
            ("t", None), ("t", [])]
    df = spark.createDataFrame(rows, "topic string, headers array<struct<key:string,value:binary>>")
    got = {r.header_key: (r.records, r.entries, r.null_values)
           for r in topics.header_profile(df).collect()}
    assert got == {"retry": (2, 3, 1), "ct": (1, 1, 0)}


def test_top_keys_break_ties_by_key(spark):
    rows = [("o", k) for k, n in [("b", 3), ("a", 3), ("c", 1), (None, 9)] for _ in range(n)]
    df = spark.createDataFrame(rows, "output_topic string, key string")
    got = [(r.rank, r.key, r.forwarded) for r in outputs.top_keys(df, 2).orderBy("rank").collect()]
    assert got == [(1, "a", 3), (2, "b", 3)]


def test_compaction_deletes_on_null(spark):
    rows = [("t", 0, 1, ts(1), "k1", "a", []), ("t", 0, 2, ts(2), "k1", None, []),
            ("t", 0, 3, ts(1), "k2", "x", []), ("t", 0, 3, ts(1), "k2", "x", []),
            ("t", 1, 9, ts(1), "k2", "y", []), ("t", 0, 4, ts(0), None, "z", [])]
    got = {r.key: r.value for r in outputs.compacted(spark.createDataFrame(rows, REC)).collect()}
    assert got == {"k2": "y"}


def test_dump_replay_and_audit(spark):
    bom = "﻿"
    lines = [("battery_1.json", 1, bom + '{"attributes":{"friendly_name":"x Temperature/Humidity Sensor 1 Battery"}}'),
             ("battery_1.json", 2, '{"attributes":{"friendly_name":"A Temperature/Humidity Sensor 1 Battery"}}\r'),
             ("battery_1.json", 3, ""),
             ("thermal_comfort_1.json", 1, '{"entity_id":"sensor.a_thermal_comfort_dewpoint"}'),
             ("thermal_comfort_1.json", 2, ""),
             ("thermal_comfort_1.json", 3, "\r"),
             ("thermal_comfort_1.json", 4, ""),
             ("thermal_comfort_1.json", 5, "")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rules = {"battery_": Rule.keep("b", "x", "attributes.friendly_name",
                                   ".*Temperature/Humidity Sensor (.*) Battery"),
             "thermal_comfort_": Rule.dropping("d", "x", "entity_id", "sensor.(.*)_thermal_comfort_dewpoint")}
    got = sorted((r.file_name, r.line_no) for r in dumps.replay(df, rules).collect())
    assert got == [("battery_1.json", 2), ("thermal_comfort_1.json", 2), ("thermal_comfort_1.json", 3)]
    audit = {r.file_name: (r.lines, r.blank, r.cr_lines, r.has_bom, r.unreadable, r.last_line_no)
             for r in dumps.dump_audit(df).collect()}
    assert audit == {"battery_1.json": (3, 1, 1, True, 0, 3),
                     "thermal_comfort_1.json": (5, 4, 1, False, 0, 5)}


def test_metered_filter_counts_in_the_same_pass(spark):
    rows = [("t", 0, i, ts(i), None, v, []) for i, v in
            enumerate(['{"e":"a"}', '{"e":"b"}', None, "junk", '{"e":"a"}'])]
    df = spark.createDataFrame(rows, REC)
    seen = Observation("m")
    kept = filters.metered_filter(df, Rule.dropping("r", "t", "e", "a"), seen)
    assert kept.count() == 3
    assert filters.metered_counts(seen) == (5, 3, 2)


def test_null_policies(spark):
    rows = [("t", 0, 0, ts(0), None, None, []), ("t", 0, 1, ts(0), None, '{"e":"a"}', [])]
    df = spark.createDataFrame(rows, REC)
    rule = Rule.keep("r", "t", "e", "a")
    assert filters.apply_rule(df, rule).count() == 1
    assert filters.apply_rule(df, rule, on_null="forward").count() == 2
    assert filters.apply_rule(df, Rule.dropping("r", "t", "e", "zzz"), on_null="drop").count() == 1
    with pytest.raises(Exception, match="null payload"):
        filters.apply_rule(df, rule, on_null="fail").collect()


def test_rule_problems_and_chains(spark):
    rules = [Rule("a", "in", "mid", "p", "x", "true"), Rule("b", "mid", "out", "p", "(", "false"),
             Rule("c", "out", "in", "p", ".*", "false"), Rule("d", None, "z", "p", "x", "false"),
             Rule("e", "in", "mid", "p", "", " true")]
    got = rule_problems(spark, rules)
    assert got["b"] == ("invalid_pattern", None)
    assert got["a"][0] == "cycle" and got["c"] == ("cycle", True)
    assert got["d"] == ("missing_setting", None)
    assert got["e"] == ("cycle", True) and rules[4].drop is False
    with pytest.raises(RuleError, match="b"):
        require_valid(spark, rules)
    ok = [Rule("a", "in", "mid", "p", "x"), Rule("e", "in", "mid", "p", "y"), Rule("f", "mid", "out", "p", "z")]
    assert sorted(tuple(r.name for r in c) for c in rule_chains(ok)) == [
        ("a",), ("a", "f"), ("e",), ("e", "f"), ("f",)]


def test_fan_in_keeps_duplicates_and_chains_and(spark):
    rows = [("in", 0, 0, ts(0), None, '{"p":"x","q":"y"}', []), ("in", 0, 1, ts(0), None, '{"p":"x"}', []),
            ("mid", 0, 2, ts(0), None, '{"q":"y"}', [])]
    rules = [Rule("a", "in", "mid", "p", "x"), Rule("e", "in", "mid", "p", ".*"),
             Rule("f", "mid", "out", "q", "y")]
    routed = RulePlan(rules).route(spark.createDataFrame(rows, REC))
    got = sorted((r.rule_name, r.offset) for r in routed.collect())
    assert got == [("a", 0), ("a", 1), ("e", 0), ("e", 1), ("f", 0), ("f", 0), ("f", 2)]


def test_merge_is_idempotent(spark):
    rows = [("t", 0, i, ts(i), None, str(i), []) for i in range(5)] + [("t", 0, 1, ts(1), None, "1", [])]
    df = spark.createDataFrame(rows, REC)
    table = run_dir(spark, "merge-test")
    assert merge_new_records(spark, df.filter("offset < 3"), table) == 3
    assert merge_new_records(spark, df, table) == 2
    assert merge_new_records(spark, df, table) == 0
    assert sorted(r.offset for r in read_merged(spark, table).collect()) == [0, 1, 2, 3, 4]


def test_sketches_on_small_inputs(spark):
    df = spark.createDataFrame([("t", f"k{i % 37}", i % 4 == 0) for i in range(400)],
                               "topic string, key string, hit boolean")
    assert sketches.approx_distinct(df, ["topic"], "key").first().approx_keys == 37
    got = sketches.sampled_share(df, F.col("hit")).first()
    assert got.sampled == 400 and abs(got.est_share - 0.25) < 1e-9
    heavy = spark.createDataFrame([("t", "hot")] * 50 + [("t", f"c{i}") for i in range(50)],
                                  "topic string, f string")
    hh = sketches.heavy_hitters(heavy, ["topic"], F.col("f"), "field").collect()
    assert [(r.field, r.approx_rows) for r in hh] == [("hot", 50)]


def test_key_skew_and_partition_skew(spark):
    rows = [("t", 0, i, ts(0), "hot" if i % 2 else None, "{}", []) for i in range(100)]
    rows += [("t", 1, i, ts(0), f"k{i}", "{}", []) for i in range(100)]
    df = spark.createDataFrame(rows, REC)
    skew = {(r.key): r.share for r in topics.key_skew(df, 0.2).collect()}
    assert skew == {"hot": 0.25, None: 0.25}
    ranks = {r.partition: (r.rows, r.rank) for r in topics.partition_skew(df).collect()}
    assert ranks == {0: (100, 1), 1: (100, 2)}


@pytest.mark.parametrize("path,pattern", [("entity_id", "sensor.(.*)_thermal_comfort_dewpoint"),
                                          ("attributes.friendly_name", ".*Battery"),
                                          ("state", ""), ("context.parent_id", "\\s*")])
def test_keep_and_drop_split_the_rows(spark, data_dir, path, pattern):
    from collections import Counter
    import os
    from jsonsieve.sources.tables import read_records
    recs = read_records(spark, os.path.join(data_dir, "odd"))
    key = ("topic", "partition", "offset", "value")
    keep = Counter(tuple(r) for r in filters.keep_matching(recs, path, pattern).select(*key).collect())
    drop = Counter(tuple(r) for r in filters.drop_matching(recs, path, pattern).select(*key).collect())
    whole = Counter(tuple(r) for r in recs.select(*key).collect())
    assert keep + drop == whole and not (set(keep) & set(drop))


def test_hourly_counts_use_utc_hours_in_any_session_zone(spark, data_dir):
    import os
    from jsonsieve.jobs import payloads
    folder = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = {r.hour for r in payloads.status_counts_hourly(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours and all(h.astimezone(dt.timezone.utc).minute == 0 for h in hours)
