"""Streaming runs: failures, restarts and repeated batches. Rows are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

from jsonsieve.jobs import payloads
from jsonsieve.jobs.streams import status_totals
from jsonsieve.plans import Rule
from jsonsieve.sources.tables import RECORD_SCHEMA, read_folder_stream, read_records
from jsonsieve.streaming.service import FilterService, add_to_totals, read_totals, run_service, topic_folder

T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def new_folder(name=""):
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + name


def test_one_failing_query_stops_the_rest(spark):
    rows = [("a", 0, 0, T, None, '{"e":"x"}', []), ("a", 0, 1, T, None, None, []),
            ("b", 0, 0, T, None, '{"e":"y"}', [])]
    inbox, root = new_folder("/inbox"), new_folder()
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(inbox)
    rules = [Rule.keep("strict_a", "a", "e", "x", "out.a"), Rule.keep("calm_b", "b", "e", "y", "out.b")]
    service = FilterService(spark, rules, root, on_null="fail").start(
        read_folder_stream(spark, inbox, RECORD_SCHEMA), "50 milliseconds")
    with pytest.raises(RuntimeError, match="null payload"):
        service.process_all()
    assert service.queries and not any(q.isActive for q in service.queries)
    assert os.path.isdir(topic_folder(root, "out.b"))


def test_counts_carry_on_after_a_restart(spark):
    inbox, root = new_folder("/inbox"), new_folder("/out")
    rules = [Rule("only_x", "a", "", "e", "x"), Rule("again", "", "b/c d", "e", "x"), Rule("idle", "z", "z2", "e", "x")]

    def run(offset=None):
        if offset is not None:
            rows = [("a", 0, offset + i, T, None, f'{{"e":"{e}"}}', []) for i, e in enumerate("xxy")]
            spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(inbox)
        service = run_service(spark, read_folder_stream(spark, inbox, RECORD_SCHEMA), rules, root)
        written = {(r.rule_name, r.output_topic): r["count"]
                   for r in service.outputs().groupBy("rule_name", "output_topic").count().collect()}
        assert set(written) == {("only_x", ""), ("again", "b/c d")}  # names that are no folder names come back as they are
        assert len(set(written.values())) == 1
        return sorted(map(tuple, service.totals().collect())), written["only_x", ""]

    assert run(0) == ([("again", 2, 2, 0), ("idle", 0, 0, 0), ("only_x", 3, 2, 1)], 2)
    assert run(3) == ([("again", 4, 4, 0), ("idle", 0, 0, 0), ("only_x", 6, 4, 2)], 4)
    assert run() == ([("again", 4, 4, 0), ("idle", 0, 0, 0), ("only_x", 6, 4, 2)], 4)  # nothing new


def test_a_repeated_batch_counts_once_and_totals_stay_two_folders(spark):
    folder = new_folder("/totals/input=feed")
    spark.createDataFrame([], "rule_name string, in_count long, out_count long, filtered_count long, last_batch long").write.parquet(
        f"{folder}/slot=0")
    batch = spark.createDataFrame([("r", "to-x"), ("r", "removed"), ("r", "to-x")], "rule_name string, fate string")
    for batch_id in (0, 1, 1, 2, 3, 3, 3):
        add_to_totals(batch, batch_id, folder)
    assert [tuple(r)[1:5] for r in read_totals(spark, folder).collect()] == [("r", 12, 8, 4)]
    assert sorted(os.listdir(folder)) == ["slot=0", "slot=1"]


def test_totals_are_read_in_one_scan(spark):
    root = new_folder("/totals")
    schema = "rule_name string, in_count long, out_count long, filtered_count long, last_batch long"
    for source, slot, rows in (("feed", 0, [("r", 5, 3, 2, 4), (None, 1, 0, 1, 4)]), ("feed", 1, [("r", 4, 3, 1, 3)]),
                               ("topic-x", 0, []), ("topic-x", 1, [("r", 2, 0, 2, 1), ("late", 1, 1, 0, 1)])):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/input={source}/slot={slot}")
    totals = read_totals(spark, root)
    assert {tuple(r) for r in totals.collect()} == {
        ("feed", "r", 5, 3, 2, 4), ("feed", None, 1, 0, 1, 4), ("topic-x", "r", 2, 0, 2, 1), ("topic-x", "late", 1, 1, 0, 1)}
    assert totals._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_records_are_not_sorted_by_folder_before_they_are_written(spark, monkeypatch):
    setting, seen, inbox = "spark.sql.maxConcurrentOutputFileWriters", [], new_folder("/inbox")
    process_all = FilterService.process_all

    def watched(service):
        process_all(service)
        seen.append(int(spark.conf.get(setting)))

    monkeypatch.setattr(FilterService, "process_all", watched)
    spark.createDataFrame([("a", 0, 0, T, None, '{"e":"x"}', [])], RECORD_SCHEMA).write.parquet(inbox)
    before = spark.conf.get(setting)
    rules = [Rule.keep(f"r{i}", "a", "e", "x") for i in range(3)]
    service = run_service(spark, read_folder_stream(spark, inbox, RECORD_SCHEMA), rules, new_folder())
    assert service.outputs().count() == 3
    assert seen and seen[0] > len(rules)  # a folder for each output topic, and one for what was removed
    assert spark.conf.get(setting) == before


def test_removed_records_are_listed_once_for_all_rules(spark):
    payloads = ['{"e":"x"}', '{"e":"x"}', '{"e":"y"}', "{broken", "", None]
    rows = [("a", 0, i // 2, T, None, v, None) for i, v in enumerate(payloads)] + [("idle", 0, 0, T, "k", '{"e":"x"}', [])]
    inbox, root = new_folder("/inbox"), new_folder()
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(inbox)
    rules = [Rule.keep(f"only_{e}", "a", "e", e, "out") for e in "xyz"] + [Rule.dropping("no_x", "out", "e", "x", "rest")]
    service = run_service(spark, read_folder_stream(spark, inbox, RECORD_SCHEMA), rules, root)
    assert sorted(map(tuple, service.totals().collect())) == [
        ("no_x", 3, 1, 2), ("only_x", 6, 2, 4), ("only_y", 6, 1, 5), ("only_z", 6, 0, 6)]
    sent = sorted((r.output_topic, r.rule_name, r.offset, r.value) for r in service.outputs().collect())
    assert sent == [("out", "only_x", 0, payloads[0]), ("out", "only_x", 0, payloads[1]), ("out", "only_y", 1, payloads[2]),
                    ("rest", "no_x", 1, payloads[2])]
    assert spark.read.parquet(f"{root}/decided/feed").count() == 3 + len(payloads)  # forwarded ones, and a list for each


def test_status_totals_carry_on_after_a_restart(spark, data_dir):
    folder, inbox, kept = os.path.join(data_dir, "sf0.01"), new_folder("/inbox"), new_folder("/totals")
    for part in ("offset % 2 = 0", "offset % 2 = 1"):
        read_records(spark, folder).where(part).write.mode("append").parquet(inbox)
        got = status_totals(spark, read_folder_stream(spark, inbox, RECORD_SCHEMA), kept).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, payloads.payload_status_counts(spark, folder).collect()))
