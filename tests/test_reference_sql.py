"""Jobs against reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from jsonsieve.jobs import frames, payloads, rule_runs, topic_shape

TABLES = ("state_changes", "topic_frames", "committed_offsets", "filter_rules", "dump_lines")

CASES = [
    (topic_shape.partition_skew_report, topic_shape.PARTITION_SKEW_SQL),
    (topic_shape.topic_partition_inventory, topic_shape.PARTITION_INVENTORY_SQL),
    (topic_shape.key_skew_report, topic_shape.KEY_SKEW_SQL),
    (topic_shape.redelivered_duplicates_audit, topic_shape.REDELIVERED_SQL),
    (topic_shape.late_record_audit, topic_shape.LATE_RECORDS_SQL),
    (topic_shape.header_key_profile, topic_shape.HEADER_PROFILE_SQL),
    (topic_shape.consumer_lag_report, topic_shape.CONSUMER_LAG_SQL),
    (topic_shape.commit_rewind_audit, topic_shape.COMMIT_REWINDS_SQL),
    (topic_shape.resume_from_committed, topic_shape.RESUME_FROM_COMMITTED_SQL),
    (payloads.tombstone_records, payloads.TOMBSTONES_SQL),
    (payloads.oversized_payload_report, payloads.OVERSIZED_SQL),
    (rule_runs.rule_chain_closure, rule_runs.CHAIN_CLOSURE_SQL),
    (frames.frame_decode_audit, frames.FRAME_AUDIT_SQL),
]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    return v


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, data_dir, sf, job, sql):
    folder = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = sorted((tuple(norm(x) for x in row) for row in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(norm(x) for x in row) for row in job(spark, folder).collect()), key=repr)
    assert got == want
