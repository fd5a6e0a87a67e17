"""Jobs about the shape of topics and consumer positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import commits as K
from ..operators import outputs as O
from ..operators import topics as T
from ..operators.applications import ENTRY, read_commit_log, run_application, start_commit_log
from ..operators.filters import drop_matching
from ..operators.migration import renumber, translate_positions
from ..plans.routing import RulePlan
from ..plans.rules import Rule
from ..session import run_dir
from ..sources.arrivals import with_arrival
from ..sources.sinks import folder_name, merge_new_records, read_merged, read_output_topics
from ..sources.tables import COORDINATES, RECORD_COLUMNS, read_table
from .common import (DEWPOINT_RULE, HOME_TOPIC, configured_rules, frames, records, rules_named,
                     rules_reading, topic, valid_subset)

# The application whose commits a restart resumes from.
HOME_GROUP = "sieve-home"
#: When its first run was started.
HALFWAY = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per partition, share of the topic and rank, to plan parallelism."""
    return T.partition_skew(records(spark, tables_dir))


def topic_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct records, offset and time range, null keys and values per partition."""
    return T.partition_inventory(records(spark, tables_dir))


def key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least 1% of their topic's rows."""
    return T.key_skew(records(spark, tables_dir), 0.01)


def redelivered_duplicates_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates delivered more than once, with the number of copies."""
    return T.redelivered(records(spark, tables_dir))


def dedupe_redelivered_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dew-point drop rule with redelivered copies forwarded once.

    The rule runs first (narrow) and only survivors are de-duplicated.
    """
    home = topic(spark, tables_dir, HOME_TOPIC)
    return T.distinct_records(drop_matching(home, DEWPOINT_RULE.field_path,
                                            DEWPOINT_RULE.filter_pattern))


def late_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records older than an earlier record of their partition, with how late they are."""
    return T.late_records(records(spark, tables_dir))


def header_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and header key: rows holding it, entries and null values."""
    both = records(spark, tables_dir).select("topic", "headers").unionByName(
        frames(spark, tables_dir).select("topic", "headers"))
    return T.header_profile(both)


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer-group commit log."""
    return read_table(spark, tables_dir, "committed_offsets")


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed position, log end and lag per group and partition."""
    return K.consumer_lag(commits(spark, tables_dir), records(spark, tables_dir),
                          frames(spark, tables_dir))


def commit_rewind_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards, and how much they replay."""
    return K.commit_rewinds(commits(spark, tables_dir))


def resume_from_committed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the home application still has to process after a restart."""
    return K.remaining_records(commits(spark, tables_dir), records(spark, tables_dir),
                               HOME_GROUP, HOME_TOPIC)


def _home_application(spark: SparkSession, tables_dir: str, until: dt.datetime | None = None) -> tuple[list[Rule], DataFrame, str, str]:
    """Rules, topic, commit log and output folder of the home application, which starts from
    its latest commit ``until`` then."""
    rules = rules_reading(configured_rules(spark, tables_dir), HOME_TOPIC)
    home, root = topic(spark, tables_dir, HOME_TOPIC), run_dir(spark, "application")
    own = commits(spark, tables_dir).where((F.col("group_id") == HOME_GROUP) & (F.col("topic") == HOME_TOPIC))
    partitions = home.groupBy("topic", "partition").agg(F.min("offset").alias("earliest"))
    start_commit_log(partitions, own.where(F.col("commit_time") < until) if until else own, root + "/commits")
    return rules, home, root + "/commits", root + "/topics"


def migrate_topics_and_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all topics with the offsets they get in a new cluster, and every group's position
    there, so that each group goes on with the record it would have read next."""
    root, binary = run_dir(spark, "migrated"), frames(spark, tables_dir).select(*RECORD_COLUMNS)
    texts = records(spark, tables_dir).withColumns({c: F.col(c).cast("binary") for c in ("key", "value")})
    copied = renumber(texts.unionByName(binary))
    (copied.select("topic", "partition", F.col("new_offset").alias("offset"), *RECORD_COLUMNS[3:],
                   folder_name(F.col("topic")).alias("folder"))
     .write.partitionBy("folder").parquet(root + "/topics"))
    translate_positions(commits(spark, tables_dir), copied).write.parquet(root + "/positions")
    moved = spark.read.parquet(root + "/positions")
    moved.select(*K.PARTITION_KEYS, F.col("new_offset").alias("committed_offset"), "commit_time").write.parquet(root + "/commits")
    return moved.drop("commit_time")


def restart_from_group_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the home application forwards after a restart from its committed positions."""
    rules, home, log, topics = _home_application(spark, tables_dir)
    run_application(home, rules, log, topics)
    return read_output_topics(spark, topics)


def commit_and_resume_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs of the home application, on 16 March and after the month: where each started
    and ended, and what it read and forwarded. The second starts where the first ended."""
    rules, home, log, topics = _home_application(spark, tables_dir, HALFWAY)
    arriving = with_arrival(home, read_table(spark, tables_dir, "log_appends").where(F.col("topic") == HOME_TOPIC))
    run_application(arriving.where(F.col("arrived") < HALFWAY).drop("arrived"), rules, log, topics)
    run_application(home, rules, log, topics)
    return read_commit_log(spark, log).where("run > 0").select("run", *[c for c in ENTRY if c != "topic"])


def end_to_end_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, topic and day: how long records took from their producer until the group had
    processed them."""
    every = records(spark, tables_dir).select(*COORDINATES, "timestamp").unionByName(
        frames(spark, tables_dir).select(*COORDINATES, "timestamp"))
    return K.daily_latency(K.time_to_processing(every, commits(spark, tables_dir)))


def consumer_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group was behind the end of its topics at every full hour of March."""
    return K.lag_history(commits(spark, tables_dir), read_table(spark, tables_dir, "log_appends"),
                         dt.datetime(2026, 3, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))


def idempotent_sink_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the dew-point rule's survivors into a table keyed by coordinates,
    twice: the second merge adds nothing."""
    kept = drop_matching(topic(spark, tables_dir, HOME_TOPIC), DEWPOINT_RULE.field_path,
                         DEWPOINT_RULE.filter_pattern)
    table = run_dir(spark, "merged")
    merge_new_records(spark, kept, table)
    merge_new_records(spark, kept, table)
    return read_merged(spark, table)


def compact_output_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compacted ``home.clean``: latest record per key, deletions applied, kept in a table
    that later runs bring up to date."""
    rules = valid_subset(spark, rules_named(configured_rules(spark, tables_dir, validate=False),
                                            "no_dewpoint", "garage_power"))
    routed = RulePlan(rules).route(records(spark, tables_dir)).select(*RECORD_COLUMNS)
    path = run_dir(spark, "compacted")
    O.merge_latest(routed, path)
    return O.read_latest(spark, path)


# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

PARTITION_SKEW_SQL = """
WITH per AS (SELECT topic, "partition", count(*) AS rows FROM state_changes GROUP BY topic, "partition")
SELECT topic, "partition", rows, rows / sum(rows) OVER (PARTITION BY topic) AS share,
       CAST(row_number() OVER (PARTITION BY topic ORDER BY rows DESC, "partition") AS INTEGER) AS rank
FROM per
"""

PARTITION_INVENTORY_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM state_changes GROUP BY topic, "partition"
"""

KEY_SKEW_SQL = """
WITH per AS (SELECT topic, key, count(*) AS rows FROM state_changes GROUP BY topic, key),
     tot AS (SELECT topic, count(*) AS total FROM state_changes GROUP BY topic)
SELECT per.topic, key, rows, rows / total AS share
FROM per JOIN tot ON per.topic = tot.topic WHERE rows / total >= 0.01
"""

REDELIVERED_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM state_changes
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM state_changes),
     w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r)
SELECT topic, "partition", "offset", "timestamp", epoch_us(prev) - epoch_us("timestamp") AS lateness_us
FROM w WHERE prev > "timestamp"
"""

HEADER_PROFILE_SQL = """
WITH r AS (SELECT topic, headers FROM state_changes UNION ALL SELECT topic, headers FROM topic_frames),
     e AS (SELECT topic, headers, unnest(headers) AS h, unnest(generate_series(1, len(headers))) AS pos
           FROM r WHERE len(headers) > 0)
SELECT topic, h.key AS header_key,
       count(*) FILTER (WHERE list_position(list_transform(headers, lambda x: x.key), h.key) = pos) AS records,
       count(*) AS entries, count(*) FILTER (WHERE h.value IS NULL) AS null_values
FROM e GROUP BY topic, h.key
"""

_LATEST_COMMIT = """
SELECT group_id, topic, "partition", committed_offset,
       row_number() OVER (PARTITION BY group_id, topic, "partition"
                          ORDER BY commit_time DESC, committed_offset DESC) AS rn
FROM committed_offsets
"""

CONSUMER_LAG_SQL = f"""
WITH c AS ({_LATEST_COMMIT}),
     ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM
              (SELECT topic, "partition", "offset" FROM state_changes
               UNION ALL SELECT topic, "partition", "offset" FROM topic_frames)
              GROUP BY topic, "partition")
SELECT c.group_id, c.topic, c."partition", c.committed_offset AS committed, ends.log_end,
       ends.log_end - c.committed_offset AS lag
FROM c LEFT JOIN ends ON c.topic = ends.topic AND c."partition" = ends."partition" WHERE c.rn = 1
"""

COMMIT_REWINDS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset FROM committed_offsets),
     w AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                                ORDER BY commit_time, committed_offset) AS prev FROM d)
SELECT group_id, topic, "partition", commit_time, committed_offset, prev AS previous_offset,
       prev - committed_offset AS replayed
FROM w WHERE committed_offset < prev
"""

RESUME_FROM_COMMITTED_SQL = f"""
WITH c AS (SELECT * FROM ({_LATEST_COMMIT})
           WHERE rn = 1 AND group_id = 'sieve-home' AND topic = 'home.states.raw'),
     p AS (SELECT "partition", min("offset") AS earliest FROM state_changes
           WHERE topic = 'home.states.raw' GROUP BY "partition")
SELECT s.topic, s."partition", s."offset", s."timestamp", s.key, s.value, s.headers,
       coalesce(c.committed_offset, p.earliest) AS resume_offset
FROM state_changes s JOIN p ON s."partition" = p."partition"
LEFT JOIN c ON s."partition" = c."partition"
WHERE s.topic = 'home.states.raw' AND s."offset" >= coalesce(c.committed_offset, p.earliest)
"""
