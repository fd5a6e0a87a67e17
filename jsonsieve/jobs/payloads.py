"""Jobs that look inside payloads: field extraction, matches and status audits."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.regex import full_match
from ..functions.walk import json_field, with_parsed, field_of
from ..operators import audits as A
from ..operators.filters import (apply_rule, drop_matching, keep_matching, metered_counts,
                                 metered_filter)
from ..operators.topics import distinct_entities
from ..plans.rules import Rule
from ..session import run_dir
from ..sources.tables import COORDINATES
from ..sources.frames import with_text
from .common import BATTERY_RULE, DEWPOINT_RULE, HOME_TOPIC, frames, records, topic

# Paths audited together for coverage and for walk differences.
COVERAGE_PATHS = ("entity_id", "state", "attributes.friendly_name",
                  "attributes.unit_of_measurement", "attributes.temperature", "context.user_id")
DIFF_PATHS = ("entity_id", "state", "attributes.friendly_name", "context.parent_id")
# Output name -> path of the fields projected together.
MULTI_PATHS = {
    "f_entity_id": "entity_id",
    "f_state": "state",
    "f_unit": "attributes.unit_of_measurement",
    "f_friendly_name": "attributes.friendly_name",
    "f_parent_id": "context.parent_id",
    "f_temperature": "attributes.temperature",
    "f_state_x": "state.x",
}


def json_field_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The friendly name of every record by the lenient walk."""
    recs = records(spark, tables_dir)
    return (recs.select(*COORDINATES, json_field("value", "attributes.friendly_name").alias("field"))
            .distinct())


def json_field_multi_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven fields per record from one parse."""
    return A.fields(records(spark, tables_dir), MULTI_PATHS).distinct()


def field_full_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each record's ``state`` is a one- or two-digit number, as a whole."""
    got = with_parsed("value", lambda root: F.struct(field_of(root, "state").alias("field")))
    return (records(spark, tables_dir)
            .select(*COORDINATES, got["field"].alias("field"))
            .select(*COORDINATES, "field", full_match(F.col("field"), "[0-9]{1,2}").alias("matched"))
            .distinct())


def keep_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery sensors of the home topic, unchanged."""
    return keep_matching(topic(spark, tables_dir, HOME_TOPIC), BATTERY_RULE.field_path,
                         BATTERY_RULE.filter_pattern)


def drop_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home topic without dew-point sensors; unreadable payloads pass."""
    return drop_matching(topic(spark, tables_dir, HOME_TOPIC), DEWPOINT_RULE.field_path,
                         DEWPOINT_RULE.filter_pattern)


def metered_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dew-point drop rule's survivors, counting in the same pass."""
    seen = Observation("metered_filter")
    kept = metered_filter(topic(spark, tables_dir, HOME_TOPIC), DEWPOINT_RULE, seen)
    kept.write.mode("append").parquet(run_dir(spark, "metered-filter"))
    return spark.createDataFrame([metered_counts(seen)],
                                 "in_count bigint, out_count bigint, filtered_count bigint")


def null_payload_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery rule that also forwards deletions (null payloads)."""
    return apply_rule(topic(spark, tables_dir, HOME_TOPIC), BATTERY_RULE, on_null="forward")


def null_payload_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dew-point drop rule that removes null payloads instead of passing them."""
    return apply_rule(topic(spark, tables_dir, HOME_TOPIC), DEWPOINT_RULE, on_null="drop")


def strict_null_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a strict run of the dew-point rule ended: a null payload fails the whole run.

    A completed run says how many records it forwarded, a failed one names the first null record.
    """
    home = topic(spark, tables_dir, HOME_TOPIC)
    out = run_dir(spark, "strict")
    schema = "outcome string, partition int, offset bigint, forwarded_count bigint"
    try:
        apply_rule(home, DEWPOINT_RULE, on_null="fail").write.parquet(out)
    except PySparkException as err:
        if "null payload" not in str(err):
            raise
        first = home.where("value IS NULL").agg(F.min(F.struct("partition", "offset")).alias("record"))
        return first.select(F.lit("failed").alias("outcome"), "record.partition", "record.offset",
                            F.lit(0).cast("long").alias("forwarded_count")).to(StructType.fromDDL(schema))
    return spark.createDataFrame([("completed", None, None, spark.read.parquet(out).count())], schema)


def payload_status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and field of each record's friendly name: read, missing,
    unsupported, unreadable or null."""
    return A.status_rows(records(spark, tables_dir), "attributes.friendly_name")


def payload_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and status of ``entity_id``, to audit a feed before filtering."""
    return A.status_counts(records(spark, tables_dir), "entity_id")


def status_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic, hour of record time and status of ``entity_id``."""
    utc_hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    got = A.status_counts(records(spark, tables_dir), "entity_id",
                          by=["topic", utc_hour.alias("hour")])
    return got.select("topic", "hour", "status", "rows")


def path_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and candidate path, distinct records in each field status."""
    return A.path_coverage(records(spark, tables_dir), COVERAGE_PATHS).select(
        "topic", "path", "ok", "missing", "unsupported", "malformed", "null_payload")


def lenient_vs_strict_walk_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and path, distinct records and those where the lenient walk and
    an exact-path reading give different text."""
    return A.walk_differences(records(spark, tables_dir), DIFF_PATHS)


def tombstone_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a null payload (deletions), once each."""
    return A.tombstones(records(spark, tables_dir))


def oversized_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose payload exceeds 8192 UTF-8 bytes, once each."""
    return A.oversized(records(spark, tables_dir), 8192)


def field_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per topic and walked ``attributes.device_class`` value, to help write rules."""
    return A.field_profile(records(spark, tables_dir), "attributes.device_class")


def distinct_entities_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct entity ids (from payloads) and keys per topic."""
    return distinct_entities(records(spark, tables_dir), json_field("value", "entity_id"))


def rule_change_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose fate changes when the dew-point rule's pattern is widened."""
    old = Rule.dropping("old", HOME_TOPIC, "entity_id", "sensor.(.*)_thermal_comfort_dewpoint")
    new = Rule.dropping("new", HOME_TOPIC, "entity_id", "sensor\\..*_dewpoint")
    got = with_parsed("value", lambda root: F.struct(field_of(root, "entity_id").alias("field")))
    per = (topic(spark, tables_dir, HOME_TOPIC).select(*COORDINATES, got["field"].alias("field"))
           .distinct())
    old_fwd = ~full_match(F.col("field"), old.filter_pattern)
    new_fwd = ~full_match(F.col("field"), new.filter_pattern)
    change = F.when(new_fwd & ~old_fwd, "gained").when(old_fwd & ~new_fwd, "lost")
    return (per.select(*COORDINATES, change.alias("change"), "field")
            .filter(F.col("change").isNotNull()))


# Reference SQL (DuckDB, tables as views) for the jobs that need no field walk.

TOMBSTONES_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, "timestamp" FROM state_changes WHERE value IS NULL
"""

OVERSIZED_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, CAST(strlen(value) AS INTEGER) AS value_bytes
FROM state_changes WHERE strlen(value) > 8192
"""


def entity_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state per topic and entity id (from the payload), with its unit:
    the record with the largest timestamp, then partition and offset. Records
    without a readable entity id are left out; copies count once."""
    got = A.fields(records(spark, tables_dir), {"entity_id": "entity_id", "state": "state",
                                                "unit": "attributes.unit_of_measurement"},
                   keep=("topic", "partition", "offset", "timestamp"))
    latest = F.max(F.struct("timestamp", "partition", "offset", "state", "unit"))
    return (got.filter(F.col("entity_id") != "").groupBy("topic", "entity_id").agg(latest.alias("_l"))
            .select("topic", "entity_id", "_l.timestamp", "_l.partition", "_l.offset", "_l.state", "_l.unit"))


def payload_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of every topic's payloads with their types, to see what a rule can filter on."""
    decoded = with_text(frames(spark, tables_dir)).select(*COORDINATES, "timestamp", F.col("value_text").alias("value"))
    return A.field_catalog(records(spark, tables_dir).select(*decoded.columns).unionByName(decoded))
