"""Inputs shared by the jobs: tables, configured rules and the rule sets of the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.rules import Rule, load_rules, require_valid
from ..sources.tables import read_records, read_table

# The sensor topic most jobs work on, and the rules the service runs on it.
HOME_TOPIC = "home.states.raw"
GARAGE_TOPIC = "garage.states.raw"
# Keep battery sensors by name.
BATTERY_RULE = Rule.keep("battery_names", HOME_TOPIC, "attributes.friendly_name",
                         ".*Temperature/Humidity Sensor (.*) Battery")
# Drop dew-point sensors by entity id.
DEWPOINT_RULE = Rule.dropping("no_dewpoint_ids", HOME_TOPIC, "entity_id",
                              "sensor.(.*)_thermal_comfort_dewpoint")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded sensor records."""
    return read_records(spark, tables_dir, "state_changes")


def topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Rows of one topic; the predicate reaches the parquet scan."""
    return records(spark, tables_dir).filter(F.col("topic") == name)


def frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary catalogue frames."""
    return read_table(spark, tables_dir, "topic_frames")


def configured_rules(spark: SparkSession, tables_dir: str, validate: bool = True) -> list[Rule]:
    """Rules of ``filter_rules``; invalid ones stop the job before any data is read."""
    rules = load_rules(read_table(spark, tables_dir, "filter_rules"))
    if validate:
        require_valid(spark, rules)
    return rules


def rules_reading(rules: list[Rule], topic_name: str) -> list[Rule]:
    """The rules whose input is ``topic_name``."""
    return [r for r in rules if r.input_topic == topic_name]


def rules_named(rules: list[Rule], *names: str) -> list[Rule]:
    """The rules with the given names, in that order; a missing name is an error."""
    by_name = {r.name: r for r in rules}
    missing = [n for n in names if n not in by_name]
    if missing:
        raise KeyError(f"rules not configured: {', '.join(missing)}")
    return [by_name[n] for n in names]


def valid_subset(spark: SparkSession, rules: list[Rule]) -> list[Rule]:
    """The rules a job runs, checked before any data is read."""
    require_valid(spark, rules)
    return rules
