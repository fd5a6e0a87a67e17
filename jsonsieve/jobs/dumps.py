"""Jobs over text dumps of topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.dumps import dump_audit, replay
from ..plans.rules import Rule
from ..session import run_dir
from ..sources.files import write_dump_lines
from ..sources.tables import read_table
from .common import BATTERY_RULE, DEWPOINT_RULE

# The rule of each dump file, by the start of its name.
DUMP_RULES: dict[str, Rule] = {"battery_": BATTERY_RULE, "thermal_comfort_": DEWPOINT_RULE}


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the topic dumps."""
    return read_table(spark, tables_dir, "dump_lines")


def dump_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: lines, blank lines, carriage returns, byte-order mark and
    unreadable payloads, to judge a dump before replaying it."""
    return dump_audit(dump_lines(spark, tables_dir))


def replay_topic_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every dump through the rule of its file and write survivors as text,
    one line per record, in line order within each file."""
    kept = replay(dump_lines(spark, tables_dir), DUMP_RULES)
    write_dump_lines(kept, run_dir(spark, "replay"))
    return kept
