"""The filter service over weeks of arrivals: stops, restarts and changed settings."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ..operators.corrections import correct_output, write_by_day
from ..plans.rules import require_valid
from ..session import run_dir
from ..sources.arrivals import Replay
from ..sources.sinks import read_output_topics
from ..sources.tables import RECORD_SCHEMA, read_folder_stream, read_table
from ..streaming.service import run_service
from .common import configured_rules, records, rules_named
from .rule_runs import routed_rows

UTC = dt.timezone.utc
#: When the service was stopped for maintenance, each time to be started again at once.
STOPS = (dt.datetime(2026, 3, 11, tzinfo=UTC), dt.datetime(2026, 3, 21, tzinfo=UTC))
#: When ``no_dewpoint`` was redeployed, and what it drops since.
REDEPLOYED = dt.datetime(2026, 3, 16, tzinfo=UTC)
NEW_DEWPOINT_PATTERN = r"sensor\..*_(dewpoint|humidex)"

#: When ``no_dewpoint`` had a wrong pattern, and the one it should have had.
WRONG_SINCE, WRONG_UNTIL = dt.datetime(2026, 3, 9, tzinfo=UTC), dt.datetime(2026, 3, 12, tzinfo=UTC)
RIGHT_DEWPOINT_PATTERN = r"sensor\..*_humidex"


def replay(spark: SparkSession, tables_dir: str) -> Replay:
    """The sensor topics as they arrived."""
    return Replay(records(spark, tables_dir), read_table(spark, tables_dir, "log_appends"))


def service_run_with_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's totals since the first start, at every stop of the service.

    A run takes up where the one before ended; the last one ends with the input.
    """
    rules = configured_rules(spark, tables_dir)
    arriving, root = replay(spark, tables_dir), run_dir(spark, "service")
    for n, moment in enumerate((*STOPS, None), 1):
        arriving.advance(moment)
        service = run_service(spark, read_folder_stream(spark, arriving.feed, RECORD_SCHEMA), rules, root)
        service.totals().write.parquet(f"{root}/reports/stop={n}")
    return spark.read.schema("rule_name string, in_count bigint, out_count bigint, filtered_count bigint, stop int").parquet(
        f"{root}/reports").select("stop", "rule_name", "in_count", "out_count", "filtered_count")


def redeploy_with_changed_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the service forwarded in all, when ``no_dewpoint`` got a new pattern on the way.

    What arrived before the change keeps its fate, also in the rules behind ``no_dewpoint``.
    """
    rules = configured_rules(spark, tables_dir)
    (old,) = rules_named(rules, "no_dewpoint")
    changed = [replace(r, filter_pattern=NEW_DEWPOINT_PATTERN) if r is old else r for r in rules]
    require_valid(spark, changed)  # before the running service is stopped
    arriving, root = replay(spark, tables_dir), run_dir(spark, "redeployed")
    for deployed, moment in ((rules, REDEPLOYED), (changed, None)):
        arriving.advance(moment)
        service = run_service(spark, read_folder_stream(spark, arriving.feed, RECORD_SCHEMA), deployed, root)
    return service.outputs()


def correct_written_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All output of the rules, after three days of ``no_dewpoint`` and of the rules behind it
    were corrected where they stood."""
    rules, root = configured_rules(spark, tables_dir), run_dir(spark, "corrected")
    write_by_day(routed_rows(spark, tables_dir), root)
    (wrong,) = rules_named(rules, "no_dewpoint")
    correct_output(records(spark, tables_dir), rules, replace(wrong, filter_pattern=RIGHT_DEWPOINT_PATTERN),
                   WRONG_SINCE, WRONG_UNTIL, root)
    return read_output_topics(spark, root)
