"""Correcting what a wrong rule has written, in the folders where it stands.

Output that may have to be corrected is kept by output topic and day. A correction then reads
and replaces the days concerned, in the topics that the rule's records can reach.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.routing import RulePlan
from ..plans.rules import Rule, reachable_topics, require_valid
from ..session import ensure_checkpoint_dir
from ..sources.sinks import ROUTED_COLUMNS, ROUTED_SCHEMA, folder_name


def utc_day() -> Column:
    """Day of a record in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))


def write_by_day(routed: DataFrame, root: str, mode: str = "append") -> None:
    """Routed rows in one folder per output topic and day. ``overwrite`` replaces only days that
    ``routed`` has rows of."""
    (routed.withColumn("folder", folder_name(F.col("output_topic"))).withColumn("day", utc_day())
     .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("folder", "day").parquet(root))


def correct_output(records: DataFrame, rules: Sequence[Rule], corrected: Rule, since: dt.datetime,
                   until: dt.datetime, root: str) -> None:
    """Make the output under ``root`` what it would be, had ``corrected`` stood in for the rule
    of its name for records with a timestamp from ``since`` up to, but not including, ``until``.

    ``records`` is the input of all ``rules``. In that period the rows of the rule and of the
    rules behind it are made anew; rows of other rules and times stay as they stand. An invalid
    rule stops the job before anything changes, and a repeated correction changes nothing.
    The corrected days are complete in the checkpoint folder before they replace the old ones.
    """
    spark = records.sparkSession
    changed = [corrected if r.name == corrected.name else r for r in rules]
    require_valid(spark, changed)
    reached = reachable_topics(changed, corrected.output_topic)
    concerned = [r for r in changed if r.name == corrected.name or r.input_topic in reached]
    names = [r.name for r in concerned]
    in_period = (F.col("timestamp") >= F.lit(since)) & (F.col("timestamp") < F.lit(until))
    last = until - dt.timedelta(microseconds=1)
    days = F.col("day").between(*[F.lit(t.astimezone(dt.timezone.utc).date()) for t in (since, last)])
    folders = F.col("folder").isin([f"topic-{t}" for t in sorted(reached)])

    standing = spark.read.schema(f"{ROUTED_SCHEMA}, folder string, day date").parquet(root).where(folders & days)
    anew = RulePlan(changed, outputs=reached).route(records.where(in_period)).where(F.col("rule_name").isin(names))
    ensure_checkpoint_dir(spark)
    right = standing.where(~(in_period & F.col("rule_name").isin(names))).select(*ROUTED_COLUMNS).unionByName(
        anew.select(*ROUTED_COLUMNS)).checkpoint()
    # A day without rows is not replaced by writing the others: it gets a file without rows.
    filled = right.select(folder_name(F.col("output_topic")).alias("folder"), utc_day().alias("day")).distinct()
    emptied = standing.select("folder", "day", F.regexp_extract("_metadata.file_path", "(.*)/", 1).alias("path")).distinct().join(
        filled, ["folder", "day"], "left_anti").collect()
    write_by_day(right.hint("rebalance", F.col("output_topic")), root, "overwrite")
    for day in emptied:
        right.limit(0).write.mode("overwrite").parquet(unquote(day.path))
