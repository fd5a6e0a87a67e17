"""Counts of records read, forwarded and removed, by rule and other keys.

All counts come from rule decisions (one row per record and rule reading it,
see :meth:`jsonsieve.plans.RulePlan.decisions`). Grouping uses partial
aggregation, so a key holding a third of the rows is combined on the map side
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.rules import Rule

COUNT_COLUMNS = ("in_count", "out_count", "filtered_count")


def count_columns(forwarded: Column) -> list[Column]:
    """``in_count``, ``out_count`` and ``filtered_count`` over a forwarded flag."""
    return [F.count(F.lit(1)).alias("in_count"),
            F.count_if(forwarded).alias("out_count"),
            F.count_if(~forwarded).alias("filtered_count")]


def rules_frame(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """The rule names and output topics of a rule set, as a small DataFrame."""
    return spark.createDataFrame([(r.name, r.output_topic) for r in rules],
                                 "rule_name string, output_topic string")


def counts_by(decisions: DataFrame, keys: Sequence[str | Column] = ()) -> DataFrame:
    """In, out and filtered per rule and ``keys``; groups with no input are absent."""
    return decisions.groupBy("rule_name", *keys).agg(*count_columns(F.col("forwarded")))


def counts_per_rule(spark: SparkSession, decisions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule, zeros for rules that read nothing."""
    got = counts_by(decisions)
    return (rules_frame(spark, rules).select("rule_name")
            .join(got, "rule_name", "left")
            .select("rule_name", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                                   for c in COUNT_COLUMNS]))


def counts_rollup(spark: SparkSession, per_rule: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per (output_topic, rule), subtotals per output topic and a grand total."""
    tagged = per_rule.join(rules_frame(spark, rules), "rule_name")
    return (tagged.rollup("output_topic", "rule_name")
            .agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS])
            .select("output_topic", "rule_name", *COUNT_COLUMNS))


def windowed_rates(decisions: DataFrame, time_col: str = "timestamp",
                   every: str = "1 minute", seconds: int = 60) -> DataFrame:
    """Counts per rule and tumbling window of record time, and rates per second."""
    got = (decisions.groupBy("rule_name", F.window(time_col, every).start.alias("window_start"))
           .agg(*count_columns(F.col("forwarded"))))
    return with_rates(got, seconds)


def with_rates(counts: DataFrame, seconds: int) -> DataFrame:
    """Windowed counts with their rates per second."""
    rates = [(F.col(c) / F.lit(float(seconds))).alias(c.replace("_count", "_rate")) for c in COUNT_COLUMNS]
    return counts.select("rule_name", "window_start", *COUNT_COLUMNS, *rates)
