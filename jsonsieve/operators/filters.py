"""Single-rule filters: keep, drop, metered and null handling.

Output columns equal input columns; only rows are removed. A filter is one
narrow stage: scan, parse, match, no shuffle, so each input partition keeps
its order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.regex import full_match
from ..functions.walk import json_field, with_parsed
from ..plans.routing import null_policy, rule_flag
from ..plans.rules import Rule
from ..sources.tables import COORDINATES


def matches(payload: Column | str, path: str, pattern: str) -> Column:
    """True when the field at ``path`` fully matches ``pattern`` (never null)."""
    return full_match(json_field(payload, path), pattern)


def forwards(rule: Rule, payload: str = "value", on_null: str = "unreadable", record: Column | None = None) -> Column:
    """True when ``rule`` forwards the row: its match differs from its drop flag.

    ``on_null`` decides null payloads: ``unreadable`` (field ``''``),
    ``forward``, ``drop``, or ``fail`` (the job stops, naming the rule and, if given, the ``record``).
    """
    flag = with_parsed(payload, lambda root: rule_flag(root, rule))
    return null_policy(F.col(payload), flag, on_null, rule.name, record)


def apply_rule(df: DataFrame, rule: Rule, payload: str = "value",
               on_null: str = "unreadable") -> DataFrame:
    """Rows of ``df`` that ``rule`` forwards, unchanged."""
    known = set(COORDINATES) <= set(df.columns)
    record = F.format_string("%s, partition %d, offset %d", *COORDINATES) if known else None
    return df.filter(forwards(rule, payload, on_null, record))


def keep_matching(df: DataFrame, path: str, pattern: str, payload: str = "value",
                  on_null: str = "unreadable") -> DataFrame:
    """Rows whose field at ``path`` fully matches ``pattern``."""
    return apply_rule(df, Rule("keep", None, None, path, pattern, "false"), payload, on_null)


def drop_matching(df: DataFrame, path: str, pattern: str, payload: str = "value",
                  on_null: str = "unreadable") -> DataFrame:
    """Rows whose field at ``path`` does not fully match ``pattern``."""
    return apply_rule(df, Rule("drop", None, None, path, pattern, "true"), payload, on_null)


def metered_filter(df: DataFrame, rule: Rule, observation: Observation, payload: str = "value",
                   on_null: str = "unreadable") -> DataFrame:
    """Rows ``rule`` forwards, counting ``in_count``, ``out_count`` and
    ``filtered_count`` into ``observation`` during the same pass.

    The counts are ready once an action on the result has finished.
    """
    flagged = df.withColumn("_fwd", forwards(rule, payload, on_null))
    observed = flagged.observe(
        observation,
        F.count(F.lit(1)).alias("in_count"),
        F.count_if(F.col("_fwd")).alias("out_count"),
        F.count_if(~F.col("_fwd")).alias("filtered_count"))
    return observed.filter(F.col("_fwd")).drop("_fwd")


def metered_counts(observation: Observation) -> tuple[int, int, int]:
    """``(in, out, filtered)`` of a finished :func:`metered_filter`."""
    got = observation.get
    n_in = int(got.get("in_count") or 0)
    n_out = int(got.get("out_count") or 0)
    return n_in, n_out, n_in - n_out
