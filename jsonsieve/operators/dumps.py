"""Topic dump files: one payload per line, replayed through filter rules.

A line is a payload exactly as stored: a trailing carriage return and a leading
byte-order mark stay part of it (the mark makes it unreadable). Empty lines
inside a file are empty payloads; empty lines after the file's last non-empty
line are not records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import BOM
from ..functions.walk import is_object, parse_payload, with_parsed
from ..plans.routing import rule_flag
from ..plans.rules import Rule
from .joins import small_side

LINE_COLUMNS = ("file_name", "line_no", "line")


def _without_cr_and_bom(line: F.Column) -> F.Column:
    return F.regexp_replace(F.regexp_replace(line, "\r\\z", ""), f"\\A{BOM}", "")


def dump_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, carriage returns, byte-order mark, unreadable payloads."""
    line = F.col("line")
    blank = (line == "") | (line == "\r")
    readable = is_object(parse_payload(_without_cr_and_bom(line)))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(line.endswith("\r")).alias("cr_lines"),
        F.coalesce(F.bool_or((F.col("line_no") == 1) & line.startswith(BOM)), F.lit(False))
         .alias("has_bom"),
        F.count_if(~blank & ~readable).alias("unreadable"),
        F.max("line_no").alias("last_line_no"))


def forwarded_lines(lines: DataFrame, rules_by_prefix: Mapping[str, Rule]) -> DataFrame:
    """Lines the rule of their file (chosen by file-name prefix) forwards, one parse each."""
    def decide(root: F.Column) -> F.Column:
        out = None
        for prefix, rule in rules_by_prefix.items():
            cond = F.col("file_name").startswith(prefix)
            out = (F.when(cond, rule_flag(root, rule)) if out is None
                   else out.when(cond, rule_flag(root, rule)))
        return out.otherwise(F.lit(False)) if out is not None else F.lit(False)

    return lines.filter(with_parsed("line", decide)).select(*LINE_COLUMNS)


def replay(lines: DataFrame, rules_by_prefix: Mapping[str, Rule]) -> DataFrame:
    """Lines that the rule of their file (chosen by file-name prefix) forwards.

    Non-empty lines are decided in one narrow pass. Only forwarded empty lines
    need to know whether a non-empty line follows them, which a small per-file
    aggregate answers.
    """
    forwarded = forwarded_lines(lines, rules_by_prefix)
    empty = F.length("line") == 0
    last_text = small_side(lines.filter(~empty).groupBy("file_name")
                           .agg(F.max("line_no").alias("_last_text")))
    inner_empty = (forwarded.filter(empty).join(last_text, "file_name")
                   .filter(F.col("line_no") < F.col("_last_text")).select(*LINE_COLUMNS))
    return forwarded.filter(~empty).unionByName(inner_empty)
