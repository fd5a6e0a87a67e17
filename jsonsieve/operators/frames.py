"""Binary topic frames: decode audits, invalid UTF-8 and byte-exact pass-through."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import invalid_byte_count, is_valid_utf8, starts_with_bom, utf8_text
from ..functions.walk import json_fields
from ..plans.rules import Rule
from ..sources.frames import with_text
from .filters import forwards

PASSTHROUGH_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value", "headers")


def frame_audit(frames: DataFrame) -> DataFrame:
    """Per topic and partition: frames, nulls, invalid UTF-8, byte-order marks, headers."""
    return frames.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(~is_valid_utf8(F.col("value"))).alias("invalid_utf8"),
        F.count_if(starts_with_bom(F.col("value"))).alias("with_bom"),
        F.count_if(F.size(F.coalesce("headers", F.array())) > 0).alias("with_headers"),
        F.coalesce(F.sum(F.size(F.coalesce("headers", F.array()))), F.lit(0)).cast("long")
         .alias("header_entries"))


def invalid_utf8(frames: DataFrame) -> DataFrame:
    """One row per frame and column (key or value) whose bytes are not valid UTF-8."""
    cells = frames.select("topic", "partition", "offset", F.inline(F.array(
        F.struct(F.lit("key").alias("column_name"), F.col("key").alias("raw")),
        F.struct(F.lit("value").alias("column_name"), F.col("value").alias("raw")))))
    bad = cells.filter(F.col("raw").isNotNull() & ~is_valid_utf8(F.col("raw")))
    repaired = utf8_text(F.col("raw"))
    return bad.select("topic", "partition", "offset", "column_name", repaired.alias("repaired"),
                      invalid_byte_count(F.col("raw")).alias("bad_bytes"))


def passthrough(frames: DataFrame, rule: Rule) -> DataFrame:
    """Frames ``rule`` forwards, matched on repaired text, with their original bytes."""
    return (with_text(frames).filter(forwards(rule, "value_text"))
            .select(*PASSTHROUGH_COLUMNS))


def frame_fields(frames: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Coordinates plus lenient fields of the repaired payload text."""
    keep = ("topic", "partition", "offset")
    got = frames.select(*keep, json_fields(utf8_text(F.col("value")), paths).alias("_f"))
    return got.select(*keep, *[F.col("_f")[n].alias(n) for n in paths])
