"""Audits of payload quality: field status, walk differences, nulls and sizes.

A struct built in one parse is always projected as one column before its
fields are read: Spark does not share lambda expressions between references,
so reading several fields straight from the expression would parse again.

Audits "per record" count distinct (topic, partition, offset) coordinates:
copies of a record are equal in every column, so derived columns are computed
first (narrow) and only coordinates plus those small columns are de-duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.members import payload_fields
from ..functions.text import utf8_size
from ..functions.walk import (STATUSES, field_of, field_status, field_statuses, json_field,
                              json_fields, strict_of, with_parsed)
from ..plans.routing import RulePlan
from ..plans.rules import Rule
from ..session import run_dir
from ..sources.tables import COORDINATES


def status_rows(records: DataFrame, path: str, payload: str = "value") -> DataFrame:
    """``topic, partition, offset, status, field`` once per record."""
    st = records.select(*COORDINATES, field_status(payload, path).alias("_s"))
    return (st.select(*COORDINATES, "_s.status", "_s.field")
            .distinct())


def status_counts(records: DataFrame, path: str, by: Sequence[str | F.Column] = ("topic",),
                  payload: str = "value") -> DataFrame:
    """Rows per group and field status; every input row counts, copies included."""
    status = field_status(payload, path)["status"].alias("status")
    return records.groupBy(*by, status).agg(F.count(F.lit(1)).alias("rows"))


def path_coverage(records: DataFrame, paths: Sequence[str], payload: str = "value") -> DataFrame:
    """Per topic and path, distinct records in each status, from one parse per row."""
    names = {f"p{i}": p for i, p in enumerate(paths)}
    per_record = (records.select(*COORDINATES, field_statuses(payload, names).alias("_s"))
                  .select(*COORDINATES, *[F.col("_s")[n].alias(n) for n in names])
                  .distinct())
    long = per_record.select("topic", F.inline(F.array(*[
        F.struct(F.lit(p).alias("path"), F.col(n).alias("status")) for n, p in names.items()])))
    return (long.groupBy("topic", "path")
            .agg(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES]))


def walk_differences(records: DataFrame, paths: Sequence[str], payload: str = "value") -> DataFrame:
    """Per topic and path: distinct records, and those where lenient and strict differ."""
    names = {f"p{i}": p for i, p in enumerate(paths)}
    diff = with_parsed(payload, lambda root: F.struct(*[
        (field_of(root, p) != strict_of(root, p)).alias(n) for n, p in names.items()]))
    per_record = (records.select(*COORDINATES, diff.alias("d"))
                  .select(*COORDINATES, *[F.col("d")[n].alias(n) for n in names])
                  .distinct())
    long = per_record.select("topic", F.inline(F.array(*[
        F.struct(F.lit(p).alias("path"), F.col(n).alias("differs")) for n, p in names.items()])))
    return (long.groupBy("topic", "path")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if("differs").alias("differing")))


def tombstones(records: DataFrame, payload: str = "value") -> DataFrame:
    """Records whose payload is null, once each, with key and timestamp."""
    return (records.filter(F.col(payload).isNull())
            .select(*COORDINATES, "key", "timestamp").distinct())


def oversized(records: DataFrame, limit_bytes: int, payload: str = "value") -> DataFrame:
    """Records whose payload is longer than ``limit_bytes`` in UTF-8, once each."""
    size = utf8_size(F.col(payload))
    return (records.filter(size > limit_bytes)
            .select(*COORDINATES, "key", size.cast("int").alias("value_bytes"))
            .distinct())


def field_profile(records: DataFrame, path: str, payload: str = "value") -> DataFrame:
    """Rows per topic and walked field value ('' included)."""
    return records.groupBy("topic", json_field(payload, path).alias("field")) \
                  .agg(F.count(F.lit(1)).alias("rows"))


def fields(records: DataFrame, paths: Mapping[str, str], payload: str = "value",
           keep: Sequence[str] = COORDINATES) -> DataFrame:
    """``keep`` columns plus one lenient field per ``name -> path``, one parse per row."""
    got = records.select(*keep, json_fields(payload, paths).alias("_f"))
    return got.select(*keep, *[F.col("_f")[n].alias(n) for n in paths])


def field_catalog(records: DataFrame, payload: str = "value") -> DataFrame:
    """Every field that the payloads of a topic hold: per topic, path and type the distinct
    records with it, and the first and last time it was seen.

    Payloads are parsed once. Most share their fields with many others, so each set of fields gets a
    short name (a hash of 96 bits): copies are removed and records counted by that name alone.
    """
    spark, folder = records.sparkSession, run_dir(records.sparkSession, "fields")
    held = records.select(*COORDINATES, "timestamp", payload_fields(F.col(payload)).alias("fields")).where(F.size("fields") > 0)
    held.write.parquet(folder)
    held = spark.read.schema(held.schema).parquet(folder)
    name = [F.xxhash64("fields").alias("name"), F.hash("fields").alias("more")]
    seen = held.select(*COORDINATES, "timestamp", *name).dropDuplicates(list(COORDINATES)).groupBy("topic", "name", "more").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return seen.join(held.select("fields").distinct().select("fields", *name), ["name", "more"]).select(
        "topic", "records", "first_seen", "last_seen", F.inline("fields")).groupBy("topic", "path", "type").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def lost_records(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per topic and key with records that no rule forwards anywhere: all distinct records, the
    lost ones, and those of them without a readable payload. Topics without a rule lose all."""
    plan = RulePlan(rules, fuse_chains=False, quarantine=True)
    fate = records.select(*COORDINATES, "key", plan.flags().alias("_flags")).select(
        *COORDINATES, "key", (~plan.forwarded_anywhere(F.col("_flags.rules"))).alias("lost"),
        F.col("_flags.reason").isNotNull().alias("unreadable")).distinct()
    return fate.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("lost").alias("lost"),
        F.count_if(F.col("lost") & F.col("unreadable")).alias("lost_unreadable")).where("lost > 0")
