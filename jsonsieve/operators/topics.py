"""Shape of dumped topics: partitions, keys, copies, late records, headers.

Per-partition questions never put a whole topic partition into one task: a
single Kafka partition may hold a third of all rows. Ordered questions (late
records) work on bounded blocks of offsets and carry a small per-block summary
across blocks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import COORDINATES
from .joins import small_side

# Offsets per block when an ordered scan of a partition is split up.
OFFSET_BLOCK = 1 << 16


def partition_skew(records: DataFrame) -> DataFrame:
    """Rows per topic partition, their share of the topic and a rank by size."""
    per = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows"))
    totals = per.groupBy("topic").agg(F.sum("rows").alias("_total"))
    ranked = per.join(totals, "topic").withColumn(
        "rank", F.row_number().over(Window.partitionBy("topic")
                                    .orderBy(F.col("rows").desc(), F.col("partition").asc())))
    return ranked.select("topic", "partition", "rows",
                         (F.col("rows") / F.col("_total")).alias("share"),
                         F.col("rank").cast("int").alias("rank"))


def partition_inventory(records: DataFrame) -> DataFrame:
    """Rows, distinct offsets, offset and time range, null keys and values per partition."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"))


def key_skew(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys (null keys as one) holding at least ``min_share`` of their topic's rows."""
    per = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("rows"))
    totals = small_side(records.groupBy("topic").agg(F.count(F.lit(1)).alias("_total")))
    return (per.join(totals, "topic")
            .withColumn("share", F.col("rows") / F.col("_total"))
            .filter(F.col("share") >= F.lit(min_share))
            .select("topic", "key", "rows", "share"))


def redelivered(records: DataFrame) -> DataFrame:
    """Coordinates delivered more than once, with the number of copies."""
    return (records.groupBy(*COORDINATES).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per coordinates; copies are equal in every column."""
    return records.dropDuplicates(list(COORDINATES))


def late_records(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records older than some record with a smaller offset in the same partition.

    ``lateness_us`` is the largest earlier timestamp minus the record's own, in
    microseconds. The running maximum is computed inside blocks of ``block``
    offsets and combined with the maximum of all earlier blocks, so no task
    holds more than one block of a partition.
    """
    recs = (records.select(*COORDINATES, "timestamp").dropDuplicates(list(COORDINATES))
            .withColumn("_block", F.floor(F.col("offset") / F.lit(block))))
    in_block = Window.partitionBy("topic", "partition", "_block").orderBy("offset") \
                     .rowsBetween(Window.unboundedPreceding, -1)
    recs = recs.withColumn("_prev_in_block", F.max("timestamp").over(in_block))
    blocks = recs.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_block") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("topic", "partition", "_block",
                           F.max("_bmax").over(earlier).alias("_prev_blocks"))
    joined = recs.join(blocks, ["topic", "partition", "_block"])
    prev = F.greatest("_prev_in_block", "_prev_blocks")
    return (joined.filter(prev > F.col("timestamp"))
            .select(*COORDINATES, "timestamp",
                    (F.unix_micros(prev) - F.unix_micros("timestamp")).alias("lateness_us")))


def distinct_entities(records: DataFrame, entity: F.Column) -> DataFrame:
    """Distinct non-empty entity ids and distinct non-null keys per topic."""
    found = records.select("topic", "key", entity.alias("entity"))  # so that payloads are read once
    return found.groupBy("topic").agg(
        F.count_distinct(F.nullif("entity", F.lit(""))).alias("entities"), F.count_distinct("key").alias("keys"))


def header_profile(records: DataFrame) -> DataFrame:
    """Per topic and header key: rows holding it, its entries and null values."""
    exploded = records.select("topic", F.posexplode("headers").alias("_pos", "_h"),
                              F.transform("headers", lambda h: h["key"]).alias("_keys"))
    first = F.array_position("_keys", F.col("_h")["key"]) == F.col("_pos") + 1
    return (exploded.groupBy("topic", F.col("_h")["key"].alias("header_key"))
            .agg(F.count_if(first).alias("records"),
                 F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("_h")["value"].isNull()).alias("null_values")))
