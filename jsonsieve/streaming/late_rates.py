"""Windowed rates over a feed whose records may come late.

The watermark follows days of arrival: during a day it is the largest timestamp of all
earlier days less an allowance, and windows that end at or before it take no more records.
Each micro-batch keeps the largest timestamp per day and its counts in folders named by its
id, so a repeated batch replaces its own, and a restart carries the watermark on. A
micro-batch may hold several days or, as long as days come in order, a part of one: the
result is the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.counts import COUNT_COLUMNS, count_columns, with_rates
from ..operators.joins import small_side
from ..plans.routing import RulePlan
from ..plans.rules import Rule, require_valid
from .service import checkpoint_of

COUNTS_SCHEMA = "rule_name string, window_start timestamp, in_count bigint, out_count bigint, filtered_count bigint, batch bigint"


def start_late_rates(arriving: DataFrame, rules: Sequence[Rule], root: str, late_after: str = "10 minutes") -> StreamingQuery:
    """Start counting what has arrived, per rule and minute of record time, then stop.

    ``arriving`` is a stream of records with the time they ``arrived``.
    """
    require_valid(arriving.sparkSession, rules)
    plan = RulePlan(rules)

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.withColumn("arrival_day", F.to_date("arrived"))
        dated.groupBy("arrival_day").agg(F.max("timestamp").alias("latest")).write.mode("overwrite").parquet(
            f"{root}/days/batch={batch_id}")
        days = spark.read.schema("arrival_day date, latest timestamp, batch bigint").parquet(f"{root}/days").where(
            F.col("batch") <= batch_id).groupBy("arrival_day").agg(F.max("latest").alias("latest"))
        earlier = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
        marks = days.select("arrival_day", (F.max("latest").over(earlier) - F.expr(f"INTERVAL {late_after}")).alias("watermark"))
        window_end = F.window("timestamp", "1 minute").end
        timely = dated.withColumn("window_end", window_end).join(small_side(marks), "arrival_day").where(
            "watermark IS NULL OR window_end > watermark").select(*batch.columns)
        plan.decisions(timely).groupBy("rule_name", F.window("timestamp", "1 minute").start.alias("window_start")).agg(
            *count_columns(F.col("forwarded"))).write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")

    return (arriving.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_of(root))
            .trigger(availableNow=True).start())


def late_rates(spark: SparkSession, root: str) -> DataFrame:
    """Counts and rates per second of every window that :func:`start_late_rates` has seen."""
    found = spark.read.schema(COUNTS_SCHEMA).parquet(f"{root}/counts")
    return with_rates(found.groupBy("rule_name", "window_start").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]), 60)
