"""Records in the order in which they arrived, and their replay as a growing feed.

A record's own timestamp is its producer's. When it reached its topic stands in the
broker's append log. :class:`Replay` puts the two together once and then hands records to
a feed folder span by span, as a service would have received them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .tables import COORDINATES, RECORD_COLUMNS, RECORD_SCHEMA


def with_arrival(records: DataFrame, appends: DataFrame) -> DataFrame:
    """``records`` with ``arrived``: their append time, or their own timestamp if they have none."""
    times = appends.groupBy(*COORDINATES).agg(F.min("append_time").alias("append_time"))
    return records.join(times, list(COORDINATES), "left").select(
        *records.columns, F.coalesce("append_time", "timestamp").alias("arrived"))


ARRIVAL_SCHEMA = RECORD_SCHEMA + ", arrived timestamp"


class Replay:
    """Records sorted by arrival, delivered to ``feed`` as time goes on."""

    def __init__(self, records: DataFrame, appends: DataFrame):
        spark: SparkSession = records.sparkSession
        root = run_dir(spark, "replay")
        self.feed = root + "/feed"
        self.spark = spark
        # Sorted files let each span read only its own part.
        (with_arrival(records.select(*RECORD_COLUMNS), appends).repartitionByRange("arrived", *COORDINATES)
         .sortWithinPartitions("arrived", *COORDINATES).write.option("compression", "zstd").parquet(root + "/arrivals"))
        self.arrivals = spark.read.schema(ARRIVAL_SCHEMA).parquet(root + "/arrivals")
        self._since: dt.datetime | None = None

    def advance(self, until: dt.datetime | None = None) -> DataFrame:
        """Deliver what arrived since the last call and before ``until``, by default all the
        rest, with the time it ``arrived``. Returns these records."""
        span = self.arrivals
        if self._since is not None:
            span = span.where(F.col("arrived") >= F.lit(self._since))
        if until is not None:
            span = span.where(F.col("arrived") < F.lit(until))
        span.write.mode("append").option("compression", "zstd").parquet(self.feed)
        self._since = until
        return span
