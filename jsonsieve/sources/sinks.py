"""File sinks for forwarded records.

Each output topic is one folder (``folder=topic-<name>`` under a root), so
rules sharing an output write to the same folder in the same job. Records are
written byte for byte: value, key, headers and timestamp unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .tables import COORDINATES, RECORD_COLUMNS, RECORD_SCHEMA

ROUTED_SCHEMA = "rule_name string, " + RECORD_SCHEMA + ", output_topic string"
ROUTED_COLUMNS = ("rule_name", "output_topic", *RECORD_COLUMNS)
#: Folder of records that no rule could read.
QUARANTINE = "quarantine"


def folder_name(topic: Column) -> Column:
    """Folder of an output topic under a run's root; records for no topic are set aside."""
    return F.when(topic.isNull(), QUARANTINE).otherwise(F.concat(F.lit("topic-"), topic))


def write_by_output_topic(routed: DataFrame, root: str, mode: str = "append") -> None:
    """Write routed rows into one folder per output topic, in one job with no shuffle.

    The topic's name stays in the rows too, as a folder cannot hold every name as it is.
    """
    routed.withColumn("folder", folder_name(F.col("output_topic"))).write.mode(mode).partitionBy("folder").parquet(root)


def read_output_topics(spark: SparkSession, root: str) -> DataFrame:
    """Everything forwarded by :func:`write_by_output_topic`, tagged with its topic."""
    return spark.read.schema(f"{ROUTED_SCHEMA}, folder string").parquet(root).where(
        F.col("folder") != QUARANTINE).select(*ROUTED_COLUMNS)


def merge_new_records(spark: SparkSession, records: DataFrame, table: str,
                      keys: Sequence[str] = COORDINATES) -> int:
    """Insert into a parquet table the records whose keys it does not hold yet.

    Copies in ``records`` count once and keys already present are left as they
    are, so running the merge again on the same or overlapping input adds
    nothing. The table is partitioned by topic and partition; the anti-join on
    those columns lets Spark prune the table's folders to the ones touched.
    Returns the number of rows inserted.
    """
    # Create the table, empty, unless it exists; an existing table is left as it is.
    records.limit(0).write.mode("ignore").partitionBy("topic", "partition").parquet(table)
    existing = spark.read.schema(records.schema).parquet(table).select(*keys)
    fresh = records.dropDuplicates(list(keys)).join(existing, list(keys), "left_anti")
    ensure_checkpoint_dir(spark)
    fresh = fresh.checkpoint()
    added = fresh.count()
    if added:
        fresh.write.mode("append").partitionBy("topic", "partition").parquet(table)
    return added


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """A table written by :func:`merge_new_records`, columns in record order."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table).select(*RECORD_COLUMNS)


def text_lines(df: DataFrame, column: str) -> DataFrame:
    """One text column, ready for ``write.text``: one value per line."""
    return df.select(F.col(column).alias("value"))


def write_run(routed: DataFrame, root: str, run: int) -> None:
    """Write one numbered run into the output topics' folders. Rows that an earlier attempt at
    the same run left there are replaced."""
    (routed.withColumn("folder", folder_name(F.col("output_topic"))).withColumn("run", F.lit(run))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder", "run").parquet(root))
