"""Readers of the topic tables a filter service works on.

``state_changes`` is a topic dump with the columns of a Kafka record whose key
and value were decoded as text; ``topic_frames`` keeps the raw bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Columns of a decoded record, in the order outputs keep them.
RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value", "headers")
# Coordinates that identify a record: copies share them.
COORDINATES = ("topic", "partition", "offset")

RECORD_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, key string, "
                 "value string, headers array<struct<key:string,value:binary>>")
FRAME_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int, headers array<struct<key:string,value:binary>>")
LINE_SCHEMA = "file_name string, line_no bigint, line string"


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_records(spark: SparkSession, folder: str, name: str = "state_changes") -> DataFrame:
    """Decoded topic records (``RECORD_COLUMNS``)."""
    return read_table(spark, folder, name).select(*RECORD_COLUMNS)


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream that starts from the earliest file.

    The table may be one file ``<folder>/<name>.parquet`` (streamed from its
    folder with a file-name filter) or a folder of that name holding part files.
    """
    path = table_path(folder, name)
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def read_records_stream(spark: SparkSession, folder: str, name: str = "state_changes",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded topic records as a file stream that starts from the earliest file."""
    return read_table_stream(spark, folder, name, RECORD_SCHEMA, max_files_per_trigger)


#: How much of a backlog a micro-batch takes at most.
BATCH_BYTES = 16 << 30


def read_folder_stream(spark: SparkSession, folder: str, schema: str | StructType,
                       max_files_per_trigger: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Every parquet file that lands in ``folder``, as a stream; each is read once.

    A batch takes files of up to ``max_bytes``, or so many files.
    """
    reader = spark.readStream.schema(schema)
    if not max_files_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes or BATCH_BYTES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
