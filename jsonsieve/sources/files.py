"""Topic dump files: text files with one unparsed payload per line.

Files are read as ordinary text splits, so a large dump is spread over many
tasks. A line's number is its position inside its split plus the lines of the
file's earlier splits, found from a small per-split summary (one row per
split) with a running sum; no task ever holds a whole file. Lines are split on
line feeds only, so a trailing carriage return stays part of the line. The line
reader drops a byte-order mark at the start of a file; it is put back on line
1 when the file's size shows three bytes more than its lines hold. The size of a
compressed file says nothing about its text, so its lines stay as the reader gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import BOM
from ..operators.joins import small_side

LINE_COLUMNS = ("file_name", "line_no", "line")
# Endings by which the reader knows compressed text.
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def raw_lines(spark: SparkSession, path: str, stream: bool = False,
              named_folders: bool = False) -> DataFrame:
    """Lines of every text file under ``path`` with their file and split coordinates.

    The dump's name is the file's own name, or with ``named_folders`` the value
    of the ``file_name=<name>`` folder that holds it.
    """
    reader = spark.readStream if stream else spark.read
    if stream or named_folders:
        reader = reader.schema("value string, file_name string" if named_folders else "value string")
    if named_folders:
        reader = reader.option("basePath", path)
    got = reader.text(path, lineSep="\n")
    name = F.col("file_name") if named_folders else F.element_at(F.split("_metadata.file_path", "/"), -1)
    return got.select(
        name.alias("file_name"), F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` from :func:`raw_lines` output (a static frame).

    ``monotonically_increasing_id`` rises by one along the rows of a split, so a
    line's index inside its split is its id minus the split's smallest id.
    """
    with_id = lines.withColumn("_id", F.monotonically_increasing_id())
    splits = with_id.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("line")).alias("_bytes"), F.first("_size").alias("_size"))
    per_file = Window.partitionBy("_path")
    earlier = per_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_path", "_block", "_first_id",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        (((F.first("_size").over(per_file) - F.sum("_bytes").over(per_file)
          - F.sum("_n").over(per_file)) >= 2)
         & ~F.col("_path").rlike(COMPRESSED)).alias("_bom"))
    numbered = with_id.join(small_side(splits), ["_path", "_block"])
    line_no = F.col("_before") + F.col("_id") - F.col("_first_id") + 1
    line = F.when((line_no == 1) & F.col("_bom"), F.concat(F.lit(BOM), "line")).otherwise(F.col("line"))
    return numbered.select("file_name", line_no.cast("long").alias("line_no"), line.alias("line"))


def read_dump_files(spark: SparkSession, path: str, named_folders: bool = False) -> DataFrame:
    """``file_name, line_no, line`` of every dump file under ``path``."""
    return number_lines(raw_lines(spark, path, named_folders=named_folders))


def write_dump_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write lines as text, one ``file_name=<name>`` folder per dump file, in line order."""
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.mode(mode).partitionBy("file_name").text(path))
