"""Jobs over the binary catalogue topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import frames as FR
from ..plans.rules import Rule
from ..session import run_dir
from ..sources.frames import decode_frames
from .common import frames

CATALOG_TOPIC = "catalog.items.raw"
# Keep catalogue items whose image is 200 wide.
WIDTH_RULE = Rule.keep("width_200", CATALOG_TOPIC, "image.width", "200")
CATALOG_PATHS = {"item_id": "id", "image_width": "image.width",
                 "thumbnail_height": "thumbnail.height", "thumbnail_url": "thumbnail.url"}


def read_topic_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue frames with key and payload decoded as text (invalid bytes become
    U+FFFD), coordinates, time and headers as stored."""
    return decode_frames(frames(spark, tables_dir))


def frame_decode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: frames, null keys and values, invalid UTF-8,
    byte-order marks and headers."""
    return FR.frame_audit(frames(spark, tables_dir))


def invalid_utf8_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and values that are not valid UTF-8, with their repaired text and the
    number of bytes replaced."""
    return FR.invalid_utf8(frames(spark, tables_dir))


def passthrough_binary_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with a 200-wide image, original bytes, with where each came from. The topic's
    folder gets key, value, headers and timestamp."""
    root = run_dir(spark, "catalog")
    FR.passthrough(frames(spark, tables_dir), WIDTH_RULE).write.parquet(root + "/survivors")
    kept = spark.read.parquet(root + "/survivors")
    kept.select("key", "value", "headers", "timestamp").write.parquet(root + "/topic")
    return kept


def catalog_field_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item id, image width, thumbnail height and URL of every catalogue frame."""
    got = FR.frame_fields(frames(spark, tables_dir), CATALOG_PATHS)
    return got.select("topic", "partition", "offset", "item_id", "image_width",
                      "thumbnail_height", "thumbnail_url")


# Reference SQL (DuckDB, tables as views) for the frame audit.
FRAME_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS frames,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_utf8,
       count(*) FILTER (WHERE starts_with(hex(value), 'EFBBBF')) AS with_bom,
       count(*) FILTER (WHERE coalesce(len(headers), 0) > 0) AS with_headers,
       CAST(coalesce(sum(coalesce(len(headers), 0)), 0) AS BIGINT) AS header_entries
FROM topic_frames GROUP BY topic, "partition"
"""
