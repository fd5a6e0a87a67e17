"""Binary topic frames as a Kafka source returns them, decoded for matching.

Rules match on repaired text, but sinks receive the original bytes, so a
decoded frame keeps ``key`` and ``value`` next to ``key_text`` and ``value_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_valid_utf8, utf8_text

DECODED_COLUMNS = ("topic", "partition", "offset", "timestamp", "timestampType", "key_text",
                   "value_text", "headers", "valid_utf8")


def with_text(frames: DataFrame) -> DataFrame:
    """Add ``key_text``, ``value_text`` (UTF-8, bad bytes as U+FFFD) and ``valid_utf8``."""
    return frames.select(
        "*",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
        F.coalesce(is_valid_utf8(F.col("value")), F.lit(True)).alias("valid_utf8"))


def decode_frames(frames: DataFrame) -> DataFrame:
    """Frames with text key and payload, coordinates, time and headers as stored."""
    return with_text(frames).select(*DECODED_COLUMNS)
