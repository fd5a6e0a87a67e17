"""Jobs that answer within a stated error: heavy hitters, sampled rates, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import utf8_size
from ..functions.walk import json_field
from ..operators.filters import forwards
from ..operators.sketches import heavy_hitters, sampled_share, size_quantiles
from ..plans.rules import Rule
from .common import HOME_TOPIC, records, topic

# Candidate rule whose forwarding share is estimated from a sample.
BATTERY_CLASS_RULE = Rule.keep("battery_class", HOME_TOPIC, "attributes.device_class", "battery")


def approx_top_field_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity ids holding at least 5% of their topic's rows (none under 4%), with counts."""
    return heavy_hitters(records(spark, tables_dir), ["topic"], json_field("value", "entity_id"),
                         "field", 0.05, 0.04)


def approx_match_rate_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the home topic a battery-class keep rule would forward, from a
    sample sized for an error of 0.01 with probability 0.99."""
    return sampled_share(topic(spark, tables_dir, HOME_TOPIC), forwards(BATTERY_CLASS_RULE),
                         error=0.01, miss_probability=0.01)


def payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile and largest payload size per topic, in UTF-8 bytes."""
    return size_quantiles(records(spark, tables_dir), ["topic"], utf8_size(F.col("value")))
