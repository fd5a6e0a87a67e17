"""Runs of configured rule sets: routing, sinks, counts and what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import audits as A
from ..operators import counts as C
from ..operators import outputs as O
from ..operators.sketches import approx_distinct
from ..plans.routing import RulePlan, observed_counts
from ..plans.rules import Rule, chain_closure, rule_report, upstream_rules
from ..session import run_dir
from ..sources.sinks import ROUTED_SCHEMA, read_output_topics, write_by_output_topic
from ..sources.tables import RECORD_COLUMNS, read_table
from .common import (GARAGE_TOPIC, HOME_TOPIC, configured_rules, records, rules_named,
                     rules_reading, valid_subset)


def routed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured rule over the sensor topics: one row per rule chain passed."""
    return RulePlan(configured_rules(spark, tables_dir)).route(records(spark, tables_dir))


def decisions(spark: SparkSession, tables_dir: str) -> tuple[list[Rule], DataFrame]:
    """The configured rules and one row per record and rule that reads it."""
    rules = configured_rules(spark, tables_dir)
    return rules, RulePlan(rules).decisions(records(spark, tables_dir))


def run_filter_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every rule, write each rule's survivors to its output-topic folder,
    and return what was written."""
    root = run_dir(spark, "rules")
    write_by_output_topic(routed_rows(spark, tables_dir), root)
    return read_output_topics(spark, root)


def run_filter_rules_metered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same run, counting per rule the records read, forwarded and removed in
    the writing pass itself (observed metrics, no second read)."""
    rules = configured_rules(spark, tables_dir)
    plan = RulePlan(rules)
    seen = Observation("rule_counts")
    write_by_output_topic(plan.route(records(spark, tables_dir), seen), run_dir(spark, "metered"))
    return spark.createDataFrame(observed_counts(plan, seen),
                                 "rule_name string, in_count bigint, out_count bigint, "
                                 "filtered_count bigint")


def run_rules_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rules over readable payloads only. Records without one are set aside with the reason
    in a folder of their own, in the same pass."""
    plan, root = RulePlan(configured_rules(spark, tables_dir), quarantine=True), run_dir(spark, "quarantine")
    write_by_output_topic(plan.route(records(spark, tables_dir)), root)
    return spark.read.schema(f"{ROUTED_SCHEMA}, reason string, folder string").parquet(root).select(
        "rule_name", "output_topic", "reason", *RECORD_COLUMNS)


def fan_out_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule reading the home topic, from one read: a record appears once per
    rule that accepts it."""
    rules = rules_reading(configured_rules(spark, tables_dir), HOME_TOPIC)
    return RulePlan(rules).route(records(spark, tables_dir))


def fan_in_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors of the two rules writing ``home.clean``, duplicates kept."""
    rules = valid_subset(spark, rules_named(configured_rules(spark, tables_dir, validate=False),
                                            "no_dewpoint", "garage_power"))
    return RulePlan(rules).route(records(spark, tables_dir)).drop("output_topic")


def chained_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``clean_celsius`` over what reaches ``home.clean``; the middle topic is
    written too, as an output of its own rules."""
    rules = configured_rules(spark, tables_dir, validate=False)
    (last,) = rules_named(rules, "clean_celsius")
    chain = valid_subset(spark, upstream_rules(rules, last))
    root = run_dir(spark, "chain")
    write_by_output_topic(RulePlan(chain).route(records(spark, tables_dir)), root)
    return (read_output_topics(spark, root).filter(F.col("rule_name") == last.name)
            .select(*RECORD_COLUMNS))


def filter_counts_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In, out and filtered per rule, per output topic and overall."""
    rules, dec = decisions(spark, tables_dir)
    return C.counts_rollup(spark, C.counts_per_rule(spark, dec, rules), rules)


def per_partition_filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In, out and filtered per rule and source partition."""
    _, dec = decisions(spark, tables_dir)
    return C.counts_by(dec, ["topic", "partition"]).select(
        "rule_name", "topic", "partition", *C.COUNT_COLUMNS)


def per_key_filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In, out and filtered per rule and record key (null keys together)."""
    _, dec = decisions(spark, tables_dir)
    return C.counts_by(dec, ["key"]).select("rule_name", "key", *C.COUNT_COLUMNS)


def filter_rates_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In, out and filtered per rule and minute of record time, with rates per second."""
    _, dec = decisions(spark, tables_dir)
    return C.windowed_rates(dec, "timestamp", "1 minute", 60)


def rule_status_fate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule and field status of the rule's path: rows read, forwarded and
    removed. Shows where unreadable or missing fields decide a record's fate."""
    rules = configured_rules(spark, tables_dir)
    dec = RulePlan(rules, with_status=True).decisions(records(spark, tables_dir))
    return C.counts_by(dec, ["status"]).select("rule_name", "status", *C.COUNT_COLUMNS)


def output_topic_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output topic of a run of all rules: rows, null payloads, and the UTF-8
    bytes of the payloads written (total and largest), to size the sinks."""
    size = F.octet_length("value")
    return routed_rows(spark, tables_dir).groupBy("output_topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_payloads"),
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("payload_bytes"),
        F.max(size).cast("int").alias("max_payload_bytes"))


def drop_rule_leak_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop rule and field status, the records it forwards; anything but
    ``ok`` leaked through only because its field could not be read."""
    rules = configured_rules(spark, tables_dir)
    dropping = [r.name for r in rules if r.drop]
    routed = RulePlan(rules, with_status=True).route(records(spark, tables_dir))
    return (routed.filter(F.col("rule_name").isin(dropping))
            .groupBy("rule_name", "status").agg(F.count(F.lit(1)).alias("forwarded")))


def records_lost_by_all_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that no configured rule forwards anywhere, per topic and key."""
    return A.lost_records(records(spark, tables_dir), configured_rules(spark, tables_dir))


# Candidate rules tried on the garage topic before one is configured.
DRY_RUN_CANDIDATES = [
    Rule("c1", GARAGE_TOPIC, "dry.c1", "entity_id", "sensor\\..*_power", "false"),
    Rule("c2", GARAGE_TOPIC, "dry.c2", "attributes.device_class", "energy|power", "true"),
    Rule("c3", GARAGE_TOPIC, "dry.c3", "state", "unavailable|unknown", "true"),
]


def rule_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records of the garage topic each candidate rule would read,
    forward and remove, all candidates evaluated in one read and one parse."""
    rules = valid_subset(spark, DRY_RUN_CANDIDATES)
    dec = RulePlan(rules).decisions(records(spark, tables_dir))
    return C.counts_per_rule(spark, dec, rules).withColumnRenamed("rule_name", "candidate")


def rule_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of rules on one input topic: distinct records forwarded by
    both, by one only, or by neither, from one parse per record."""
    rules = configured_rules(spark, tables_dir)
    pairs = sorted(((a, b) for a in rules for b in rules
                    if a.name < b.name and a.input_topic == b.input_topic),
                   key=lambda p: (p[0].name, p[1].name))
    involved = {r.name: r for p in pairs for r in p}
    plan = RulePlan(list(involved.values()))
    idx = {r.name: i for i, r in enumerate(plan.rules)}
    topics = sorted({a.input_topic for a, _ in pairs})
    per = (records(spark, tables_dir).filter(F.col("topic").isin(topics))
           .select("topic", "partition", "offset", plan.flags().alias("f"))
           .distinct())
    # Records fall into few combinations of flags, so pairs are formed from those, not from records.
    combinations = per.groupBy("topic", "f").agg(F.count(F.lit(1)).alias("n"))
    schema = "input_topic string, rule_a string, rule_b string"
    listed = spark.createDataFrame([(a.input_topic, a.name, b.name) for a, b in pairs], schema)
    if not pairs:
        return listed.selectExpr("*", *[f"0L AS {c}" for c in ("both", "only_a", "only_b", "neither")])
    flags = F.array(*[F.struct(
        F.lit(a.name).alias("rule_a"), F.lit(b.name).alias("rule_b"), F.lit(a.input_topic).alias("input_topic"),
        F.col("f")[f"r{idx[a.name]}"].alias("fa"), F.col("f")[f"r{idx[b.name]}"].alias("fb")) for a, b in pairs])
    found = combinations.select("topic", "n", F.inline(flags)).where("topic = input_topic")
    rows = lambda fate: F.coalesce(F.sum(F.when(fate, F.col("n"))), F.lit(0))
    return (listed.join(found.drop("topic"), ["input_topic", "rule_a", "rule_b"], "left")
            .groupBy("input_topic", "rule_a", "rule_b")
            .agg(rows(F.col("fa") & F.col("fb")).alias("both"), rows(F.col("fa") & ~F.col("fb")).alias("only_a"),
                 rows(~F.col("fa") & F.col("fb")).alias("only_b"), rows(~F.col("fa") & ~F.col("fb")).alias("neither")))


def duplicate_output_records_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source records written more than once into one output topic by a run of all rules."""
    return O.duplicate_outputs(routed_rows(spark, tables_dir))


def sink_topic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct source records and contributing rules per output topic."""
    rules = configured_rules(spark, tables_dir)
    return O.sink_summary(spark, RulePlan(rules).route(records(spark, tables_dir)), rules)


def top_entities_forwarded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with most forwarded records in each output topic."""
    return O.top_keys(routed_rows(spark, tables_dir), 10)


def approx_distinct_entities_per_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys among each rule's forwarded rows (theta sketch)."""
    rules = configured_rules(spark, tables_dir)
    got = approx_distinct(RulePlan(rules).route(records(spark, tables_dir)), ["rule_name"], "key")
    return (C.rules_frame(spark, rules).select("rule_name").join(got, "rule_name", "left")
            .select("rule_name", F.coalesce("approx_keys", F.lit(0).cast("long")).alias("approx_keys")))


def validate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems that would stop a run, per configured rule; reads no topic data."""
    return rule_report(read_table(spark, tables_dir, "filter_rules"))


def rule_chain_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics each rule's survivors can reach through chains of rules, and after how many rules."""
    return chain_closure(read_table(spark, tables_dir, "filter_rules"))


# Reference SQL (DuckDB): topics reachable from each rule, by breadth of chains.
CHAIN_CLOSURE_SQL = """
WITH RECURSIVE reach(rule_name, topic, depth) AS (
    SELECT rule_name, output_topic, 1 FROM filter_rules
    WHERE input_topic IS NOT NULL AND output_topic IS NOT NULL
    UNION
    SELECT reach.rule_name, r.output_topic, reach.depth + 1
    FROM reach JOIN filter_rules r ON r.input_topic = reach.topic
    WHERE r.output_topic IS NOT NULL AND reach.depth < 64)
SELECT rule_name, topic AS reachable_topic, CAST(min(depth) AS INTEGER) AS depth
FROM reach GROUP BY rule_name, topic
"""
