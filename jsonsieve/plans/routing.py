"""Evaluate many rules over one feed in a single narrow pass.

Every record is parsed once; each rule whose chains can start at the record's
topic evaluates its field and pattern on that parse. A record reaches a rule's
output once for every rule chain it passes (see
:func:`jsonsieve.plans.rules.rule_chains`), so shared inputs fan out, shared
outputs fan in with duplicates kept, and chained rules AND their conditions,
all without a shuffle: the plan is scan, project, generate.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.regex import full_match
from ..functions.walk import (MALFORMED, NULL_PAYLOAD, exact_lookup, field_after_lookup, field_of, is_object, let,
                              parse_payload, status_and_field, with_parsed)
from .rules import Rule, rule_chains

# What a rule does with a record whose payload is null.
ON_NULL = ("unreadable", "forward", "drop", "fail")


def rule_flag(root: Column, rule: Rule) -> Column:
    """True when ``rule`` forwards the parsed payload ``root``: match XOR drop."""
    matched = full_match(field_of(root, rule.field_path), rule.filter_pattern)
    return matched != F.lit(bool(rule.drop))


def null_policy(payload: Column, flag: Column, on_null: str, name: str, record: Column | None = None) -> Column:
    """Apply an ``on_null`` choice to a forwarding flag. ``record`` names the record in errors."""
    if on_null == "unreadable":
        return flag
    if on_null == "forward":
        return F.when(payload.isNull(), F.lit(True)).otherwise(flag)
    if on_null == "drop":
        return F.when(payload.isNull(), F.lit(False)).otherwise(flag)
    if on_null == "fail":
        error = F.concat(F.lit(f"rule {name}: null payload (a tombstone) in "), F.lit("the input") if record is None else record)
        return F.when(payload.isNull(), F.raise_error(error)).otherwise(flag).cast("boolean")
    raise ValueError(f"on_null must be one of {ON_NULL}, not {on_null!r}")


class RulePlan:
    """Chains of a rule set and the columns that evaluate them on a feed.

    ``outputs`` keeps only the chains that end in those output topics, for a
    query that feeds one output folder. With ``fuse_chains=False`` every rule
    reads only its own input topic, for sources (such as Kafka) where a rule's
    output topic is read back as an input. With ``with_status`` every decision
    also carries the field status of the deciding rule's path, from the same walk.

    With ``quarantine`` records without a readable payload reach no rule. They come once each,
    without a rule or an output topic, and with the ``reason``.
    """

    def __init__(self, rules: Sequence[Rule], payload: str = "value", topic: str = "topic",
                 on_null: str = "unreadable", outputs: Collection[str] | None = None,
                 fuse_chains: bool = True, with_status: bool = False, quarantine: bool = False):
        self.rules = list(rules)
        self.quarantine = quarantine
        self.with_status = with_status
        chains = rule_chains(self.rules) if fuse_chains else [(r,) for r in self.rules]
        if outputs is not None:
            chains = [c for c in chains if c[-1].output_topic in set(outputs)]
        self.chains = chains
        self.payload = payload
        self.topic = topic
        self.on_null = on_null
        self.sources = sorted({c[0].input_topic for c in self.chains})
        self._index = {r.name: i for i, r in enumerate(self.rules)}
        self._slots = {p: f"p{j}" for j, p in enumerate(sorted({r.field_path for r in self.rules}))}

    def _guard(self, rule: Rule) -> list[str]:
        return sorted({c[0].input_topic for c in self.chains if rule in c})

    def _per_path(self, value: Callable[[str, str], Column]) -> Column:
        """Struct of ``value(slot, path)`` for each distinct path, null on topics where no rule needs it."""
        guards = {p: sorted({t for r in self.rules if r.field_path == p for t in self._guard(r)}) for p in self._slots}
        return F.struct(*[F.when(F.col(self.topic).isin(guards[p]), value(slot, p)).alias(slot) for p, slot in self._slots.items()])

    def _looked_up(self, root: Column) -> Column:
        return self._per_path(lambda _, p: exact_lookup(root, p))

    def _fields(self, root: Column, looked_up: Column) -> Column:
        if self.with_status:
            return self._per_path(lambda _, p: status_and_field(root, p))
        return self._per_path(lambda slot, p: field_after_lookup(looked_up[slot], root, p))

    def _decided(self, root: Column, fields: Column) -> Column:
        topic, payload = F.col(self.topic), F.col(self.payload)
        out = []
        for i, r in enumerate(self.rules):
            found = fields[self._slots[r.field_path]]
            field = found["field"] if self.with_status else found
            matched = full_match(field, r.filter_pattern)
            flag = null_policy(payload, matched != F.lit(bool(r.drop)), self.on_null, r.name)
            out.append(F.when(topic.isin(self._guard(r)), flag).otherwise(F.lit(False)).alias(f"r{i}"))
            if self.with_status:
                status = F.when(payload.isNull(), F.lit(NULL_PAYLOAD)).otherwise(found["status"])
                out.append(status.alias(f"s{i}"))
        if not self.quarantine:
            return F.struct(*out)
        reason = F.when(payload.isNull(), F.lit(NULL_PAYLOAD)).when(~is_object(root), F.lit(MALFORMED))
        return F.struct(reason.alias("reason"), F.struct(*out).alias("rules"))

    def flags(self) -> Column:
        """Struct with one boolean per rule (``r0``, ``r1``, …).

        The payload is parsed once per row, each distinct path is walked once
        (rules sharing a path share its field), and a rule is only evaluated on
        rows of topics where one of its chains starts.
        """
        return with_parsed(F.col(self.payload), lambda root: let(self._looked_up(root), lambda found: let(
            self._fields(root, found), lambda fields: self._decided(root, fields))))

    def with_flags(self, records: DataFrame) -> DataFrame:
        """``records`` with :meth:`flags` as ``_flags``. Each step is a column of its own, which Spark
        compiles; inside one expression they would be interpreted for every row."""
        root = F.col("_root")
        steps = records.withColumn("_root", parse_payload(self.payload)).withColumn("_found", self._looked_up(root))
        return steps.withColumn("_fields", self._fields(root, F.col("_found"))).withColumn(
            "_flags", self._decided(root, F.col("_fields"))).select(*[F.col(c) for c in records.columns], "_flags")

    def _reached(self, flags: Column, chain: tuple[Rule, ...]) -> Column:
        cond = F.col(self.topic) == F.lit(chain[0].input_topic)
        for r in chain[:-1]:
            cond = cond & flags[f"r{self._index[r.name]}"]
        return cond

    def _passed(self, flags: Column, chain: tuple[Rule, ...]) -> Column:
        return self._reached(flags, chain) & flags[f"r{self._index[chain[-1].name]}"]

    def forwarded_anywhere(self, flags: Column) -> Column:
        """True when some rule forwards the row from the topic it came in."""
        return reduce(or_, [self._passed(flags, (r,)) for r in self.rules], F.lit(False))

    def source_filter(self) -> Column:
        """Predicate that keeps only rows some rule reads; pushed into the scan."""
        return F.col(self.topic).isin(self.sources)

    def metrics(self, flags: Column) -> list[Column]:
        """Aggregates ``<rule>_in`` and ``<rule>_out`` for :meth:`DataFrame.observe`."""
        out = []
        for r in self.rules:
            ends = [c for c in self.chains if c[-1] is r]
            n_in = sum((self._reached(flags, c).cast("long") for c in ends), F.lit(0).cast("long"))
            n_out = sum((self._passed(flags, c).cast("long") for c in ends), F.lit(0).cast("long"))
            out.append(F.coalesce(F.sum(n_in), F.lit(0)).alias(f"{r.name}_in"))
            out.append(F.coalesce(F.sum(n_out), F.lit(0)).alias(f"{r.name}_out"))
        return out

    def entries(self, flags: Column, forwarded_only: bool) -> Column:
        """Array of ``<rule_name, output_topic[, forwarded]>``, one per chain the row
        passes (or reaches, when ``forwarded_only`` is false), and null for each other chain."""
        items = []
        reason = flags["reason"] if self.quarantine else None
        flags = flags["rules"] if self.quarantine else flags
        for c in self.chains:
            last = c[-1]
            cond = self._passed(flags, c) if forwarded_only else self._reached(flags, c)
            fields = [F.lit(last.name).alias("rule_name"), F.lit(last.output_topic).alias("output_topic")]
            if not forwarded_only:
                fields.append(self._passed(flags, c).alias("forwarded"))
            if self.with_status:
                fields.append(flags[f"s{self._index[last.name]}"].alias("status"))
            if self.quarantine:
                fields.append(F.lit(None).cast("string").alias("reason"))
            items.append(F.when(cond, F.struct(*fields)))
        passed = F.array(*items)
        if not self.quarantine:
            return passed
        nothing = F.lit(None).cast("string")
        aside = F.array(F.struct(nothing.alias("rule_name"), nothing.alias("output_topic"), reason.alias("reason")))
        return F.when(reason.isNull(), passed).otherwise(aside)

    def _expand(self, records: DataFrame, forwarded_only: bool,
                observation: Observation | str | None) -> DataFrame:
        cols = list(records.columns)
        flagged = self.with_flags(records.filter(self.source_filter()))
        if observation is not None:
            flagged = flagged.observe(observation, *self.metrics(F.col("_flags")))
        entry = F.explode(self.entries(F.col("_flags"), forwarded_only)).alias("_e")
        out = flagged.select(entry, *cols).where(F.col("_e").isNotNull())
        extra = (["_e.rule_name", "_e.output_topic"] + ([] if forwarded_only else ["_e.forwarded"])
                 + (["_e.status"] if self.with_status else []) + (["_e.reason"] if self.quarantine else []))
        return out.select(*extra, *cols)

    def route(self, records: DataFrame, observation: Observation | str | None = None) -> DataFrame:
        """One row per record and rule chain it passes: ``rule_name, output_topic, *record``.

        With ``observation`` (an :class:`Observation` in batch, a metric name on
        a stream), per-rule ``<rule>_in`` and ``<rule>_out`` are counted in the
        same pass.
        """
        return self._expand(records, True, observation)

    def decisions(self, records: DataFrame, listed: bool = False) -> DataFrame:
        """One row per record and rule that reads it, with ``forwarded`` true or false.

        With ``listed`` only rules that forward a record have a row of their own. One more row per
        record has no rule; its ``decided`` lists all that read the record, each with ``forwarded``.
        """
        if not listed:
            return self._expand(records, False, None)
        flags, nothing = F.col("_flags"), F.lit(None).cast("string")
        no_rule = F.array(F.struct(nothing.alias("rule_name"), nothing.alias("output_topic")))
        entry = F.explode(F.concat(self.entries(flags, True), no_rule)).alias("_e")
        decided = F.array(*[F.when(self._reached(flags, c), F.struct(
            F.lit(c[-1].name).alias("rule_name"), self._passed(flags, c).alias("forwarded"))) for c in self.chains])
        return (self.with_flags(records.filter(self.source_filter())).select(entry, "_flags", *records.columns)
                .where(F.col("_e").isNotNull()).select(
                    "_e.rule_name", "_e.output_topic",
                    F.when(F.col("_e.output_topic").isNull(), decided).alias("decided"), *records.columns))


def observed_counts(plan: RulePlan, observation: Observation) -> list[tuple[str, int, int, int]]:
    """``(rule_name, in, out, filtered)`` per rule from a finished observation."""
    got = observation.get
    rows = []
    for r in plan.rules:
        n_in = int(got.get(f"{r.name}_in") or 0)
        n_out = int(got.get(f"{r.name}_out") or 0)
        rows.append((r.name, n_in, n_out, n_in - n_out))
    return rows
