"""Filter rules: one named pipeline from an input topic to an output topic.

A rule extracts the field at ``field_path`` from each payload (the lenient walk
of :mod:`jsonsieve.functions.walk`), tests it against ``filter_pattern`` over
its whole text, and keeps or drops the matches. ``action_drop`` is settings
text: ``true`` in any letter case, untrimmed, drops; any other text keeps.

Rules are configuration. They are read from a small table and checked on the
driver before any data is read, so that an invalid rule stops a run at once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.regex import check_patterns
from ..session import ensure_checkpoint_dir

# The settings every rule must carry (an empty text is allowed, null is not).
SETTINGS = ("input_topic", "output_topic", "field_path", "filter_pattern", "action_drop")

# Problems that stop a run, in the order in which they are reported.
MISSING_SETTING = "missing_setting"
INVALID_PATTERN = "invalid_pattern"
CYCLE = "cycle"


class RuleError(ValueError):
    """A rule that would stop a run; the message names the rule."""


def parse_drop(action: str | None) -> bool | None:
    """Drop flag of an ``action_drop`` text: ``true`` in any case, untrimmed."""
    if action is None:
        return None
    return action.lower() == "true"


@dataclass(frozen=True)
class Rule:
    """One filter pipeline."""

    name: str
    input_topic: str | None
    output_topic: str | None
    field_path: str | None
    filter_pattern: str | None
    action_drop: str | None = "false"

    @property
    def drop(self) -> bool | None:
        return parse_drop(self.action_drop)

    @property
    def missing(self) -> bool:
        return any(getattr(self, s) is None for s in SETTINGS)

    @classmethod
    def keep(cls, name: str, topic: str, path: str, pattern: str, output: str | None = None) -> Rule:
        return cls(name, topic, output or f"{topic}.{name}", path, pattern, "false")

    @classmethod
    def dropping(cls, name: str, topic: str, path: str, pattern: str,
                 output: str | None = None) -> Rule:
        return cls(name, topic, output or f"{topic}.{name}", path, pattern, "true")


def load_rules(rules_df: DataFrame) -> list[Rule]:
    """Collect a rules table (``rule_name`` plus the five settings) to the driver."""
    cols = ["rule_name", *SETTINGS]
    return [Rule(*(r[c] for c in cols)) for r in rules_df.select(*cols).collect()]


def reachable_topics(rules: Iterable[Rule], start: str) -> dict[str, int]:
    """Topics reachable from ``start`` through rules, with the fewest rules needed.

    ``start`` itself has depth 0. Rules with a null topic take no part.
    """
    by_input: dict[str, list[Rule]] = {}
    for r in rules:
        if r.input_topic is not None and r.output_topic is not None:
            by_input.setdefault(r.input_topic, []).append(r)
    depth = {start: 0}
    todo = deque([start])
    while todo:
        t = todo.popleft()
        for r in by_input.get(t, ()):
            if r.output_topic not in depth:
                depth[r.output_topic] = depth[t] + 1
                todo.append(r.output_topic)
    return depth


def rule_problems(spark: SparkSession, rules: Sequence[Rule]) -> dict[str, tuple[str | None, bool | None]]:
    """``rule_name -> (problem, matches_empty)`` for every rule; reads no data."""
    out: dict[str, tuple[str | None, bool | None]] = {}
    complete = [r for r in rules if not r.missing]
    checked = dict(zip([r.name for r in complete],
                       check_patterns(spark, [r.filter_pattern for r in complete])))
    for r in rules:
        if r.missing:
            out[r.name] = (MISSING_SETTING, None)
            continue
        valid, empty = checked[r.name]
        if not valid:
            out[r.name] = (INVALID_PATTERN, None)
        elif r.input_topic in reachable_topics(rules, r.output_topic):
            out[r.name] = (CYCLE, empty)
        else:
            out[r.name] = (None, empty)
    return out


def require_valid(spark: SparkSession, rules: Sequence[Rule]) -> None:
    """Raise :class:`RuleError` naming every rule that would stop the run."""
    names = [r.name for r in rules]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise RuleError(f"repeated rule names: {', '.join(dupes)}")
    bad = [(name, p) for name, (p, _) in rule_problems(spark, rules).items() if p]
    if bad:
        raise RuleError("invalid rules: " + ", ".join(f"{n} ({p})" for n, p in bad))


def rule_chains(rules: Sequence[Rule]) -> list[tuple[Rule, ...]]:
    """Every chain of rules a source record can travel.

    A chain starts with any rule, which reads its input topic from the source,
    and continues with rules reading the previous rule's output topic. A record
    reaches the last rule's output once per chain it passes, which is what
    makes fan-in keep duplicates and chains act as an AND of rules. Rules must
    be acyclic (see :func:`require_valid`).
    """
    by_input: dict[str, list[Rule]] = {}
    for r in rules:
        by_input.setdefault(r.input_topic, []).append(r)
    chains: list[tuple[Rule, ...]] = []
    todo = deque((r,) for r in rules)
    while todo:
        c = todo.popleft()
        chains.append(c)
        for nxt in by_input.get(c[-1].output_topic, ()):
            todo.append((*c, nxt))
    return chains


def upstream_rules(rules: Sequence[Rule], target: Rule) -> list[Rule]:
    """``target`` and every rule whose output can reach its input topic."""
    keep = {target.name}
    changed = True
    while changed:
        changed = False
        tops = {r.input_topic for r in rules if r.name in keep}
        for r in rules:
            if r.name not in keep and r.output_topic in tops:
                keep.add(r.name)
                changed = True
    return [r for r in rules if r.name in keep]


def chain_closure(rules: DataFrame) -> DataFrame:
    """``rule_name, reachable_topic, depth`` for every topic that a rule's survivors can reach,
    with the fewest rules on the way, from a rules table. Rules with a null topic take no part."""
    linked = rules.where("input_topic IS NOT NULL AND output_topic IS NOT NULL")
    links = linked.select(F.col("input_topic").alias("reachable_topic"), "output_topic").distinct()
    found = new = linked.select("rule_name", F.col("output_topic").alias("reachable_topic"), F.lit(1).alias("depth"))
    ensure_checkpoint_dir(rules.sparkSession)
    while True:
        new = new.join(links, "reachable_topic").select(
            "rule_name", F.col("output_topic").alias("reachable_topic"), (F.col("depth") + 1).alias("depth")).distinct().join(
            found, ["rule_name", "reachable_topic"], "left_anti").checkpoint()
        if new.isEmpty():
            return found
        found = found.union(new)


def rule_report(rules: DataFrame) -> DataFrame:
    """``rule_name, problem, drop, matches_empty`` for every row of a rules table.

    Only the distinct patterns reach the driver, where they are compiled."""
    spark = rules.sparkSession
    complete = reduce(and_, [F.col(c).isNotNull() for c in SETTINGS])
    patterns = [r[0] for r in rules.where(complete).select("filter_pattern").distinct().collect()]
    checked = spark.createDataFrame([(p, *c) for p, c in zip(patterns, check_patterns(spark, patterns), strict=True)],
                                    "filter_pattern string, valid boolean, matches_empty boolean")
    back = chain_closure(rules).select("rule_name", F.col("reachable_topic").alias("input_topic"), F.lit(True).alias("back"))
    problem = (F.when(~complete, MISSING_SETTING).when(~F.col("valid"), INVALID_PATTERN).when(F.col("back"), CYCLE))
    return rules.join(checked, "filter_pattern", "left").join(back, ["rule_name", "input_topic"], "left").select(
        "rule_name", problem.alias("problem"), (F.lower("action_drop") == "true").alias("drop"),
        F.when(complete & F.col("valid"), F.col("matches_empty")).alias("matches_empty"))
