"""Rule configuration and the plans that run rule sets over feeds."""

from .routing import RulePlan, observed_counts, rule_flag
from .rules import (CYCLE, INVALID_PATTERN, MISSING_SETTING, Rule, RuleError, load_rules,
                    parse_drop, reachable_topics, require_valid, rule_chains, rule_problems,
                    upstream_rules)

__all__ = [
    "Rule", "RuleError", "RulePlan", "load_rules", "parse_drop", "require_valid", "rule_chains",
    "rule_problems", "reachable_topics", "upstream_rules", "observed_counts", "rule_flag",
    "MISSING_SETTING", "INVALID_PATTERN", "CYCLE",
]
