"""jsonsieve: filter and route JSON event records with Spark.

Rules pick one field of each JSON payload by a dotted path, test it against a
regular expression over its whole text, and keep or drop the matches. Rule
sets run in batch or as Structured Streaming queries over topic dumps, files
or Kafka, forward surviving records unchanged, and report how many records
came in, went out, were filtered or could not be read.
"""

__version__ = "0.1.0"

from .functions import field_status, full_match, json_field, json_fields, strict_field
from .plans import Rule, RuleError, RulePlan, load_rules, require_valid

__all__ = ["Rule", "RuleError", "RulePlan", "load_rules", "require_valid", "json_field", "json_fields",
           "field_status", "strict_field", "full_match"]
