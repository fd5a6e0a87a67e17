"""Column functions: the JSON field walk, whole-text regex matches, text repair."""

from .paths import split_path
from .regex import anchor, check_pattern, full_match
from .walk import (MALFORMED, MISSING, NULL_PAYLOAD, OK, STATUSES, UNSUPPORTED, field_of,
                   field_status, field_statuses, json_field, json_fields, parse_payload,
                   status_of, strict_field, strict_of, with_parsed)

__all__ = [
    "split_path", "anchor", "check_pattern", "full_match", "json_field", "json_fields",
    "field_status", "field_statuses", "strict_field", "parse_payload", "with_parsed",
    "field_of", "status_of", "strict_of", "STATUSES", "OK", "MISSING", "UNSUPPORTED",
    "MALFORMED", "NULL_PAYLOAD",
]
