"""A plain-Python model of the rule semantics, for brute-force comparisons.

It reads payloads with Python's ``json`` module (rejecting duplicate keys and
non-standard constants, ignoring text after the object) and walks paths step
by step. Regexes use Python's ``re`` in ASCII mode, which agrees with Java's
for the patterns the tests use.
"""

import json
import re

WS = " \t\n\r"


class _Reject(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("duplicate key")
    return dict(pairs)


def _constant(name):
    raise _Reject(name)


_DECODER = json.JSONDecoder(object_pairs_hook=_pairs, parse_constant=_constant)


def parse_object(text):
    if text is None:
        return None
    try:
        obj, _ = _DECODER.raw_decode(text.lstrip(WS))
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def split_path(path):
    if path == "":
        return [""]
    steps = path.split(".")
    while steps and steps[-1] == "":
        steps.pop()
    return steps


def walk(text, path):
    """(status, field) of a payload at a path."""
    if text is None:
        return "null_payload", ""
    obj = parse_object(text)
    if obj is None:
        return "malformed", ""
    cur, unsupported = obj, False
    for step in split_path(path):
        if step not in cur:
            continue
        v = cur[step]
        if isinstance(v, dict):
            cur = v
        elif isinstance(v, str):
            return "ok", v
        elif isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
            return "ok", str(v)
        else:
            unsupported = True
    return ("unsupported" if unsupported else "missing"), ""


def strict(text, path):
    obj = parse_object(text)
    if obj is None:
        return ""
    cur = obj
    for step in split_path(path):
        if not isinstance(cur, dict) or step not in cur:
            return ""
        cur = cur[step]
    if isinstance(cur, str):
        return cur
    if isinstance(cur, int) and not isinstance(cur, bool) and -2**31 <= cur < 2**31:
        return str(cur)
    return ""


def field(text, path):
    return walk(text, path)[1]


def full_match(value, pattern):
    return re.fullmatch(pattern, value, re.ASCII) is not None


def drop_flag(action):
    return action is not None and action.lower() == "true"


def forwards(text, path, pattern, drop):
    return full_match(field(text, path), pattern) != drop


def run_rules(rows, rules):
    """Rows forwarded by each rule, following chains: list of (rule_name, output_topic, row)."""
    by_input = {}
    for r in rules:
        by_input.setdefault(r["input_topic"], []).append(r)
    out = []

    def feed(rule, batch):
        kept = [row for row in batch
                if forwards(row["value"], rule["field_path"], rule["filter_pattern"],
                            drop_flag(rule["action_drop"]))]
        for row in kept:
            out.append((rule["rule_name"], rule["output_topic"], row))
        for nxt in by_input.get(rule["output_topic"], []):
            feed(nxt, kept)

    for r in rules:
        feed(r, [row for row in rows if row["topic"] == r["input_topic"]])
    return out


SETTINGS = ("input_topic", "output_topic", "field_path", "filter_pattern", "action_drop")


def incomplete(rules):
    """Names of rules with a missing setting."""
    return [r["rule_name"] for r in rules if any(r[s] is None for s in SETTINGS)]
