"""The lenient walk on hand-written payloads, and a Python model of it."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jsonsieve.functions import field_status, json_field, split_path, strict_field
from tests import model as reference_model

# (payload, path, field)
CASES = [
    ('{"a":{"b":"x"}}', "a.b", "x"),
    ('{"a":{"b":200}}', "a.b", "200"),
    ('{"b":"x"}', "a.b", "x"),
    ('{"a":"x"}', "a.b", "x"),
    ('{"a":"","b":"x"}', "a.b", ""),
    ('{"a":[1],"b":"x"}', "a.b", "x"),
    ('{"a":null,"b":"x"}', "a.b", "x"),
    ('{"a":{"c":1},"b":"x"}', "a.b", ""),
    ('{"a":{"b":1}}', "a", ""),
    ('{"a":15.7}', "a", ""),
    ('{"a":1.0}', "a", ""),
    ('{"a":1e2}', "a", ""),
    ('{"a":true}', "a", ""),
    ('{"a":null}', "a", ""),
    ('{"a":["x"]}', "a.0", ""),
    ('{"a":2147483647}', "a", "2147483647"),
    ('{"a":2147483648}', "a", ""),
    ('{"a":-2147483648}', "a", "-2147483648"),
    ('{"a":-2147483649}', "a", ""),
    ('{"a":12345678901234567890}', "a", ""),
    ('{"a.b":"x"}', "a.b", ""),
    ('{"a[0]":"x"}', "a[0]", "x"),
    ('{"":"x"}', "", "x"),
    ('{"A":"x"}', "a", ""),
    ('{"a":"x","a":"y"}', "a", ""),
    ('{"a":"x","z":{"k":1,"k":2}}', "a", ""),
    ('{"a":"x"} junk', "a", "x"),
    ('  \n{"a":"x"}\r\n', "a", "x"),
    ('[{"a":"x"}]', "a", ""),
    ("42", "a", ""),
    ('{"a":"x"', "a", ""),
    ("{'a':'x'}", "a", ""),
    ('{"a":"x",}', "a", ""),
    ('{"a":"\\u00b0C"}', "a", "°C"),
    ('﻿{"a":"x"}', "a", ""),
    ("", "a", ""),
    (None, "a", ""),
    ('{"a?":"q"}', "a?", "q"),
    ('{"it\'s":"q"}', "it's", "q"),
    ('{"a":{"b":{"c":{"d":{"e":{"f":{"g":"deep"}}}}}}}', "a.b.c.d.e.f.g", "deep"),
    ('{"a":{"b":{"c":{"d":{"e":{"f":{"g":1.5}}}}}},"g":"up"}', "a.b.c.d.e.f.g", ""),
    ('{"g":"top"}', "a.b.c.d.e.f.g", "top"),
    ('{"a`b":"q"}', "a`b", "q"),
    ('{"a:b":"q"}', "a:b", "q"),
    ('{"map<x>":"q"}', "map<x>", "q"),
    ('{"with space":"q"}', "with space", "q"),
    ('{"struct<a:int>":"q"}', "struct<a:int>", "q"),
    ('{"ünï":{"k":"q"}}', "ünï.k", "q"),
]


def test_split_path_follows_java_split():
    assert split_path("a.b") == ["a", "b"]
    assert split_path("") == [""]
    assert split_path(".") == []
    assert split_path("a..b.") == ["a", "", "b"]


def test_walk_cases(spark):
    df = spark.createDataFrame(
        [(i, p, path) for i, (p, path, _) in enumerate(CASES)], "i int, value string, path string")
    paths = sorted({c[1] for c in CASES})
    got = {}
    for path in paths:
        for row in df.filter(F.col("path") == path).select("i", json_field("value", path).alias("f")).collect():
            got[row.i] = row.f
    for i, (payload, path, want) in enumerate(CASES):
        assert got[i] == want, (payload, path, got[i])


STATUS_CASES = [
    (None, "a", "null_payload"),
    ('{"a":"x"', "a", "malformed"),
    ("[1,2]", "a", "malformed"),
    ("42", "a", "malformed"),
    ('{"a":"x"}', "a", "ok"),
    ('{"a":7}', "a", "ok"),
    ("{}", "a", "missing"),
    ('{"a":{"b":"x"}}', "a", "missing"),
    ('{"a":true}', "a", "unsupported"),
    ('{"a":[1],"b":"x"}', "a.b", "ok"),
    ('{"a":[1]}', "a.b", "unsupported"),
    ('{"x":{"friendly_name":{"en":"y"}}}', "x.friendly_name", "missing"),
]


def test_status_cases(spark):
    for payload, path, want in STATUS_CASES:
        df = spark.createDataFrame([(payload,)], "value string")
        got = df.select(field_status("value", path)["status"]).first()[0]
        assert got == want, (payload, path, got)


def test_strict_reading(spark):
    df = spark.createDataFrame([('{"b":"x"}',), ('{"a":{"b":"y"}}',), ('{"a":"x"}',)], "value string")
    got = [r[0] for r in df.select(strict_field("value", "a.b")).collect()]
    assert got == ["", "y", ""]


def model(payload, path):
    """Python model of the walk on payloads built by ``json.dumps``."""
    root = json.loads(payload)
    cur = root
    for step in split_path(path):
        if not isinstance(cur, dict) or step not in cur:
            continue
        v = cur[step]
        if isinstance(v, dict):
            cur = v
        elif isinstance(v, str):
            return v
        elif isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
            return str(v)
    return ""


KEYS = st.sampled_from(["a", "b", "c"])
LEAVES = st.one_of(st.text(max_size=3), st.integers(-2**32, 2**32), st.booleans(), st.none(),
                   st.floats(allow_nan=False, allow_infinity=False), st.lists(st.integers(), max_size=2))
TREES = st.recursive(LEAVES, lambda kids: st.dictionaries(KEYS, kids, max_size=3), max_leaves=8)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dictionaries(KEYS, TREES, max_size=3), min_size=20, max_size=40),
       st.lists(KEYS, min_size=1, max_size=3).map(".".join))
def test_walk_matches_model(spark, objects, path):
    payloads = [json.dumps(o) for o in objects]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value string")
    got = {r.i: r.f for r in df.select("i", json_field("value", path).alias("f")).collect()}
    for i, p in enumerate(payloads):
        assert got[i] == model(p, path), (p, path)


LONG_KEYS = st.sampled_from(["a", "b"])
DEEP = st.recursive(LEAVES, lambda kids: st.dictionaries(LONG_KEYS, kids, max_size=2), max_leaves=12)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.dictionaries(LONG_KEYS, DEEP, max_size=2), min_size=20, max_size=30),
       st.lists(LONG_KEYS, min_size=1, max_size=9).map(".".join))
def test_status_matches_model_short_and_long_paths(spark, objects, path):
    payloads = [json.dumps(o) for o in objects] + [None, "[1]", '{"a":1,"a":2}']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value string")
    got = {r.i: (r.s.status, r.s.field)
           for r in df.select("i", field_status("value", path).alias("s")).collect()}
    for i, p in enumerate(payloads):
        assert got[i] == reference_model.walk(p, path), (p, path)
