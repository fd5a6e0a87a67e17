"""Whole-text matching with Java regex semantics, and pattern checks."""

from pyspark.sql import functions as F

from jsonsieve.functions import anchor, check_pattern

# (value, pattern, matches)
CASES = [
    ("42", "42", True), ("142", "42", False), ("42\n", "42", False), ("ab", "a|b", False),
    ("ab", "a|ab", True), ("", ".*", True), ("", ".+", False), ("a\nb", ".*", False),
    ("ABC", "(?i)abc", True), ("aa", "(a)\\1", True), ("a", "(?x)a #c", True),
    ("a.b", "\\Qa.b", True), ("", "", True), ("x", "", False), ("°C", "°C", True),
    ("4.2", "[0-9]{1,2}", False),
]


def test_full_match_cases(spark):
    df = spark.createDataFrame([(v, p) for v, p, _ in CASES], "v string, p string")
    for v, p, want in CASES:
        got = spark.range(1).select(F.lit(v).rlike(anchor(p))).first()[0]
        assert got == want, (v, p)


def test_check_pattern(spark):
    assert check_pattern(spark, "(") == (False, None)
    assert check_pattern(spark, "a)|(b") == (False, None)
    assert check_pattern(spark, ".*") == (True, True)
    assert check_pattern(spark, "\\s*") == (True, True)
    assert check_pattern(spark, "x") == (True, False)
