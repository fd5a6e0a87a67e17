"""Whole-text regular expression matching with Java semantics.

Spark's ``rlike`` searches for the pattern anywhere in the text, and ``^…$``
still accepts a trailing line break. A rule, however, must match the *entire*
field, as ``java.util.regex.Pattern.matches`` does. :func:`anchor` wraps a
pattern so that ``rlike`` only succeeds on a whole-text match, keeping every
flag, group number and back-reference of the original pattern.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _ends_in_open_quote(pattern: str) -> bool:
    """True when the pattern ends inside a ``\\Q`` quote that has no ``\\E``."""
    i, quoted = 0, False
    while i < len(pattern):
        if quoted:
            if pattern.startswith("\\E", i):
                quoted = False
                i += 2
            else:
                i += 1
        elif pattern[i] == "\\":
            if pattern.startswith("\\Q", i):
                quoted = True
            i += 2
        else:
            i += 1
    return quoted


def anchor(pattern: str) -> str:
    """Wrap a Java regex so that a search succeeds only on a whole-text match.

    ``\\A(?:p)\\z`` alone breaks two kinds of valid pattern: an unclosed ``\\Q``
    would quote the closing bracket, and a trailing ``#`` comment in ``(?x)``
    mode would swallow it. The wrapper closes an open quote with ``\\E`` and
    ends any comment with ``(?x)`` plus a newline, which comments mode ignores.
    """
    close_quote = "\\E" if _ends_in_open_quote(pattern) else ""
    return "\\A(?:" + pattern + close_quote + "(?x)\n)\\z"


def full_match(text: Column, pattern: str) -> Column:
    """Boolean column: the whole of ``text`` matches ``pattern`` (null stays null)."""
    return text.rlike(anchor(pattern))


def _require_pattern_error(err: PySparkException) -> None:
    """Raise ``err`` again unless it says that a pattern does not compile."""
    if "INVALID_PARAMETER_VALUE.PATTERN" not in str(err) and "PatternSyntaxException" not in str(err):
        raise err


def check_patterns(spark: SparkSession, patterns: list[str]) -> list[tuple[bool, bool | None]]:
    """:func:`check_pattern` for many patterns, in one constant query when all are valid."""
    if not patterns:
        return []
    try:
        row = spark.range(1).select(
            *[F.lit("").rlike(p).alias(f"v{i}") for i, p in enumerate(patterns)],
            *[F.lit("").rlike(anchor(p)).alias(f"e{i}") for i, p in enumerate(patterns)]).collect()[0]
    except PySparkException as err:
        _require_pattern_error(err)  # at least one pattern does not compile; find which
        return [check_pattern(spark, p) for p in patterns]
    return [(True, bool(row[f"e{i}"])) for i in range(len(patterns))]


def check_pattern(spark: SparkSession, pattern: str) -> tuple[bool, bool | None]:
    """Compile ``pattern`` with the JVM's regex engine.

    Returns ``(valid, matches_empty)``. The bare pattern is checked first,
    because wrapping can turn an invalid pattern such as ``a)|(b`` into a valid
    one. The check is a constant expression that Spark folds on the driver, so
    no data is read.
    """
    try:
        spark.range(1).select(F.lit("").rlike(pattern)).collect()
    except PySparkException as err:
        _require_pattern_error(err)
        return False, None
    empty = spark.range(1).select(F.lit("").rlike(anchor(pattern))).collect()[0][0]
    return True, bool(empty)
