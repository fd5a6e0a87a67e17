"""The lenient field walk over JSON payloads, as built-in Spark expressions.

A payload is text that should hold one strict JSON object (white space around
it and any text after its closing brace are ignored; a duplicate key at any
depth, single quotes or a trailing comma make it unreadable). A dotted path is
walked from the root, one step at a time:

* key absent: the step is skipped and the cursor stays;
* value is an object: the cursor moves into it;
* value is a string: the walk returns it, unescaped;
* value is an integer in the 32-bit range, written without fraction or
  exponent: the walk returns its decimal text;
* anything else (fraction, larger integer, boolean, null, array): the step is
  skipped.

When the steps run out the field is ``''``. A null or unreadable payload also
gives ``''``, so the field is never null.

How it runs: the payload is parsed once per row with ``try_parse_json`` into a
``VARIANT``; the parse, and every value looked up from it, is bound to a lambda
variable (``transform`` over a one-element array, see :func:`let`) so that it
is computed once however many branches, rules and paths use it. Since the path is known when the plan is built, the
walk is unrolled into a decision tree of key lookups: each step either enters
an object or keeps the cursor, so a path of ``n`` steps has at most ``2**n``
branches. Lookups cast an object to a one-field struct, which matches the key
exactly (case, dots, quotes and the empty key included) without copying the
other fields. Paths longer than :data:`UNROLL_LIMIT` steps use an ``aggregate``
fold instead, whose size is linear in the path.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .paths import split_path

# Paths with more steps than this are walked with a fold instead of a tree.
UNROLL_LIMIT = 6

# Status names of a payload's field, in the order in which they are decided.
NULL_PAYLOAD = "null_payload"
MALFORMED = "malformed"
OK = "ok"
UNSUPPORTED = "unsupported"
MISSING = "missing"
STATUSES = (OK, MISSING, UNSUPPORTED, MALFORMED, NULL_PAYLOAD)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(payload: Column | str) -> Column:
    """``VARIANT`` of a payload, or null when it is null or not valid JSON."""
    return F.try_parse_json(_col(payload))


def with_parsed(payload: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body(root)`` with the payload parsed exactly once per row."""
    return F.element_at(F.transform(F.array(parse_payload(payload)), body), 1)


def is_object(x: Column) -> Column:
    """True when a variant holds a JSON object (false for null)."""
    return F.try_variant_get(x, "$", "struct<>").isNotNull()


def child(x: Column, key: str) -> Column:
    """The member ``key`` of a variant object, or null when absent or not an object."""
    quoted = "`" + key.replace("`", "``") + "`"
    return F.try_variant_get(x, "$", f"struct<{quoted}:variant>").getField(key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a bound variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def leaf_text(x: Column) -> Column:
    """Text of a string or 32-bit integer variant; null for any other value."""
    kind = F.schema_of_variant(x)
    return (F.when(kind == "STRING", F.variant_get(x, "$", "string"))
            .when(kind == "BIGINT", F.try_variant_get(x, "$", "int").cast("string")))


def _unrolled_field(cur: Column, steps: Sequence[str]) -> Column:
    """Field or null for a short path; each looked-up value is bound once."""
    if not steps:
        return F.lit(None).cast("string")
    rest = steps[1:]
    if not rest:
        return let(child(cur, steps[0]), leaf_text)
    return let(child(cur, steps[0]), lambda x: F.when(is_object(x), _unrolled_field(x, rest))
               .otherwise(F.coalesce(leaf_text(x), _unrolled_field(cur, rest))))


def _unrolled(cur: Column, steps: Sequence[str]) -> Column:
    """Struct ``<res: field or null, unsup: saw an unsupported value>`` for a short path."""

    def rec(c: Column, i: int) -> Column:
        if i == len(steps):
            return F.struct(F.lit(None).cast("string").alias("res"), F.lit(False).alias("unsup"))

        def node(x: Column) -> Column:
            def not_object(leaf: Column) -> Column:
                found = F.struct(leaf.alias("res"), F.lit(False).alias("unsup"))
                stay = let(rec(c, i + 1), lambda st: F.struct(
                    st["res"].alias("res"), (st["unsup"] | x.isNotNull()).alias("unsup")))
                return F.when(leaf.isNotNull(), found).otherwise(stay)
            return F.when(is_object(x), rec(x, i + 1)).otherwise(let(leaf_text(x), not_object))

        return let(child(c, steps[i]), node)

    return rec(cur, 0)


def _folded(root: Column, steps: Sequence[str]) -> Column:
    """The same walk as :func:`_unrolled`, as one ``aggregate`` over the steps."""
    init = F.struct(root.alias("cur"), F.lit(None).cast("string").alias("res"),
                    F.lit(False).alias("unsup"))

    def step(acc: Column, key: Column) -> Column:
        x = F.element_at(F.try_variant_get(acc["cur"], "$", "map<string,variant>"), key)
        leaf = leaf_text(x)
        done = acc["res"].isNotNull()
        obj = is_object(x)
        return F.struct(
            F.when(~done & obj, x).otherwise(acc["cur"]).alias("cur"),
            F.when(done | obj, acc["res"]).otherwise(leaf).alias("res"),
            (acc["unsup"] | (~done & ~obj & x.isNotNull() & leaf.isNull())).alias("unsup"))

    out = F.aggregate(F.array(*[F.lit(s) for s in steps]).cast("array<string>"), init, step)
    return F.struct(out["res"].alias("res"), out["unsup"].alias("unsup"))


def walk_variant(root: Column, path: str) -> Column:
    """Struct ``<res, unsup>``: field or null, and whether an unsupported value was met."""
    steps = split_path(path)
    if len(steps) <= UNROLL_LIMIT:
        return _unrolled(root, steps)
    return _folded(root, steps)


def exact_lookup(root: Column, path: str) -> Column:
    """The value at ``path`` with the objects around it, null where one of them is missing.

    One lookup leads through all objects; one that is taken out on its own would be copied.
    """
    steps = split_path(path)
    if not 0 < len(steps) <= UNROLL_LIMIT:
        return F.lit(None).cast("string")
    nested = "".join("struct<`" + s.replace("`", "``") + "`:" for s in steps) + "variant" + ">" * len(steps)
    return F.try_variant_get(root, "$", nested)


def field_after_lookup(found: Column, root: Column, path: str) -> Column:
    """Field text as :func:`field_of` gives it, from the :func:`exact_lookup` of the same path.

    Where every step but the last enters an object, the last key decides. Other payloads are walked.
    """
    steps = split_path(path)
    if len(steps) > UNROLL_LIMIT:
        return F.coalesce(_folded(root, steps)["res"], F.lit(""))
    if not steps:
        return F.lit("")
    for s in steps[:-1]:
        found = found.getField(s)
    leaf = leaf_text(found.getField(steps[-1]))
    if len(steps) > 1:
        leaf = F.when(found.isNotNull(), leaf).otherwise(_unrolled_field(root, steps))
    return F.coalesce(leaf, F.lit(""))


def field_of(root: Column, path: str) -> Column:
    """Field text of a parsed payload: never null, ``''`` when nothing is found."""
    return let(exact_lookup(root, path), lambda found: field_after_lookup(found, root, path))


def status_and_field(root: Column, path: str) -> Column:
    """Struct ``<status, field>`` of a parsed, non-null payload, from one walk."""
    def decide(w: Column) -> Column:
        status = (F.when(~is_object(root), F.lit(MALFORMED))
                   .when(w["res"].isNotNull(), F.lit(OK))
                   .when(w["unsup"], F.lit(UNSUPPORTED))
                   .otherwise(F.lit(MISSING)))
        return F.struct(status.alias("status"), F.coalesce(w["res"], F.lit("")).alias("field"))
    return let(walk_variant(root, path), decide)


def status_of(root: Column, path: str) -> Column:
    """Status of a parsed payload at a path, for a payload that is not null."""
    return status_and_field(root, path)["status"]


def strict_of(root: Column, path: str) -> Column:
    """Field found by following every step exactly from the root, else ``''``."""
    x = root
    for step in split_path(path):
        x = child(x, step)
    if not split_path(path):
        return F.lit("")
    return F.coalesce(leaf_text(x), F.lit(""))


def json_field(payload: Column | str, path: str) -> Column:
    """Text of the field at ``path`` in a JSON payload, by the lenient walk."""
    return with_parsed(payload, lambda root: field_of(root, path))


def json_fields(payload: Column | str, paths: Mapping[str, str]) -> Column:
    """Struct with one lenient field per ``name -> path``, sharing one parse."""
    return with_parsed(payload, lambda root: F.struct(
        *[field_of(root, p).alias(name) for name, p in paths.items()]))


def field_status(payload: Column | str, path: str) -> Column:
    """Struct ``<status, field>`` of a payload at ``path``.

    ``status`` is the first that applies: ``null_payload`` (payload is null),
    ``malformed`` (not readable as one JSON object), ``ok`` (a string or 32-bit
    integer was returned), ``unsupported`` (a step was skipped for a value of
    another type and nothing was returned), else ``missing``.
    """
    payload = _col(payload)
    inner = with_parsed(payload, lambda root: status_and_field(root, path))
    return F.when(payload.isNull(), F.struct(F.lit(NULL_PAYLOAD).alias("status"),
                                             F.lit("").alias("field"))).otherwise(inner)


def field_statuses(payload: Column | str, paths: Mapping[str, str]) -> Column:
    """Struct with one status per ``name -> path``, sharing one parse."""
    payload = _col(payload)
    inner = with_parsed(payload, lambda root: F.struct(
        *[status_of(root, p).alias(name) for name, p in paths.items()]))
    nulls = F.struct(*[F.lit(NULL_PAYLOAD).alias(name) for name in paths])
    return F.when(payload.isNull(), nulls).otherwise(inner)


def strict_field(payload: Column | str, path: str) -> Column:
    """Field by the strict exact-path reading; ``''`` when absent or unreadable."""
    return with_parsed(payload, lambda root: strict_of(root, path))
