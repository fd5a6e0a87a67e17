"""What a JSON payload holds: every field of its objects, at any depth, with its type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .walk import is_object, let, with_parsed

OBJECT = "object"


def type_name(x: Column) -> Column:
    """JSON type of a variant. An ``integer`` has 32 bits and is written without fraction or exponent."""
    return let(F.schema_of_variant(x), lambda kind: (
        F.when(kind == "STRING", "string")
         .when((kind == "BIGINT") & F.try_variant_get(x, "$", "int").isNotNull(), "integer")
         .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
         .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), OBJECT)
         .otherwise("number")))


def _members(parent: Column) -> Column:
    """``path, type, value`` of each member that a dotted path can name."""
    entries = F.map_entries(F.try_variant_get(parent["value"], "$", "map<string,variant>"))
    return F.transform(F.filter(entries, lambda e: ~e["key"].contains(".")), lambda e: F.struct(
        F.concat(parent["prefix"], e["key"]).alias("path"), type_name(e["value"]).alias("type"), e["value"].alias("value")))


def payload_fields(payload: Column) -> Column:
    """Array of ``<path, type>`` for every field of a payload, null unless it is one JSON object.

    Members of nested objects count, those of objects in arrays do not. A key with a dot is left
    out with all beneath it, as no path leads there. Objects are opened level by level; a payload
    has at most as many levels as opening braces, and steps past the deepest one do nothing.
    """
    braces = F.char_length(payload) - F.char_length(F.replace(payload, F.lit("{"), F.lit("")))

    def opened(state: Column, _: Column) -> Column:
        def add(new: Column) -> Column:
            deeper = F.transform(F.filter(new, lambda m: m["type"] == OBJECT), lambda m: F.struct(
                F.concat(m["path"], F.lit(".")).alias("prefix"), m["value"].alias("value")))
            named = F.transform(new, lambda m: F.struct(m["path"].alias("path"), m["type"].alias("type")))
            return F.struct(deeper.alias("open"), F.concat(state["found"], named).alias("found"))
        return F.when(F.size(state["open"]) == 0, state).otherwise(let(F.flatten(F.transform(state["open"], _members)), add))

    def fields(root: Column) -> Column:
        start = F.struct(F.array(F.struct(F.lit("").alias("prefix"), root.alias("value"))).alias("open"),
                         F.array().cast("array<struct<path:string,type:string>>").alias("found"))
        return F.when(is_object(root), F.aggregate(F.sequence(F.lit(1), braces), start, opened, lambda state: state["found"]))

    return with_parsed(payload, fields)
