"""Byte and text helpers: UTF-8 repair, byte-order marks, sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# One well-formed UTF-8 sequence, written over the Latin-1 view of the bytes
# (one character per byte), following the table of well-formed byte sequences
# of the Unicode standard.
_VALID_SEQUENCE = (
    "[\\x00-\\x7F]"
    "|[\\xC2-\\xDF][\\x80-\\xBF]"
    "|\\xE0[\\xA0-\\xBF][\\x80-\\xBF]"
    "|[\\xE1-\\xEC\\xEE\\xEF][\\x80-\\xBF]{2}"
    "|\\xED[\\x80-\\x9F][\\x80-\\xBF]"
    "|\\xF0[\\x90-\\xBF][\\x80-\\xBF]{2}"
    "|[\\xF1-\\xF3][\\x80-\\xBF]{3}"
    "|\\xF4[\\x80-\\x8F][\\x80-\\xBF]{2}"
)


def utf8_text(raw: Column) -> Column:
    """Text of binary ``raw`` decoded as UTF-8.

    The longest run of bytes that begins a valid sequence but does not complete it becomes
    one U+FFFD, and so does each other invalid byte. Valid bytes, a byte-order mark included,
    keep their characters; null stays null.
    """
    return F.make_valid_utf8(raw.cast("string"))


def is_valid_utf8(raw: Column) -> Column:
    """True when binary ``raw`` is valid UTF-8; null for null."""
    return F.is_valid_utf8(raw.cast("string"))


def invalid_byte_count(raw: Column) -> Column:
    """Number of bytes of ``raw`` that belong to no valid UTF-8 sequence."""
    return F.length(F.regexp_replace(F.decode(raw, "ISO-8859-1"), _VALID_SEQUENCE, ""))


def starts_with_bom(raw: Column) -> Column:
    """True when binary ``raw`` starts with the bytes EF BB BF."""
    return F.substring(raw, 1, 3) == F.unhex(F.lit("EFBBBF"))


def utf8_size(text: Column) -> Column:
    """Length of a text in UTF-8 bytes."""
    return F.octet_length(text)
