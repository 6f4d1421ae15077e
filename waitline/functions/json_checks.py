"""VARIANT helpers for strict checks on landed JSON documents.

``from_json`` cannot tell an absent key from JSON ``null`` and silently
nulls a mistyped number; VARIANT keeps both apart, so the checks here run on
``try_parse_json`` output with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_PREFIXES = INTEGER_TYPES + ["FLOAT", "DOUBLE", "DECIMAL"]

# ISO-8601 date-time with a UTC designator or numeric offset, e.g.
# 2026-04-06T21:00:00-04:00 or 2026-04-06T21:00:00Z.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
# The wall-clock part of such a text (offset dropped).
WALL_CLOCK = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)"


def get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def absent(v: Column, path: str) -> Column:
    """True when the key at ``path`` does not exist (JSON null counts as present)."""
    return get(v, path).isNull()


def is_json_null(x: Column) -> Column:
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def value_type(x: Column) -> Column:
    return F.schema_of_variant(x)


def integer_or_null(x: Column) -> Column:
    """True when ``x`` is absent, JSON null, or a JSON integer."""
    return x.isNull() | is_json_null(x) | value_type(x).isin(INTEGER_TYPES)


def number_or_null(x: Column, integer: bool = False) -> Column:
    if integer:
        return integer_or_null(x)
    t = value_type(x)
    return x.isNull() | is_json_null(x) | F.exists(
        F.array(*[F.lit(p) for p in NUMBER_PREFIXES]), lambda p: t.startswith(p))


def time_ok(x: Column) -> Column:
    """True when ``x`` is absent, JSON null, or ISO-8601 text with an offset."""
    text = get(x, "$", "string")
    good = F.coalesce(text.rlike(ISO_WITH_OFFSET) & text.try_cast("timestamp").isNotNull(), F.lit(False))
    return x.isNull() | is_json_null(x) | good


def instant(text: Column) -> Column:
    """ISO-8601 text with offset as an instant (offset honoured)."""
    return text.try_cast("timestamp")


def wall_clock(text: Column) -> Column:
    """The text's own date and time with its offset dropped, as TIMESTAMP_NTZ."""
    return F.regexp_extract(text, WALL_CLOCK, 1).try_cast("timestamp_ntz")


def any_of(arr: Column, pred) -> Column:
    """``exists`` that is False (not NULL) for an absent array."""
    return F.coalesce(F.exists(arr, pred), F.lit(False))
