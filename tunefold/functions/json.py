"""Typed, null-safe access to parsed JSON (Spark VARIANT) values.

The API bodies are dynamic documents whose fields may be absent, JSON null or of
the wrong JSON type.  ``from_json`` with a fixed schema silently coerces (the
number 5 becomes the string "5", 2.7 becomes a NULL int), so records are read as
VARIANT and every field is type-tested with ``schema_of_variant`` before it is
cast.  All of it is JVM-side and code-generated; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse(text: Column) -> Column:
    """Parse JSON text to VARIANT; malformed text gives NULL."""
    return F.try_parse_json(text)


def get(v: Column, path: str) -> Column:
    """Sub-value at ``path`` ('$.a.b'); SQL NULL when absent, a VARIANT null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))



def is_json_null(v: Column) -> Column:
    return _is(F.is_variant_null(v))


def is_string(v: Column) -> Column:
    return _is(json_type(v) == "STRING")


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_number(v: Column) -> Column:
    t = json_type(v)
    return _is(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL("))


def as_int(v: Column) -> Column:
    """A JSON number truncated toward zero; NULL when not a number or outside the INT range."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "int"))




def to_text(v: Column) -> Column:
    """Canonical JSON text of a value; NULL for a JSON null."""
    return F.when(~is_json_null(v), F.to_json(v))


def looks_like_object(text: Column) -> Column:
    """Cheap test that JSON text is an object: first non-blank character is '{'.

    Combined with a successful parse this is exact, and it avoids building the
    schema string of a whole page.
    """
    return _is(text.rlike(r"^[ \t\r\n]*\{"))
