"""Strictly typed accessors for JSON variants. Spark's casts coerce "5" and true to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, try_variant_get, when


def get_variant_field(
    document: Column | str, path: str, target_type: str = "variant"
) -> Column:
    """Extract the field at a dotted path; null if missing or not castable to ``target_type``."""
    return try_variant_get(document, f"$.{path}", target_type)


def is_text(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return schema_of_variant(value) == "STRING"


def text(value: Column) -> Column:
    """Extract a JSON string; null for any other type."""
    return when(is_text(value), value.try_cast("string"))


def variant_to_long(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits; null otherwise."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def number(value: Column) -> Column:
    """Extract a JSON number as a double; null for any other type."""
    is_castable_non_number = schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(~is_castable_non_number, value.try_cast("double"))
