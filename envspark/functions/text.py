"""Normalize column names and parse numbers and timestamps from hand-edited text."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, regexp_replace, when

_SEPARATOR_PATTERN = "[ _-]+"
_TRIM_PATTERN = r"(?U)\A\s+|\s+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def clean_name(name: str) -> str:
    """Trim and lowercase a column name, collapsing consecutive separators into one underscore."""
    return re.sub(_SEPARATOR_PATTERN, "_", name.strip().lower())


def clean_header(field: Column) -> Column:
    """Apply the :func:`clean_name` rules to a column of header fields from staged files."""
    stripped = regexp_replace(field, _TRIM_PATTERN, "")
    return regexp_replace(lower(stripped), _SEPARATOR_PATTERN, "_")


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal; null if invalid. A plain cast would accept 'NaN', 'inf' and '1d'."""
    number = cell.try_cast("double")
    return when(cell.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_time(cell: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; null if invalid."""
    return when(cell.rlike(_TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz"))
