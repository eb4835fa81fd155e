"""Format small result sets as text for logging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Row


def format_table(rows: Sequence[Row], decimals: int = 4) -> str:
    """Format a few collected rows as an aligned table with column headers."""
    if not rows:
        return "(no rows)"
    lines = [
        list(rows[0].asDict()),
        *([_format_cell(value, decimals) for value in row] for row in rows),
    ]
    widths = [max(map(len, column)) for column in zip(*lines, strict=True)]
    return "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines)


def _format_cell(value: object, decimals: int) -> str:
    if value is None:
        return "null"
    return str(round(value, decimals) if isinstance(value, float) else value)
