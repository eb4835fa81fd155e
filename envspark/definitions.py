"""Reference SQL that defines each job's result, stored in ``sql`` directories next to the jobs.

The queries are DuckDB SQL over the input tables, written for clarity rather than scale. The tests
validate job output against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from envspark.jobs import JOBS


def load_query(name: str) -> str:
    """Load ``<name>.sql``, expanding each ``{{other}}`` placeholder into a subquery."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_query(match[1])})", template
    )


def load_job_queries() -> dict[str, str]:
    """Load the reference query for each job that has one."""
    return {name: load_query(name) for name in JOBS if name in _find_sql_files()}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
