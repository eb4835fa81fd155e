"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and any extra Arrow ``tables``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared with a tolerance, and any NaN fails the assertion.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            values = (column.fill_null(0).to_numpy() for column in (left, right))
            matches = np.isclose(*values, rtol=1e-9, atol=2e-9)
        else:
            matches = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~matches | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n{actual.take(mismatches[:1]).to_pylist()}\n"
            f"instead of\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, selecting only ``columns`` if given."""
    selected_df = df.selectExpr(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    exact = {
        n: table[n]
        for n, dtype in _column_types(table)
        if not pa.types.is_floating(dtype)
    }
    rounded = {n: pc.round(table[n], 6) for n in table.column_names if n not in exact}
    sort_keys = pa.table({**exact, **rounded})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
