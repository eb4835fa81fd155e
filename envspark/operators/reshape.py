"""Helpers for renaming columns, unioning DataFrames and reshaping between wide and long formats."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, isnotnull, lit, posexplode, struct
from pyspark.sql.types import StructType

from envspark.functions.text import clean_name
from envspark.sources.tables import create_literal_df


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising ``ValueError`` if any of the new names collide."""
    names = [clean_name(name) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"several columns normalize to {collisions}")
    return df.toDF(*names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def fill_missing_groups(
    report: DataFrame, **key_values: Sequence[str | int]
) -> DataFrame:
    """Reindex a small report to all combinations of key values, with nulls for missing groups."""
    schema = StructType([report.schema[name] for name in key_values])
    all_groups = create_literal_df(
        report.sparkSession, schema, product(*key_values.values())
    )
    return all_groups.join(report, list(key_values), "left")


def unpivot_by_index(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[Column | str],
    index: str = "place",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per non-null value, with its column's index in ``columns``.

    Grouping by the index is several times faster than grouping by the name ``unpivot`` returns.
    """
    unpivoted = df.select(*id_columns, posexplode(array(*columns)).alias(index, value))
    return unpivoted.filter(isnotnull(value))


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], list[Column]],
    label: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply the same aggregates to multiple columns, returning one row per group and column.

    ``build_aggregates`` returns the aliased aggregates for a column, whose name is output in
    ``label``. Aggregation runs in wide format, so only the results are unpivoted.
    """
    structs = [
        struct(lit(name).alias(label), *build_aggregates(name)) for name in columns
    ]
    aggregated = df.groupBy(*by).agg(array(*structs).alias("records"))
    return aggregated.select(*by, inline("records"))
