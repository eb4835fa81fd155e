"""General-purpose helpers for building Column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from functools import lru_cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    nanvl,
    rint,
    struct,
    when,
)
from pyspark.sql.utils import get_active_spark_context

Built = TypeVar("Built")


def built_once(formula: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expensive expression builder by its arguments and the active SparkContext.

    Columns are immutable, and each operator takes several JVM calls to build.
    """

    @lru_cache
    def build_cached(_context: SparkContext, *args: Hashable) -> Built:
        return formula(*args)

    @wraps(formula)
    def wrapper(*args: Hashable) -> Built:
        return build_cached(get_active_spark_context(), *args)

    return wrapper


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def with_optimizer_barrier(**columns: Column) -> Column:
    """Wrap named columns for ``select`` so that Spark's optimizer cannot inline them.

    Otherwise it copies each expression into every downstream filter, which repeats expensive
    parsing and makes planning time exponential for expressions over many columns.
    """
    return inline(array(struct(*alias_columns(columns))))


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right; null if any term is null."""
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return total(isnull(column).cast("int") for column in columns)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any threshold."""
    return nanvl(value, lit(None))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to the bounds. Null becomes ``low``; see :func:`null_if_any_missing`."""
    return least(greatest(value, lit(low)), lit(high))


def null_if_any_missing(required_cols: Iterable[str], value: Column) -> Column:
    """Return the value, or null if any required column is null."""
    return when(all_of(map(isnotnull, required_cols)), value)


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimal places so that floating-point error doesn't break ties."""
    return F.round(value, 6)


def nearest_int(value: Column | str) -> Column:
    """Round to the nearest integer (half to even); null on 32-bit overflow."""
    return rint(value).try_cast("int")


def name_at_index(names: Sequence[str], index: Column | str) -> Column:
    """Return the name at a zero-based index, or null if the index is null."""
    return get(lit(list(names)), index)


def argmax_name(candidates: Mapping[str, Column | str]) -> Column:
    """Return the name with the largest value (the first on ties); null if all values are null."""
    values = array(*candidates.values())
    return name_at_index(
        list(candidates), array_position(values, array_max(values)).cast("int") - 1
    )
