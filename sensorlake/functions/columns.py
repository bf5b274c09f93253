"""Helpers that work on columns of any type."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    expr,
    isnull,
    when,
    xxhash64,
)


def prevent_filter_pushdown(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It does not push a filter below the generator that produces the filtered column.
    Filters on other columns are still pushed down to the scan.
    """
    return explode(array(expression))


def is_one_of(column: str, values: Iterable) -> Column:
    """Like ``isin``, but also supports dates before the year 1000, e.g. after a clock reset."""
    literals = [
        expr(f"DATE '{value}'") if isinstance(value, date) else value
        for value in values
    ]
    return col(column).isin(literals)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # Unlike array_compact, array_remove lets Spark use codegen for the conditions.
    names = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(*names), "")


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash of the columns and their null flags, since ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
