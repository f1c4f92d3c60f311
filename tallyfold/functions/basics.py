"""Null handling and sort order. Null sorts as the largest value throughout the library."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    transform,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def ascending(value: ColumnOrName) -> Column:
    """Sort ascending with nulls last, unlike Spark's default."""
    return column(value).asc_nulls_last()


def descending(value: ColumnOrName) -> Column:
    """Sort descending with nulls first, the exact reverse of ``ascending``."""
    return column(value).desc_nulls_first()


def sort_key(*col_names: str) -> Column:
    """Build a composite nulls-last sort key for ``min_by`` and ``max_by``."""
    fields = ((isnull(name).alias(f"_no_{name}"), col(name)) for name in col_names)
    return struct(*(field for pair in fields for field in pair))


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))


def null_safe_isin(
    col_name: str, values: Collection[str | int | date | None]
) -> Column:
    """Check whether a column's value is in ``values``, where None matches null.

    The IN list is built as a SQL string, which takes one JVM call rather than several per value.
    """

    def to_sql_literal(value: str | int | date) -> str:
        if isinstance(value, str):
            return (
                f"'{value}'"
                if value.isalnum()
                else f"CAST(X'{value.encode().hex()}' AS STRING)"
            )
        return f"DATE'{value}'" if isinstance(value, date) else f"{value:d}"

    literals = ", ".join(to_sql_literal(value) for value in values if value is not None)
    condition = expr(f"`{col_name}` IN ({literals})") if literals else lit(False)
    return condition | isnull(col_name) if None in values else condition


def fill_null(value: ColumnOrName, fallback: Any) -> Column:
    """Replace nulls in ``value`` with the literal ``fallback``."""
    return coalesce(column(value), lit(fallback))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, divisor)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once however often it is used."""
    return transform(array(value), func)[0]
