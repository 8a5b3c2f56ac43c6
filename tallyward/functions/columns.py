"""Helpers for building and aliasing columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnLike]) -> list[Column]:
    """Alias each expression in the mapping to its key."""
    return [column(value).alias(name) for name, value in columns.items()]


def sums(*col_names: str) -> list[Column]:
    """Return a plain sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({name}) as {name}") for name in col_names]
