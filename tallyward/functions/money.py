"""Exact money arithmetic. Amounts are decimals or integer cents; only ratios are floating point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from tallyward.functions.columns import ColumnLike, column

TOTAL_TYPE = "decimal(28,2)"


def cast_to_total_type(value: ColumnLike) -> Column:
    """Cast to ``TOTAL_TYPE``, the type of all reported sums, rounding half away from zero."""
    return column(value).cast(TOTAL_TYPE)


def coalesce_zero(value: ColumnLike) -> Column:
    return coalesce(value, lit(0))


def total(value: ColumnLike, where: Column | None = None) -> Column:
    """Return a sum aggregate as ``TOTAL_TYPE``, optionally filtered by ``where``. An empty sum is 0."""
    return cast_to_total_type(
        coalesce_zero(F.sum(value if where is None else when(where, column(value))))
    )


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate as ``TOTAL_TYPE`` for each column, aliased to the column's name. An empty sum is 0."""
    return [
        expr(f"cast(coalesce(sum({name}), 0) as {TOTAL_TYPE}) as {name}")
        for name in col_names
    ]


def sum_columns_nullable(*col_names: str) -> list[Column]:
    """Like ``sum_columns``, but the sum is null if a column has no non-null values."""
    return [expr(f"cast(sum({name}) as {TOTAL_TYPE}) as {name}") for name in col_names]


def safe_divide(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide as doubles, returning null if the divisor is zero."""
    return try_divide(column(dividend).cast("double"), column(divisor).cast("double"))


def cast_total_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Cast the given columns to ``TOTAL_TYPE``, ignoring any that are missing from ``df``."""
    return df.selectExpr(
        [
            f"cast({name} as {TOTAL_TYPE})" if name in col_names else name
            for name in df.columns
        ]
    )
