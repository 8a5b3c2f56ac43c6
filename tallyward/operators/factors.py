"""Iterative proportional fitting of the model outcome = exposure * row factor * column factor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint


def fit_row_factors(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    exposure_col: str,
    outcome_col: str,
    iterations: int,
) -> DataFrame:
    """Fit a ``factor`` for each row of ``cells``, a sparse matrix of sums that should be checkpointed.

    Column factors start at 1. Each iteration updates the row factors and then the column factors to match
    their marginal totals. Division by zero gives a factor of 0.
    """
    cells = cells.selectExpr(
        row_key,
        column_key,
        f"double({exposure_col}) as exposure",
        f"double({outcome_col}) as outcome",
    )
    row_factors = _update_factors(cells.withColumn("factor", lit(1.0)), row_key)
    for _ in range(iterations - 1):
        column_factors = _update_factors(
            join_parent(cells, row_factors, [row_key], "inner"), column_key
        )
        row_factors = checkpoint(
            _update_factors(
                join_parent(cells, column_factors, [column_key], "inner"), row_key
            )
        )
    return row_factors


def _update_factors(cells: DataFrame, dimension: str) -> DataFrame:
    return cells.groupBy(dimension).agg(
        expr("coalesce(try_divide(sum(outcome), sum(exposure * factor)), 0) as factor")
    )
