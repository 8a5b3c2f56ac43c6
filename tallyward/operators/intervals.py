"""Operators on date and time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    date_add,
    date_sub,
    explode,
    lag,
    lead,
    lit,
)

from tallyward.operators.joins import join_parent


def split_overlapping_periods(
    periods: DataFrame, by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Split the possibly overlapping periods of a lookup table into non-overlapping intervals.

    Both run from ``first_day`` through ``last_day`` inclusive. Each interval aggregates the periods that
    cover it with ``agg_exprs``, so a fact row joins at most one interval and never fans out.
    A key has fewer intervals than distinct dates. Periods already partitioned by ``by`` need no shuffle.
    """
    periods = periods.filter("first_day <= last_day")
    boundaries = periods.select(
        *by, explode(array("first_day", date_add("last_day", 1))).alias("_from")
    ).distinct()
    intervals = boundaries.withColumn(
        "_through",
        date_sub(lead("_from").over(Window.partitionBy(*by).orderBy("_from")), 1),
    )
    return (
        intervals.join(periods.hint("merge"), list(by))
        .filter("_from between first_day and last_day")
        .groupBy(*by, "_from", "_through")
        .agg(*agg_exprs)
        .withColumnsRenamed({"_from": "first_day", "_through": "last_day"})
    )


def join_period(
    df: DataFrame,
    periods: DataFrame,
    on: Sequence[str],
    date_col: str,
    how: str = "left",
) -> DataFrame:
    """Join each row to the periods with the same key where ``date_col`` is between ``first_day`` and ``last_day``."""
    return join_parent(
        df, periods, on, how, where=f"{date_col} between first_day and last_day"
    )


def assign_session_numbers(
    intervals: DataFrame,
    by: Sequence[str],
    start: Column,
    end: Column,
    max_gap: int,
    name: str,
) -> DataFrame:
    """Number each group's sessions from 1, starting a new one when the gap between intervals exceeds ``max_gap``.

    ``start`` and ``end`` are numeric, and intervals must not overlap. Callers first aggregate to days or other
    fixed time buckets, so a window partition is bounded by the date range rather than the input row count.
    """
    window = Window.partitionBy(*by).orderBy(start)
    is_new_session = coalesce(start - lag(end).over(window) > max_gap, lit(True))
    return intervals.withColumn(name, F.sum(is_new_session.cast("bigint")).over(window))
