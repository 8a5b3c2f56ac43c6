"""Exact quantiles computed from value counts, without sorting a whole group in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyward.operators.joins import join_parent
from tallyward.operators.running import running_sum

MEDIAN = Fraction(1, 2)


def quantile(
    value: str, probability: Fraction, cumulative_count: str, size: str
) -> Column:
    """Return a histogram aggregate that selects the value at 1-based ascending rank ceiling(size * probability).

    ``cumulative_count`` counts the group's rows up to and including a value, and ``size`` is its total row count.
    """
    reaches_rank = (
        col(cumulative_count) * probability.denominator
        >= col(size) * probability.numerator
    )
    return F.min(when(reaches_rank, col(value)))


def exact_quantiles(
    rows: DataFrame, by: Sequence[str], value: str, size: str, **probabilities: Fraction
) -> DataFrame:
    """Return each group's non-null value count as ``size``, plus one quantile column per keyword argument."""
    histogram = (
        rows.filter(col(value).isNotNull())
        .groupBy(*by, value)
        .agg(count("*").alias("_count"))
    )
    cumulative_counts = running_sum(histogram, by, [value], _through="_count")
    group_sizes = cumulative_counts.groupBy(*by).agg(F.sum("_count").alias(size))
    return (
        join_parent(cumulative_counts, group_sizes, by, nulls_match=True)
        .groupBy(*by, size)
        .agg(
            *(
                quantile(value, probability, "_through", size).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )
