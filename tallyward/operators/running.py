"""Running sums and maxima over groups of any size.

A plain window sorts a whole group in one task. Here the rows are first range-partitioned by (group, order)
into partitions of about equal size. The window runs within each partition, and a group that spans several
partitions carries over its aggregate from the preceding ones.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tallyward.functions.columns import ColumnLike
from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint


def running_sum(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    **values: ColumnLike
) -> DataFrame:
    """Add one column per keyword argument with the group's cumulative sum through the current row."""
    return _running_aggregate(
        rows, by, order, values, F.sum, lambda acc, x: coalesce(acc + x, acc, x)
    )


def running_max(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    **values: ColumnLike
) -> DataFrame:
    """Add one column per keyword argument with the group's maximum non-null value through the current row."""
    return _running_aggregate(rows, by, order, values, F.max, greatest)


def _running_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    values: Mapping[str, ColumnLike],
    aggregate: Callable[[ColumnLike], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned = checkpoint(
        rows.repartitionByRange(*by, *order).withColumns(
            {"_slice": spark_partition_id(), "_everything": lit(True)}
        )
    )
    by = by or ["_everything"]
    num_partitions = max(partitioned.rdd.getNumPartitions(), 1)
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    results = partitioned.repartitionById(num_partitions, "_slice").withColumns(
        {name: aggregate(value).over(running_window) for name, value in values.items()}
    )
    if num_partitions > 1:
        # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
        carryover = broadcast(_carried(partitioned, by, values, aggregate))
        results = join_parent(
            results, carryover, [*by, "_slice"], nulls_match=True
        ).withColumns(
            {name: combine(col("_carried")[name], col(name)) for name in values}
        )
    return results.drop("_slice", "_everything", "_carried")


def _carried(
    partitioned: DataFrame,
    by: Sequence[str],
    values: Mapping[str, ColumnLike],
    aggregate: Callable[[ColumnLike], Column],
) -> DataFrame:
    """For each partition after a group's first, return the group's aggregates over the preceding partitions."""
    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        partitioned.groupBy(*by, "_slice")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            *by,
            "_slice",
            struct(
                *(aggregate(name).over(preceding_window).alias(name) for name in values)
            ).alias("_carried"),
            row_number().over(group_window).alias("_position"),
        )
        .filter("_position > 1")
        .drop("_position")
    )
