"""Single-pass aggregation at multiple levels using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    grouping,
    lit,
    when,
)

from tallyward.operators.joins import union_by_name


def aggregate_with_subtotals(
    df: DataFrame, levels: Mapping[int | str, Sequence[str]], *agg_exprs: Column
) -> DataFrame:
    """Group by each level's columns, adding a ``level`` label that distinguishes subtotals from null keys.

    A level with no columns is the grand total. Spark omits it for an empty input, so an all-null placeholder
    row is added. The aggregates must therefore ignore nulls, which ``count(*)`` does not.
    """
    keys = list(dict.fromkeys(name for columns in levels.values() for name in columns))
    is_grouped = array(*(grouping(name) == 0 for name in keys))
    level = coalesce(
        *(
            when(is_grouped == lit([key in by for key in keys]), name)
            for name, by in levels.items()
        )
    )
    placeholder = df.sparkSession.range(0, 1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    results = (
        union_by_name([df.withColumn("_real", lit(True)), placeholder])
        .groupingSets([list(columns) for columns in levels.values()], *keys)
        .agg(
            *agg_exprs,
            level.alias("level"),
            (bool_or("_real") | ~array_max(is_grouped)).alias("_wanted")
        )
    )
    return results.filter("_wanted").select(
        "level", *results.drop("level", "_wanted").columns
    )
