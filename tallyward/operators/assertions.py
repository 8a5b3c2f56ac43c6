"""The four generic data tests. Each returns the failing records, so an empty result means the test passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyward.operators.joins import join_parent, union_by_name


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Keys containing a null are ignored."""
    return _count_by(df, key_cols).filter("row_count > 1")


def find_duplicate_key_versions(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Like ``find_duplicate_keys``, but also return ``version_count``, the number of distinct rows per key."""
    versions = (
        _drop_null_keys(df, key_cols)
        .groupBy(df.columns)
        .agg(count("*").alias("_copies"))
    )
    return (
        versions.groupBy(*key_cols)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return the values of ``column`` not in ``accepted_values``, with their ``row_count``. Nulls are ignored."""
    return _count_by(df.filter(~col(column).isin(*accepted_values)), [column])


def find_orphaned_rows(
    children: DataFrame, column: str, parents: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose foreign key ``column`` has no matching parent. Nulls are ignored."""
    parent_keys = parents.select(parent_column).toDF(column).distinct()
    return join_parent(
        children.filter(col(column).isNotNull()), parent_keys, [column], "left_anti"
    )


def find_orphaned_keys(
    children: DataFrame,
    key_cols: Sequence[str],
    parents: DataFrame,
    parent_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the child keys with no matching parent, with their ``row_count``. Keys containing a null are ignored.

    Both sides are counted in a single aggregation, so a task holds each key once and needs no sort. Partial aggregation
    does not help when keys have only a few rows each; pass ``num_partitions`` to repartition by key first.
    """
    parent_keys = (
        parents.select(*parent_cols).toDF(*key_cols).withColumn("_is_parent", lit(True))
    )
    all_keys = _drop_null_keys(
        union_by_name([children.select(*key_cols), parent_keys]), key_cols
    )
    if num_partitions:
        all_keys = all_keys.repartition(num_partitions, *key_cols)
    counts = all_keys.groupBy(*key_cols).agg(
        count("*").alias("row_count"), count("_is_parent").alias("_parents")
    )
    return counts.filter("_parents = 0").drop("_parents")


def count_foreign_key_violations(
    children: DataFrame, column: str, parents: DataFrame, parent_column: str
) -> DataFrame:
    """Return one row of counts: child rows ``checked``, orphaned rows (``failures``) and distinct ``missing_values``.

    Nulls are not checked. Both sides are aggregated to one row per value before the join to avoid skew.
    """
    parent_keys = (
        _count_by(parents, [parent_column])
        .select(parent_column, lit(True))
        .toDF("value", "known")
    )
    child_counts = _count_by(children, [column]).toDF("value", "row_count")
    return child_counts.join(parent_keys, "value", "left").selectExpr(
        "coalesce(sum(row_count), 0) as checked",
        "coalesce(sum(row_count) filter (where known is null), 0) as failures",
        "count_if(known is null) as missing_values",
    )


def _count_by(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return (
        _drop_null_keys(df, key_cols)
        .groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
    )


def _drop_null_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.filter(" and ".join(f"{name} is not null" for name in key_cols))
