"""Skew-tolerant joins and size-checked broadcasts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DataType

from tallyward.session import checkpoint

BROADCAST_ROW_LIMIT = 1_000_000


def join_parent(
    children: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    where: str = "true",
    spread_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Perform a many-to-one join that lets adaptive query execution (AQE) split skewed keys across tasks.

    AQE splits a skewed partition only if both join inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A parent side aggregated by the join key violates the
    first condition, and a downstream grouping by that key violates the second. Also joining on the key's
    hash matches the same rows but gives the join its own partitioning, which satisfies both.

    ``how`` is inner, left, left_semi or left_anti. ``nulls_match`` enables null-safe key equality.
    ``where`` is an additional join condition on the columns of both sides. Child rows with unmatched null keys
    would all land in one partition; ``spread_nulls_by`` names the columns used to salt them.
    """
    parent_aliases = {name: f"_parent_{name}" for name in on}
    equality_op = "<=>" if nulls_match else "="
    key_condition = " and ".join(
        f"{child} {equality_op} {parent}" for child, parent in parent_aliases.items()
    )
    child_key = ", ".join(
        _cast_to_common_type(name, parents.schema[name].dataType) for name in on
    )
    parent_key = ", ".join(
        _cast_to_common_type(parent_aliases[name], children.schema[name].dataType)
        for name in on
    )
    child_hash = f"hash({child_key})"
    if spread_nulls_by:
        has_null = " or ".join(f"{name} is null" for name in on)
        child_hash = f"if({has_null}, hash({', '.join(spread_nulls_by)}), {child_hash})"
    condition = expr(
        f"{key_condition} and {child_hash} = hash({parent_key}) and ({where})"
    )
    return children.join(
        parents.withColumnsRenamed(parent_aliases), condition, how
    ).drop(*parent_aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Checkpoint a narrow join input and mark it for broadcast if it has at most ``max_rows`` rows.

    Knowing the size up front avoids shuffling the other side. Larger inputs fall back to a shuffle join.
    """
    df = checkpoint(df)
    return broadcast(df) if df.count() <= max_rows else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _cast_to_common_type(column: str, other_type: DataType) -> str:
    """Return SQL that coerces ``column`` to its common type with ``other_type``, since types hash differently."""
    return f"coalesce({column}, cast(null as {other_type.simpleString()}))"
