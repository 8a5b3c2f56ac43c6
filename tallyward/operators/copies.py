"""Represent duplicate rows as a single row with a count.

Duplicate rows fan out in joins. Multiplying the counts gives the same sums without materializing the rows,
and partial aggregation reduces a large group of duplicates to one row per task before the shuffle.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, least, lit, sequence

COPIES_PER_CHUNK = 10_000


def deduplicate_with_count(
    df: DataFrame, key_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Return one row per key, with its row count in ``count_col``. Rows that share a key must be identical.

    Columns unused downstream are still pruned from the scan, which ``distinct`` would prevent.
    """
    agg_exprs = [
        expr(f"max({name}) as {name}") for name in df.columns if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs, count("*").alias(count_col))


def replicate_rows(
    df: DataFrame, count_col: str, at_most: float = inf, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), numbering its copies from 1 in ``copy``.

    A row with more than ``chunk`` copies is first split into chunks that are repartitioned across the cluster. Finding
    such rows takes a second pass, which is skipped if ``at_most``, an upper bound on the counts, is <= ``chunk``.
    """
    num_copies = col(count_col)
    if at_most <= chunk:
        return df.withColumn("copy", explode(sequence(lit(1), num_copies)))
    chunks = (
        df.filter(num_copies > chunk)
        .withColumn("_from", explode(sequence(lit(1), num_copies, lit(chunk))))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    exploded = chunks.withColumn(
        "copy",
        explode(sequence("_from", least(col("_from") + (chunk - 1), num_copies))),
    )
    return replicate_rows(
        df.filter(num_copies <= chunk), count_col, chunk, chunk
    ).unionByName(exploded.drop("_from"))
