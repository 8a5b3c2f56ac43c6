"""Bounded sampling, intended only for training classifiers and selecting index pivots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes. ``df`` is read twice.

    Rows are prefiltered by a hash threshold, so the final sort task gets few rows regardless of the partition count.
    """
    key_hash = xxhash64(key)
    fraction = min((2 * size + 50) / max(df.count(), 1), 1)
    return (
        df.filter(key_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(key_hash)
        .limit(size)
    )
