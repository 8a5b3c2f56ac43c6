"""Bloom filtering of a large table by the keys of a smaller one, to avoid shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

# The filter has at most 2**20 64-bit words regardless of the number of keys, so it can always be broadcast.
WORD_BITS = 20


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``on`` columns may match ``keys`` and rows that definitely do not.

    The first result contains every match plus some false positives, so an exact check must follow. Matching is null-safe,
    and rows with equal keys stay in the same result. The key columns of ``keys`` are cast to their types in ``df``.
    """
    word_index, mask = _bloom_word_and_mask(on)
    target_types = {
        name: dtype
        for name, dtype in df.dtypes
        if name in on and (name, dtype) not in keys.dtypes
    }
    cast_keys = keys.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in target_types.items()}
    )
    bloom_filter = cast_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
        ~might_match
    ).drop("_word", "_bits")


def apply_bloom_filter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return only the possible matches from ``split_by_bloom_filter``."""
    return split_by_bloom_filter(df, keys, on)[0]


def _bloom_word_and_mask(on: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of its three bits within that word."""
    hash_sql = f"xxhash64({', '.join(on)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return expr(f"shiftrightunsigned({hash_sql}, {64 - WORD_BITS})"), expr(mask_sql)
