"""Item co-occurrence counts for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, posexplode, sort_array


def count_cooccurrences(baskets: DataFrame, items_col: str) -> DataFrame:
    """Count the baskets containing each pair ``item_a`` < ``item_b``, and return the count as ``together``.

    ``items_col`` is an array column of distinct values. Pairs are partially aggregated before the shuffle.
    """
    return (
        baskets.select(sort_array(items_col).alias("items"))
        .select("items", posexplode("items").alias("at", "item_a"))
        .selectExpr("item_a", "explode(slice(items, at + 2, size(items))) as item_b")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("together"))
    )
