"""The size-aware overlap join (Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees", 2018).

Two sets share at least c tokens if and only if they share a subset of size c. Small sets have few such subsets, so they
are joined on them and every match is a result. Large sets have too many, so they scan the inverted lists of their
tokens and count the matches with each other set. The size boundary is chosen to minimize the combined cost.
"""

from collections.abc import Iterable
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, posexplode, size


def find_overlapping_pairs(
    sets: DataFrame,
    min_overlap: int,
    condition: Column,
    size_boundary: int | None = None,
) -> DataFrame:
    """Return each pair (``set_id``, ``other_id``) sharing at least ``min_overlap`` of their ``tokens`` exactly once.

    ``tokens`` must be sorted, and ``scan_cost`` is the total length of their inverted lists. ``condition`` may compare
    ``size`` with ``other_size``. Sets with at most ``size_boundary`` tokens are treated as small; by default the
    boundary is chosen to minimize cost.
    """
    sets = sets.filter(size("tokens") >= min_overlap)
    if size_boundary is None:
        # Safe to collect: n tokens allow at most sqrt(2n) distinct lengths, regardless of the number of sets.
        costs = (
            sets.groupBy(size("tokens")).agg(count("*"), F.sum("scan_cost")).collect()
        )
        size_boundary = choose_size_boundary(costs, min_overlap)
    sets = sets.select(
        "set_id", "size", (size("tokens") <= size_boundary).alias("small"), "tokens"
    )

    def join_on_signature(
        probes: DataFrame, index_entries: DataFrame, dedup_filter: str
    ) -> DataFrame:
        other_sets = index_entries.toDF(
            "other_id", "other_size", "other_small", "signature"
        )
        return (
            probes.join(other_sets, "signature")
            .filter(expr(dedup_filter) & condition)
            .select("set_id", "other_id")
        )

    subsets = _subset_signatures(sets.filter("small"), min_overlap)
    postings = sets.select(
        "set_id", "size", "small", explode("tokens").alias("signature")
    )
    small_set_pairs = join_on_signature(
        subsets, subsets, "set_id < other_id"
    ).distinct()
    token_matches = join_on_signature(
        postings.filter("not small"), postings, "other_small or set_id < other_id"
    )
    large_set_pairs = (
        token_matches.groupBy("set_id", "other_id")
        .count()
        .filter(col("count") >= min_overlap)
        .drop("count")
    )
    return small_set_pairs.unionByName(large_set_pairs)


def choose_size_boundary(
    costs: Iterable[tuple[int, int, int]], min_overlap: int
) -> int:
    """Return the boundary minimizing subsets plus scanned postings, given rows of (length, set count, scan cost)."""
    size_boundary = cost_delta = min_cost_delta = 0
    for length, num_sets, scan_cost in sorted(costs):
        cost_delta += num_sets * comb(length, min_overlap) - scan_cost
        if cost_delta < min_cost_delta:
            size_boundary, min_cost_delta = length, cost_delta
    return size_boundary


def _subset_signatures(sets: DataFrame, subset_size: int) -> DataFrame:
    """Return one row per combination of ``subset_size`` tokens in each set, with its hash as ``signature``."""
    subsets = sets.withColumn("signature", lit(0))
    for _ in range(subset_size):
        subsets = subsets.select(
            "*", posexplode("tokens").alias("at", "token")
        ).selectExpr(
            *("set_id", "size", "small"),
            "slice(tokens, at + 2, size(tokens)) as tokens",
            "xxhash64(signature, token) as signature",
        )
    return subsets.drop("tokens")
