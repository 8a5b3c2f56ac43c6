"""Jaccard similarity join on the word shingles of documents, with no false negatives.

Uses prefix filtering: when all sets are sorted in one global order, rarest shingle first, similar sets must have
overlapping prefixes. Most documents have only unique shingles in their prefix and are pruned. The remaining prefixes
go through the size-aware overlap join, and its candidate pairs are verified against the full sets. Identical sets are
deduplicated before the join, and sets that share a long posting list only by chance are pruned from it first.

Shingles and sets are identified by 64-bit hashes, so about n**2 / 2**65 pairs collide among n distinct sets.
"""

import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, greatest, least, lit, size, when

from tallyward.llm.crowds import crowd_links
from tallyward.llm.documents import to_keyed_documents, to_keyed_texts
from tallyward.llm.overlap import find_overlapping_pairs
from tallyward.llm.sharing import find_shared_hashes
from tallyward.llm.shingles import are_sets_similar, shingle_column, shingle_sets
from tallyward.llm.sketches import prune_postings, token_sketches
from tallyward.operators.components import connected_components
from tallyward.operators.joins import join_parent
from tallyward.operators.screens import apply_bloom_filter, split_by_bloom_filter
from tallyward.session import checkpoint

# Prefixes are sized so that similar sets share at least this many prefix shingles.
PREFIX_OVERLAP = 2


class SimilarityGraph(NamedTuple):
    """``members`` has each row's ``key``, ``size`` and ``set_id``; ``links`` has the edges (``set_id``, ``other_id``)."""

    members: DataFrame
    links: DataFrame


def find_similar_sets(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    every_link: bool = True,
    longest_list: int = 16,
    block_shingles: int = 2**17,
) -> SimilarityGraph:
    """Map documents to sets of ``width``-word shingles and find the distinct pairs of sets that meet the threshold.

    Words are split on space and 0x09 to 0x0D, with A to Z lowercased. A text with fewer than ``width`` words is a single
    shingle. A text that is null or has no words gets a null ``set_id``. Without ``every_link``, edges that do not affect
    connectivity may be omitted. Posting lists with more than ``longest_list`` sets are compared in blocks of about
    ``block_shingles`` shingles; these two parameters affect only performance.
    """
    threshold = Fraction(threshold).limit_denominator(10**6)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold is above 0 and at most 1."
        )
    # Similar but non-identical sets share at least threshold / (1 - threshold) shingles.
    min_overlap = (
        PREFIX_OVERLAP
        if threshold == 1
        else min(PREFIX_OVERLAP, math.ceil(threshold / (1 - threshold)))
    )
    texts = to_keyed_texts(docs)
    ranked = find_shared_hashes(
        texts, partial(shingle_sets, width=width), token_sketches
    )
    members = checkpoint(_build_prefixes(ranked, threshold, min_overlap))
    candidates = checkpoint(
        _find_candidates(members, threshold, min_overlap, longest_list)
    )
    sets = checkpoint(
        apply_bloom_filter(texts, candidates, ["key"])
        .join(candidates.select("key", "set_id", "leader", "long_lists"), "key")
        .dropDuplicates(["key"])
        .select(
            "set_id", "leader", "long_lists", shingle_column(width).alias("shingles")
        )
    )

    size_cols = ("size", "other_size")
    size_filter = (
        least(*size_cols) * threshold.denominator
        >= greatest(*size_cols) * threshold.numerator
    )
    verified_pairs = (
        find_overlapping_pairs(candidates, min_overlap, size_filter)
        .join(sets.select("set_id", "shingles"), "set_id")
        .join(
            sets.selectExpr("set_id as other_id", "shingles as other_shingles"),
            "other_id",
        )
        .filter(are_sets_similar("shingles", "other_shingles", threshold))
    )
    long_list_pairs = crowd_links(
        sets.filter("leader is not null"), threshold, every_link, block_shingles
    )
    id_cols = ("set_id", "other_id")
    edges = (
        verified_pairs.select(*id_cols)
        .union(long_list_pairs)
        .select(least(*id_cols), greatest(*id_cols))
        .toDF(*id_cols)
        .distinct()
    )
    return SimilarityGraph(members.select("key", "size", "set_id"), edges)


def group_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **tuning: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``n_documents`` is the group's row count, and ``is_first`` marks its smallest ``key``. See ``find_similar_sets`` for
    the matching rules and ``tuning`` options. The threshold is inclusive.

    A text with no words matches nothing and forms a singleton group. There is one output row per input row, and
    duplicate rows match like any identical texts. Rows with a null id are included, and a group of only such rows has
    a null id. Empty input produces empty output, and other columns are ignored.
    """
    members, edges = find_similar_sets(
        docs, width, threshold, every_link=False, **tuning
    )
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    assignments = join_parent(
        members.filter("size > 0"), components, ["set_id"]
    ).selectExpr("key", "size", "coalesce(component, set_id) as component")
    groups = assignments.groupBy("component").agg(
        F.min("key").alias("first_key"), F.count("*").alias("n_documents")
    )
    grouped = join_parent(assignments, groups, ["component"], "inner").drop("component")
    empty_docs = members.filter("size = 0").selectExpr(
        "key", "size", "key as first_key", "1L as n_documents"
    )
    return grouped.unionByName(empty_docs).selectExpr(
        *("key.doc_id", "size as n_shingles", "first_key.doc_id as component_id"),
        *("n_documents", "key = first_key as is_first", "key"),
    )


def keep_first_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each group from ``group_near_duplicates``.

    Ties between rows with the same id and text are broken arbitrarily. Rows to drop are chosen by key alone, so texts
    are rarely shuffled unless they are duplicated or dropped.
    """
    keyed_docs = to_keyed_documents(docs)
    first_keys = groups.filter("is_first").select("key", "is_first").distinct()
    key_counts = (
        keyed_docs.groupBy("key")
        .agg(F.count("*").alias("copies"))
        .join(first_keys, "key", "left")
    )
    duplicate_keys = checkpoint(key_counts.filter("copies > 1 or is_first is null"))
    candidates, unaffected = split_by_bloom_filter(keyed_docs, duplicate_keys, ["key"])
    retained = (
        join_parent(candidates, duplicate_keys, ["key"])
        .filter("copies is null or is_first")
        .select(keyed_docs.columns)
    )
    return unaffected.union(retained.dropDuplicates(["key"])).select("document.*")


def _build_prefixes(
    ranked: DataFrame, threshold: Fraction, min_overlap: int
) -> DataFrame:
    """Compute each row's ``prefix``, excluding its unique shingles, and the prefix's mean frequency as ``typical``.

    ``own`` counts the shingles unique to the row. If the prefix can overlap another, ``sketch`` covers all shared ones.
    """
    prefix_length = expr(
        f"size * {threshold.denominator - threshold.numerator} div {threshold.denominator} + {min_overlap}"
    )
    n_shared = greatest(prefix_length - (col("size") - size("tokens")), lit(0)).cast(
        "int"
    )
    total_frequency = aggregate(
        F.slice("counts", 1, n_shared), lit(0.0), lambda acc, count: acc + count
    )
    return ranked.select(
        "key",
        "size",
        expr("if(size > 0, fingerprint, null) as set_id"),
        F.slice("tokens", 1, n_shared).alias("prefix"),
        (total_frequency / prefix_length).alias("typical"),
        (col("size") - size("tokens")).alias("own"),
        when(n_shared >= min_overlap, col("sketch")).alias("sketch"),
    )


def _find_candidates(
    members: DataFrame, threshold: Fraction, min_overlap: int, longest_list: int
) -> DataFrame:
    """Return the distinct sets whose prefix may overlap another's, each with a representative document ``key``.

    Each prefix is split into ``tokens`` with short posting lists and ``long_lists`` tokens with long ones. Two
    overlapping prefixes either meet the minimum overlap within ``tokens`` or share a long posting list.
    """
    sets = checkpoint(
        members.filter(size("prefix") >= min_overlap).dropDuplicates(["set_id"])
    )
    postings = checkpoint(prune_postings(sets, threshold, longest_list))
    token_stats = postings.groupBy("token").agg(
        expr("count(*) as length"), expr("max(struct(typical, set_id)) as best")
    )
    short_filter = f"filter (where length <= {longest_list})"
    long_filter = f"filter (where length > {longest_list})"
    return (
        join_parent(
            postings.drop("typical"),
            token_stats.filter("length > 1"),
            ["token"],
            "inner",
        )
        .groupBy("set_id")
        .agg(
            expr(f"sort_array(collect_list(token) {short_filter}) as tokens"),
            expr(f"sum(length) {short_filter} as scan_cost"),
            expr(f"collect_list(token) {long_filter} as long_lists"),
            expr(f"(max(best) {long_filter}).set_id as leader"),
        )
        .filter(f"size(tokens) >= {min_overlap} or leader is not null")
        .join(sets.select("set_id", "size", "key"), "set_id")
    )
