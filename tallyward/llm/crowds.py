"""Exact similarity join for sets whose posting lists are too long to join pairwise, as with many near-duplicates.

Each set is assigned to a cluster (``circle``) by its ``leader``, the set with the highest ``typical`` score on its long
posting lists. Clusters that share a posting list are compared block by block, so non-matching pairs never become rows.
If only connected components are needed, the sets that match their leader form a separate cluster, which is already
connected and needs no internal comparisons. A group of close duplicates therefore costs one comparison per member.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    size,
    struct,
)

from tallyward.llm.arrays import from_list_array, parent_indices
from tallyward.llm.shingles import are_sets_similar, meets_jaccard_threshold
from tallyward.operators.components import compute_star_edges
from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint

# Per-set overhead added to the shingle count when sizing blocks, which also limits the number of sets per block.
SET_WEIGHT = 128
MATRIX_COLUMNS = 2048


def crowd_links(
    sets: DataFrame, threshold: Fraction, every_link: bool, block_shingles: int
) -> DataFrame:
    """Find similar pairs (``set_id``, ``other_id``) among rows with ``shingles``, ``leader`` and ``long_lists`` tokens.

    Includes all similar pairs that share a posting list or, without ``every_link``, enough to connect the same sets.
    """
    weight = F.sum(size("shingles") + SET_WEIGHT)
    leaders = (
        sets.groupBy("leader")
        .agg(ceil(weight / block_shingles).alias("blocks"))
        .join(
            sets.selectExpr("set_id as leader", "shingles as leader_shingles"), "leader"
        )
    )
    is_connected = (
        lit(False)
        if every_link
        else are_sets_similar("shingles", "leader_shingles", threshold)
    )
    cluster_key = struct("leader", is_connected.alias("connected")).alias("circle")
    blocks = checkpoint(
        join_parent(sets, leaders, ["leader"], "inner")
        .groupBy(
            struct(cluster_key, pmod("set_id", "blocks").alias("number")).alias("block")
        )
        .agg(
            collect_list(struct("set_id", "shingles")).alias("sets"),
            array_distinct(flatten(collect_list("long_lists"))).alias("tokens"),
        )
    )

    cluster_tokens = blocks.select(
        "block.circle", explode("tokens").alias("token")
    ).distinct()
    block_keys = blocks.select("block.circle", "block")
    block_pairs = (
        cluster_tokens.join(
            cluster_tokens.withColumnRenamed("circle", "other_circle"), "token"
        )
        .filter(
            "circle < other_circle or circle = other_circle and not circle.connected"
        )
        .select("circle", "other_circle")
        .distinct()
        .join(block_keys, "circle")
        .join(block_keys.toDF("other_circle", "other_block"), "other_circle")
        .filter("block <= other_block")
        .join(blocks.select("block", "sets"), "block")
        .join(
            blocks.selectExpr("block as other_block", "sets as other_sets"),
            "other_block",
        )
        .selectExpr("sets", "if(block = other_block, null, other_sets) as other_sets")
    )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["sets"], batch["other_sets"]):
                edges = _find_similar_pairs(left.values, right.values, threshold)
                yield pa.record_batch(
                    list(edges if every_link else compute_star_edges(*edges)),
                    names=["set_id", "other_id"],
                )

    star_edges = blocks.filter("block.circle.connected").selectExpr(
        "explode(sets.set_id)", "block.circle.leader"
    )
    return (
        block_pairs.mapInArrow(compare_blocks, "set_id long, other_id long")
        .union(star_edges)
        .filter("set_id != other_id")
    )


def _find_similar_pairs(
    block: pa.Array, other: pa.Array | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of similar pairs across two blocks, or within ``block`` if ``other`` is None.

    Builds an incidence matrix with one column per shared shingle, so a matrix product gives the intersection sizes.
    """
    sets = block if other is None else pa.concat_arrays([block, other])
    left = slice(len(block))
    right = slice(0 if other is None else len(block), None)
    shingles, bounds = from_list_array(sets.field("shingles"))
    ids = sets.field("set_id").to_numpy()
    sizes = np.diff(bounds)
    rows = parent_indices(bounds)
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    counts = np.bincount(codes)
    left_counts = np.bincount(codes[: bounds[len(block)]], minlength=len(counts))
    is_shared = (
        counts > 1 if other is None else (0 < left_counts) & (left_counts < counts)
    )
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    overlaps = np.zeros((len(ids[left]), len(ids[right])), np.int64)
    for start in range(0, is_shared.sum(), MATRIX_COLUMNS):
        in_chunk = (start <= columns) & (columns < start + MATRIX_COLUMNS)
        matrix = np.zeros(
            (len(ids), min(MATRIX_COLUMNS, is_shared.sum() - start)), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int64)
    is_similar = meets_jaccard_threshold(
        overlaps, sizes[left, None], sizes[None, right], threshold
    )
    left_indices, right_indices = np.nonzero(
        np.triu(is_similar, 1) if other is None else is_similar
    )
    return ids[left][left_indices], ids[right][right_indices]
