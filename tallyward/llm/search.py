"""Exact top-k inner product search using precomputed pivot distances (LAESA: Mico, Oncina and Vidal, 1994).

By the triangle inequality, the distance between a query and a row is at least the difference of their distances to any
pivot. The largest of these lower bounds gives an upper bound on the score, since
2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2. Rows are scored in descending order of upper bound until no remaining bound
reaches the k-th best score. Pruning depends on the data: the search stops early for clustered vectors, but rarely for
uniformly distributed high-dimensional vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from tallyward.llm.arrays import from_list_array, to_list_array
from tallyward.llm.sampling import hash_sample

# Relative margin added to score upper bounds, well above any floating-point rounding error in the distances.
TOLERANCE = 1e-9


def quantize(
    vectors: DataFrame, column: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with components quantized to floor(scale * x) so scores are exact integers.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm large enough that a score could
    overflow 64 bits. Duplicate ids keep the lexicographically smallest vector.
    """
    scaled = transform(col(column), lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    vector = F.min(transform(scaled, lambda x: floor(x))).alias("vector")
    return valid_vectors.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        vector
    )


def choose_pivots(
    vectors: DataFrame, count: int = 32, sample_rows: int = 2048
) -> np.ndarray:
    """Select pivots by farthest-first traversal of a deterministic sample. Pivots affect speed, never results."""
    sample = hash_sample(vectors, "vec_id", sample_rows).select("vector").toArrow()
    points = _to_matrix(sample["vector"].combine_chunks()).astype(float)
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.full(len(points), np.inf)
    for _ in range(min(count - 1, len(points))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
        pivots.append(points[min_distances.argmax()])
    return np.array(pivots)


def build_pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Return ``vec_id``, ``vector`` and its ``distances`` to the pivots. The table can be persisted and reused."""

    def compute_distances(batch_vectors: pa.Array) -> pa.Array:
        points = _to_matrix(batch_vectors, pivots.shape[1]).astype(float)
        padded_pivots = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
        distance_matrix = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots]
        )
        return to_list_array(
            distance_matrix.ravel(), len(pivots) * np.arange(len(points) + 1)
        )

    return vectors.select(
        "vec_id",
        "vector",
        arrow_udf(compute_distances, "array<double>")("vector").alias("distances"),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_rows: int = 4096,
    block_queries: int = 16384,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must be pivot tables built from the same pivots, and both are read twice. Each is split into blocks, and
    a task compares one query block with one candidate block, so neither side has to be small.

    Self-matches are excluded, and ties are broken by the smaller id. A query with fewer than ``k`` candidates returns
    all of them, or no rows if it has none. Shorter vectors, including empty ones, are zero-padded.
    """
    block_counts = {
        "query_block": queries.count() // block_queries + 1,
        "row_block": candidates.count() // block_rows + 1,
    }

    def group_by_block_pair(df: DataFrame, block_col: str, other_block_col: str):
        return df.select(
            *(col(name).alias(name) for name in ("vec_id", "vector", "distances")),
            pmod(F.hash("vec_id"), block_counts[block_col]).alias(block_col),
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))).alias(
                other_block_col
            ),
        ).groupBy(*block_counts)

    block_pairs = group_by_block_pair(queries, "query_block", "row_block").cogroup(
        group_by_block_pair(candidates, "row_block", "query_block")
    )
    block_top_k = block_pairs.applyInArrow(
        lambda query_block, row_block: _search_block(query_block, row_block, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def find_top_k_points(
    query: np.ndarray, points: np.ndarray, upper_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices and scores of the top ``k`` points with a finite upper bound, and the number of points scored."""
    order = np.argsort(-upper_bounds)[: np.isfinite(upper_bounds).sum()]
    top_indices = scores = np.empty(0, np.int64)
    num_scored = 0
    while num_scored < len(order) and (
        len(top_indices) < k or upper_bounds[order[num_scored]] >= scores[-1]
    ):
        batch_indices = order[num_scored : 2 * num_scored + 2 * k]
        batch_scores = points[batch_indices] @ query
        meets_threshold = (
            batch_scores >= scores[-1] if len(top_indices) == k else slice(None)
        )
        top_indices = np.append(top_indices, batch_indices[meets_threshold])
        scores = np.append(scores, batch_scores[meets_threshold])
        ranking = np.lexsort((top_indices, -scores))[:k]
        top_indices = top_indices[ranking]
        scores = scores[ranking]
        num_scored = num_scored + len(batch_indices)
    return top_indices, scores, num_scored


def score_upper_bounds(
    query: np.ndarray,
    query_distances: np.ndarray,
    squared_norms: np.ndarray,
    point_distances: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on each point's score. ``point_distances`` has one row per pivot."""
    max_differences = np.abs(point_distances - query_distances[:, None]).max(axis=0)
    min_distances = np.maximum(
        max_differences * (1 - TOLERANCE) - TOLERANCE * query_distances.max(), 0
    )
    return (
        (squared_norms + float(query @ query)) * (1 + TOLERANCE) - min_distances**2
    ) / 2


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        points = _to_matrix(candidates["vector"].combine_chunks())
        point_distances = _to_matrix(candidates["distances"].combine_chunks()).T.copy()
        squared_norms = np.square(points, dtype=float).sum(axis=1)
        vectors = _to_matrix(queries["vector"].combine_chunks(), points.shape[1])
        distances = _to_matrix(queries["distances"].combine_chunks())
        for query_id, query, query_distances in zip(
            queries["vec_id"].to_numpy(), vectors, distances
        ):
            upper_bounds = np.where(
                ids == query_id,
                -np.inf,
                score_upper_bounds(
                    query, query_distances, squared_norms, point_distances
                ),
            )
            top_indices, scores, _ = find_top_k_points(
                query[: points.shape[1]], points, upper_bounds, k
            )
            results.append(
                np.stack(
                    [np.full(len(top_indices), query_id), ids[top_indices], scores]
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(lists: pa.Array, min_width: int = 0) -> np.ndarray:
    values, bounds = from_list_array(lists)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
