import math

import numpy as np

from tallyward.llm.search import (
    find_top_k_points,
    choose_pivots,
    build_pivot_table,
    quantize,
    score_upper_bounds,
    search_top_k,
)
from tallyward.session import checkpoint
from tests.support.tables import create_dataframe

SCHEMA = "vec_id long, embedding array<double>, vector string, score string"


def search(spark, rows, **options):
    vectors_df = checkpoint(
        quantize(
            create_dataframe(spark, SCHEMA, [(*row, "clash", "clash") for row in rows])
        )
    )
    index_df = checkpoint(
        build_pivot_table(vectors_df, choose_pivots(vectors_df, count=5))
    )
    return sorted(
        map(
            tuple,
            search_top_k(
                index_df.filter("vec_id % 10 = 0"), index_df, **options
            ).collect(),
        )
    )


def brute_force(rows, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = [
            (
                -sum(a * b for a, b in zip(vectors[query_id], vectors[candidate_id])),
                candidate_id,
            )
            for candidate_id in vectors
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        results += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def test_search_matches_brute_force_across_blocks_with_ties_and_edge_cases(spark, dice):
    rows = [
        (
            vec_id,
            [dice.choice([-1.0, 0.0, 0.5, 3.0]) for _ in range(dice.choice([3, 4, 4]))],
        )
        for vec_id in range(200)
    ]
    rows += [
        (200, []),
        (210, [0.0] * 4),
        (220, [1e6, -1e6, 0.3, 0.0]),
        (221, [1e6, -1e6, 0.301, 0.0, 7.0]),
    ]
    invalid_rows = [
        (230, None),
        (240, [1.0, None]),
        (250, [math.nan]),
        (260, [math.inf]),
        (270, [1e30]),
        (None, [9.0]),
    ]

    actual = search(
        spark,
        [*rows, *invalid_rows, rows[0], rows[7]],
        k=7,
        block_rows=64,
        block_queries=8,
    )

    assert actual == brute_force(rows, 7)


def test_search_handles_fewer_than_k_candidates_and_empty_input(spark):
    assert search(spark, [(0, [1.0]), (1, [-0.5])]) == [(0, 1, 1, -512 * 1024)]
    assert search(spark, []) == []


def test_pivots_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    points = (
        rng.normal(0, 1000, (20, 32)).repeat(100, axis=0)
        + rng.normal(0, 20, (2000, 32))
    ).astype(np.int64)
    pivot_distances = np.linalg.norm(points[None] - points[::100, None], axis=2)
    upper_bounds = score_upper_bounds(
        points[555],
        pivot_distances[:, 555],
        np.square(points).sum(axis=1),
        pivot_distances,
    )

    _, scores, num_scored = find_top_k_points(points[555], points, upper_bounds, 10)

    assert (upper_bounds >= points @ points[555]).all()
    assert (
        scores.tolist() == sorted(points @ points[555], reverse=True)[:10]
        and num_scored < 400
    )
