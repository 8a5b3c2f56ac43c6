"""Validate the production queries on the sample corpus against brute force, reference SQL or held-out rows."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyward.llm import line_dedup, mixing, queries
from tallyward.llm.tokens import DEFAULT_TOKENIZER
from tallyward.session import checkpoint
from tests.llm.test_line_dedup import brute_force as without_repeated_lines
from tests.llm.test_packing import expected_pieces
from tests.llm.test_quality_rules import expected_quality_metrics
from tests.llm.test_repeats import brute_force as without_repeats
from tests.support.compare import assert_same_rows, to_multiset, get_query_plan, run_sql


@pytest.fixture(scope="module")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def rows(sample) -> list[tuple]:
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    )


@pytest.fixture(scope="module")
def quality(sample) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the query plans of intermediate DataFrames checkpointed by the two Spark-native operators."""
    captured_plans = []
    for module in (line_dedup, mixing):
        monkeypatch.setattr(
            module,
            "checkpoint",
            lambda df: captured_plans.append(get_query_plan(df)) or checkpoint(df),
        )
    return captured_plans


def runs_python(plans: list[str]) -> bool:
    return any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (queries.pivot_search, "embeddings", queries.BEST_INNER_PRODUCTS_SQL),
        (queries.jaccard_groups, "documents", queries.LINKED_GROUPS_SQL),
    ],
    ids=["search", "groups"],
)
def test_query_matches_reference_sql(spark, sample, query, table, sql):
    expected = run_sql(
        sample, sql, **{table: pq.read_table(f"{sample}/{table}.parquet")}
    )

    assert_same_rows(query(spark, sample).toArrow(), expected)


def test_packing_is_gapless_and_within_one_percent_of_optimal(spark, sample, rows):
    expected = expected_pieces(
        rows, Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), 2048
    )

    pieces = sorted(
        queries.pattern_packing(spark, sample).collect(), key=lambda piece: piece.offset
    )

    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert Counter(piece[:5] for piece in pieces) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        max(sequence_lengths.values()) == 2048
        and len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 2048
    )


def test_suffix_dedup_matches_brute_force(spark, sample, rows):
    assert to_multiset(queries.suffix_dedup(spark, sample)) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in without_repeats(rows, 200)
    )


def test_line_dedup_matches_brute_force_without_python_udfs(spark, sample, rows, plans):
    result_df = queries.line_dedup(spark, sample)

    actual = [(row.removed_lines, row.text) for row in sorted(result_df.collect())]
    assert actual == list(without_repeated_lines([text for _, text in rows], 2, 50, 3))
    assert plans and not runs_python([*plans, get_query_plan(result_df)])


def test_mixing_meets_token_budget_without_python_udfs(spark, sample, plans):
    result_df = queries.temperature_mixing(spark, sample)

    draws = result_df.collect()
    budget = sum({draw.source: draw.budget for draw in draws}.values())
    assert sum(draw.n_tokens for draw in draws) == pytest.approx(budget, rel=0.02)
    assert plans and not runs_python([*plans, get_query_plan(result_df)])


def test_language_model_beats_unigrams_on_held_out_documents(spark, sample):
    scores = queries.maxent_scores(spark, sample).collect()

    held_out = [row for row in scores if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scores
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_perplexity_filter_rejects_junk_missed_by_base_rules_and_keeps_clean_documents(
    spark, sample, rows, quality
):
    results = queries.perplexity_rules(spark, sample).collect()

    confusion_matrix = Counter(
        (quality.get(row.doc_id), row.kept) for row in results if not row.base_failed
    )
    assert Counter(row[:7] for row in results) == Counter(
        expected_quality_metrics(*row) for row in rows
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


def test_classifier_is_accurate_on_held_out_labels(spark, sample, quality):
    scores = queries.crf_quality(spark, sample).collect()

    is_correct = [
        row.predicted == quality[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in quality
    ]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
