from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tallyward.llm.crf import compute_marginals, negative_log_likelihood
from tallyward.llm.quality_classifier import (
    extract_line_features,
    score_quality,
    train_quality_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_rows,
    split_words,
)
from tests.support.tables import create_dataframe

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(rng, num_words):
    """Generate prose and apply one randomly chosen corruption to every word."""
    corrupt_word = rng.choice(
        [
            lambda word: word.upper() + "!!",
            lambda word: word + "%%%",
            lambda word: f"{word} " * 4,
        ]
    )
    return "\n".join(
        " ".join(map(corrupt_word, line.split()))
        for line in generate_prose(rng, num_words).split("\n")
    )


def test_marginals_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(8, 3))
    weights = rng.normal(size=4)
    offsets = np.array([0, 0, 1, 6, 6, 8])
    labellings = np.array(list(product([False, True], repeat=8)))
    pair_starts = np.array(
        [i for start, end in pairwise(offsets) for i in range(start, end - 1)]
    )
    feature_sums = np.column_stack(
        [
            labellings @ features,
            (labellings[:, pair_starts] == labellings[:, pair_starts + 1]).sum(axis=1),
        ]
    )
    probs = np.exp(feature_sums @ weights) / np.exp(feature_sums @ weights).sum()

    loss, gradient = negative_log_likelihood(weights, features, labellings[77], offsets)

    assert compute_marginals(weights, features, offsets) == pytest.approx(
        probs @ labellings
    )
    assert loss == pytest.approx(-np.log(probs[77])) and gradient == pytest.approx(
        probs @ feature_sums - feature_sums[77]
    )


def test_line_features_are_independent_of_batching(dice):
    texts = pa.array(
        [
            generate_prose(dice, 40),
            "a b",
            "b a b",
            *EDGE_CASE_TEXTS,
            generate_low_quality_text(dice, 40),
        ],
        pa.binary(),
    ).fill_null(b"")

    per_text_features = [
        extract_line_features(texts[i : i + 1]).features for i in range(len(texts))
    ]

    assert extract_line_features(texts).features == pytest.approx(
        np.vstack(per_text_features)
    )


def test_classifies_held_out_documents_and_lines_correctly(spark, dice):
    def generate_text(is_high_quality):
        num_words = dice.randrange(45, 150)
        return (
            generate_prose(dice, num_words)
            if is_high_quality
            else dice.choice(["", generate_prose(dice, 10) + "\n"])
            + generate_low_quality_text(dice, num_words)
        )

    true_labels = [int(dice.random() < 0.7) for _ in range(300)]
    mixed_text = (
        generate_prose(dice, 150) + "\n\n" + generate_low_quality_text(dice, 45)
    )
    rows = with_edge_case_rows(
        [*map(generate_text, true_labels), mixed_text, generate_prose(dice, 60_000)]
    )
    label_rows = [
        *enumerate(true_labels[:200]),
        (0, true_labels[0]),
        (5, None),
        (None, 1),
        (301, 1),
        (302, 0),
        (303, 1),
        (9999, 0),
    ]
    docs_df = documents(spark, rows)

    weights = train_quality_classifier(
        docs_df,
        create_dataframe(spark, LABEL_SCHEMA, label_rows),
        sample_documents=190,
        sample_lines=2000,
    )
    scores = score_quality(docs_df, weights).collect()

    by_id = {row.doc_id: row for row in scores}
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        sum(
            (by_id[doc_id].score >= 0.5) == true_labels[doc_id]
            for doc_id in range(200, 300)
        )
        >= 98
    )
    assert [prob > 0.5 for prob in by_id[300].line_scores] == [True] * 10 + [False] * 3
    line_sizes = [
        len(line.encode()) for line in mixed_text.split("\n") if split_words(line)
    ]
    assert by_id[300].score == pytest.approx(
        np.average(by_id[300].line_scores, weights=line_sizes)
    )
    assert (
        by_id[301].score > 0.9
        and by_id[302].score == by_id[303].score == by_id[304].score == 0
    )


def test_score_is_neutral_without_labels_and_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [(1, "some words")])

    weights = train_quality_classifier(
        docs_df, create_dataframe(spark, LABEL_SCHEMA, [])
    )

    assert score_quality(docs_df, weights).first().score == 0.5
    assert score_quality(documents(spark, []), weights).count() == 0
