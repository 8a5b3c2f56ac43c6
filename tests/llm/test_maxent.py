import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyward.llm.maxent import Lexicon, score_texts, train_maxent_model
from tallyward.llm.softmax import NUM_SPELLING_GROUPS, log_probabilities, tokenize
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    generate_prose,
    with_edge_case_rows,
    split_words,
)


def tokens_of(text):
    return [*split_words(lowercase_ascii(text)), None]


def generate_markov_text(rng, lag):
    """Generate synthetic text in which each word depends on the word ``lag`` positions earlier."""
    word_ids = [rng.randrange(60) for _ in range(lag)]
    while len(word_ids) < 40:
        word_ids.append(
            (word_ids[-lag] + 1) % 60 if rng.random() < 0.8 else rng.randrange(60)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return with_edge_case_rows(
        [generate_prose(rng, num_words) for num_words in (40, 300, 60_000)]
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return train_maxent_model(documents(spark, training), common_limit=3000)


def test_counts_and_base_scores_match_brute_force(spark, dice, training, model):
    counts = Counter(token for _, text in training for token in tokens_of(text))
    rows = [*training, (99, generate_prose(dice, 50) + " UNSEEN words")]

    scores = score_texts(documents(spark, rows), model).collect()

    def expected_row(doc_id, tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            round(base_score, 4),
        )

    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert Counter((*row[:3], round(row.base_score, 4)) for row in scores) == Counter(
        expected_row(doc_id, tokens_of(text)) for doc_id, text in rows
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_next_token_probabilities_sum_to_one(model):
    vocabulary = model.vocabulary.toArrow()
    candidates = np.append(
        vocabulary["token"].to_numpy().astype(np.uint64),
        np.arange(NUM_SPELLING_GROUPS, dtype=np.uint64),
    )
    masses = np.append(vocabulary["count"].to_numpy() + 1, np.ones(NUM_SPELLING_GROUPS))
    context = tokenize(pa.array([b"ka lo"]))[0][:2]
    lexicon = Lexicon(*model.lexicon.value)
    tokens = np.column_stack(
        [np.tile(context, (len(candidates), 1)), candidates]
    ).ravel()
    outputs, _ = lexicon.look_up(tokens)

    prob_per_mass = (
        10 ** log_probabilities(model.weights, lexicon.tree, tokens, outputs)
        / lexicon.masses[outputs]
    )

    assert prob_per_mass[2::3] @ masses == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("lag", [1, 2])
def test_bigram_and_skip_gram_features_beat_unigrams_on_held_out_texts(
    spark, dice, lag
):
    rows = list(enumerate(generate_markov_text(dice, lag) for _ in range(1200)))

    scores = score_texts(
        documents(spark, rows[:50]), train_maxent_model(documents(spark, rows[50:]))
    ).collect()

    assert sum(row.score for row in scores) > 0.6 * sum(
        row.base_score for row in scores
    )


def test_context_distinguishes_words_with_shared_prefix(spark, dice):
    pairs = [f"from{i} to{i}" for i in range(400)]
    train_rows = [
        (doc_id, " ".join(dice.choices(pairs, k=50))) for doc_id in range(800)
    ]
    rows = [
        *enumerate(pairs),
        *((400 + i, f"from{(i + 1) % 400} to{i}") for i in range(400)),
    ]

    scores = score_texts(
        documents(spark, rows), train_maxent_model(documents(spark, train_rows))
    ).collect()

    gains = [row.score - row.base_score for row in sorted(scores)]
    assert (
        sum(seen > unseen + 0.5 for seen, unseen in zip(gains[:400], gains[400:]))
        >= 360
    )


def test_weight_count_scales_with_corpus_size(spark, model):
    docs_df = spark.range(100).selectExpr(
        "id as doc_id", "concat(repeat('ka lo ', 500), id) as text"
    )

    assert len(train_maxent_model(docs_df).weights) == 2 * len(model.weights) == 2**17


def test_handles_empty_training_and_scoring_input(spark):
    model = train_maxent_model(documents(spark, []))

    [row] = score_texts(documents(spark, [(1, "two words")]), model).collect()

    assert row[:4] == (1, 3, 0, 0) and row.score == pytest.approx(
        -3 * math.log10(NUM_SPELLING_GROUPS), abs=1e-4
    )
    assert score_texts(documents(spark, []), model).count() == 0
