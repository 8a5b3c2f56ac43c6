import math
from collections import Counter, defaultdict

import pytest

from tallyward.llm.kneser_ney import (
    END,
    START,
    estimate_discounts,
    train_ngram_model,
    with_log_probability,
)
from tallyward.llm.quality_rules import filter_accepted_documents, evaluate_quality
from tallyward.session import checkpoint
from tests.llm.corpus import documents, generate_prose, with_edge_case_rows, split_words
from tests.support.compare import to_multiset


def ngrams(text, order):
    padded = START * (order - 1) + (text or "").encode() + END
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def fit_reference_kneser_ney(texts, order):
    """Fit interpolated modified Kneser-Ney and return a function giving the probability of an n-gram's last byte."""
    counts = {order: Counter(gram for text in texts for gram in ngrams(text, order))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    discounts_by_order = {}
    counts_by_context = defaultdict(list)
    for n, gram_counts in counts.items():
        discounts_by_order[n] = [
            0,
            *estimate_discounts(
                {
                    count: list(gram_counts.values()).count(count)
                    for count in range(1, 5)
                }
            ),
        ]
        for gram, count in gram_counts.items():
            counts_by_context[gram[:-1]].append(count)

    def probability(gram):
        if not gram:
            return 1 / 256
        successor_counts = counts_by_context[gram[:-1]]
        discounts = discounts_by_order[len(gram)]
        count = counts[len(gram)][gram]
        if not successor_counts:
            return probability(gram[1:])
        backoff_mass = sum(
            discounts[min(successor_count, 3)] for successor_count in successor_counts
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * probability(gram[1:])
        ) / sum(successor_counts)

    return probability


def expected_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_discounts_match_hand_computed_values():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert (
        estimate_discounts({1: 3, 2: 0, 3: 1, 4: 1})
        == estimate_discounts({1: 100, 2: 1, 3: 90, 4: 1})
        == [0.5, 1.0, 1.5]
    )


def test_scores_match_reference_with_single_or_multiple_shards(spark, dice):
    train_texts = [generate_prose(dice, 200), generate_prose(dice, 80), None]
    rows = list(
        enumerate([*train_texts, generate_prose(dice, 30), "Unseen bytes: 漢 \x00"])
    )
    probability = fit_reference_kneser_ney(train_texts, 4)
    expected = {
        doc_id: sum(math.log10(probability(gram)) for gram in ngrams(text, 4))
        for doc_id, text in rows
    }

    model = train_ngram_model(documents(spark, rows[:3]))

    assert sum(
        probability(b" ka" + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    for grams_per_shard in (10**6, model.grams.count() // 2):
        scored_df = with_log_probability(documents(spark, rows), model, grams_per_shard)
        assert dict(
            scored_df.select("doc_id", "log_probability").collect()
        ) == pytest.approx(expected)


def test_metrics_match_brute_force_and_rejected_rows_are_dropped(spark, dice):
    unique_words = [f"w{i}" for i in range(60)]
    texts = [generate_prose(dice, num_words) for num_words in (80, 90, 49, 50, 60_000)]
    texts += [
        " ".join(["x"] * num_repeats + unique_words[: 60 - num_repeats])
        for num_repeats in (30, 31)
    ]
    texts += [
        "a b",
        "c a b c",
        "a b c",
        "<p>#é*</p>\n\n \n \n<p>#é*</p>\nA\na\na \na",
        "$ % & | A b c a b c",
    ]
    rows = with_edge_case_rows(texts)
    docs_df = documents(spark, rows, lang=[None] * len(rows))

    quality_df = checkpoint(evaluate_quality(docs_df))

    results = quality_df.collect()
    assert Counter(row[:7] for row in results) == Counter(
        expected_quality_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in results) and all(
        row.kept for row in results if row.doc_id == 0
    )
    accepted_df = filter_accepted_documents(docs_df, quality_df)
    assert accepted_df.columns == docs_df.columns
    assert to_multiset(accepted_df.select("doc_id")) == Counter(
        (row.doc_id,) for row in results if row.kept
    )


def test_perplexity_bounds_are_computed_per_language(spark, dice):
    def generate_gibberish():
        """Generate random text with much higher perplexity than the prose."""
        return " ".join(
            "".join(dice.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(100)
        )

    prose_texts = [generate_prose(dice, 100) for _ in range(100)]
    low_perplexity_text = " ".join(
        dice.choices(["ka", "lo", "mi", "tu", "ni", "do", "pa"], k=60)
    )
    texts = [
        generate_gibberish(),
        low_perplexity_text,
        *prose_texts,
        *[prose_texts[0]] * 20,
        *(generate_gibberish() for _ in range(20)),
    ]
    docs_df = documents(
        spark, list(enumerate(texts)), lang=["plain"] * 122 + ["hard"] * 20
    )

    high, low = evaluate_quality(docs_df).filter("not kept").orderBy("doc_id").collect()

    assert (
        (high.doc_id, low.doc_id) == (0, 1)
        and not high.base_failed
        and not low.base_failed
    )
    assert high.log_perplexity > high.band_high and low.log_perplexity < low.band_low


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
