import math
from collections import Counter
from itertools import accumulate, groupby

import pytest

from tallyward.llm.mixing import choose_exponent, select_sampled_documents, mix_sources
from tallyward.session import checkpoint
from tests.llm.corpus import documents, generate_prose, with_edge_case_rows, split_words
from tests.support.compare import to_multiset

SIZES = {9000: 1, 400: 2, 50: 4}


def expected_weights(exponent):
    powers = [size**exponent for size in Counter(SIZES).elements()]
    return [power / sum(powers) for power in powers]


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    uncapped = expected_weights(choose_exponent(SIZES, 0.9, 1000))
    capped = expected_weights(choose_exponent(SIZES, 0.9, 3))

    assert -sum(weight * math.log(weight) for weight in uncapped) == pytest.approx(
        0.9 * math.log(7)
    )
    assert capped[-1] * 10_000 / 50 == pytest.approx(3)
    assert (
        choose_exponent(SIZES, 0.1, 1000)
        == choose_exponent({5: 3}, 1, 1)
        == choose_exponent({}, 1, 1)
        == 1
    )


def test_each_source_fills_its_budget_epoch_by_epoch(spark, dice):
    rows = list(
        enumerate(generate_prose(dice, dice.randint(5, 20)) for _ in range(600))
    )
    sources = ["hot"] * 500 + [None] * 80 + ["small"] * 20

    draws = mix_sources(
        documents(spark, rows, source=sources), target_entropy=0.9, max_epochs=3.5
    ).collect()

    assert sum({draw.source: draw.weight for draw in draws}.values()) == pytest.approx(
        1
    )
    for source, source_draws in groupby(
        sorted(draws, key=lambda row: (str(row.source), row.position)),
        lambda row: row.source,
    ):
        source_draws, texts = list(source_draws), {
            doc_id: text for doc_id, text in rows if sources[doc_id] == source
        }
        *positions, total_tokens = accumulate(
            (draw.n_tokens for draw in source_draws), initial=0
        )
        epochs = source_draws[0].budget / sum(
            len(split_words(text)) for text in texts.values()
        )
        draw_counts = Counter(draw.doc_id for draw in source_draws)
        assert [draw.position for draw in source_draws] == positions and abs(
            total_tokens - source_draws[0].budget
        ) <= 10
        assert {draw_counts[doc_id] for doc_id in texts} == {
            math.floor(epochs),
            math.ceil(epochs),
        }
        if source == "small":
            assert epochs == pytest.approx(3.5, abs=0.01)
            assert [draw.doc_id for draw in source_draws[:20]] != [
                draw.doc_id for draw in source_draws[20:40]
            ]
    reversed_df = documents(spark, rows[::-1], source=sources[::-1]).repartition(5)
    assert to_multiset(
        mix_sources(reversed_df, target_entropy=0.9, max_epochs=3.5)
    ) == Counter(map(tuple, draws))


def test_single_source_at_full_budget_keeps_all_non_blank_rows(spark, dice):
    docs_df = documents(
        spark,
        with_edge_case_rows([generate_prose(dice, 9), generate_prose(dice, 60_000)]),
    )

    mixed_df = select_sampled_documents(docs_df, checkpoint(mix_sources(docs_df)))

    assert mixed_df.schema.simpleString() == docs_df.schema.simpleString()
    assert to_multiset(mixed_df) == Counter(
        tuple(row) for row in docs_df.collect() if split_words(row.text)
    )


def test_empty_input_returns_no_rows_and_infeasible_budget_raises(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), max_epochs=1, budget_share=2)
