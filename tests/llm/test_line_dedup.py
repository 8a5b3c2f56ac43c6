import math
from collections import Counter

import pytest

from corpus_pipeline import delete_repeated_lines
from tallyward.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, split_words


def brute_force(texts, min_lines, min_words, min_copies):
    """Yield the removed line numbers and remaining text for each document, in input order."""
    seen = set()
    line_counts = Counter(line for text in texts for line in (text or "").split("\n"))
    for text in texts:
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for length in range(1, min_lines + 1):
            for start in range(len(nonblank_indices) - length + 1):
                window = tuple(
                    lines[i] for i in nonblank_indices[start : start + length]
                )
                is_boilerplate = length == 1 and line_counts[window[0]] >= min_copies
                if window in seen and (
                    is_boilerplate
                    or length == min_lines
                    or len(split_words(" ".join(window))) >= min_words
                ):
                    removed_indices |= set(
                        range(
                            nonblank_indices[start],
                            nonblank_indices[start + length - 1] + 1,
                        )
                    )
                seen.add(window)
        yield sorted(removed_indices), text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


@pytest.mark.parametrize(
    ("min_lines", "min_words", "min_copies"),
    [
        *(
            (*thresholds, math.inf)
            for thresholds in [(3, 50), (5, 50), (1, 50), (3, 4), (5, 6), (2, 50)]
        ),
        (2, 50, 3),
        (3, 50, 22),
    ],
)
def test_removed_lines_match_brute_force(spark, dice, min_lines, min_words, min_copies):
    texts = [
        "\n".join(dice.choices(["a", "b", "c", "a ", "", " \r"], k=dice.randrange(25)))
        for _ in range(60)
    ]
    prose_lines = [
        "",
        *(generate_prose(dice, n_words) for n_words in [1, 1, 2, 2, 3, 4, 7] * 2),
    ]
    texts += [
        "\n".join(dice.choices(prose_lines, k=dice.randrange(12))) for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[3],
        "\n".join(f"line {i % 30_000}" for i in range(40_000)),
        texts[5],
    ]
    doc_ids = [*range(len(texts) - 1), None]
    rows = [*zip(doc_ids, texts), (2, texts[2])]
    docs = documents(spark, rows[::-1])

    result = remove_repeated_lines(docs, min_lines, min_words, min_copies).collect()

    expected = dict(zip(doc_ids, brute_force(texts, min_lines, min_words, min_copies)))
    assert len(result) == len(rows) and list(result[0].asDict()) == [
        *docs.columns,
        "removed_lines",
    ]
    assert all(
        (row.removed_lines, row.text) == expected[row.doc_id] and row.lines == "lines"
        for row in result
    )


def test_removes_repeated_passages_of_at_least_50_words_regardless_of_line_count(
    spark, dice
):
    passages = [
        generate_prose(dice, 50, 50),
        generate_prose(dice, 50, 25),
        generate_prose(dice, 49, 49),
        generate_prose(dice, 49, 25),
    ]
    rows = [
        (i, f"before {i}\n{passage}\nafter {i}")
        for i, passage in enumerate(passages * 2)
    ]

    result = sorted(remove_repeated_lines(documents(spark, rows)).collect())
    three_line_result = sorted(
        remove_repeated_lines(documents(spark, rows), min_lines=3).collect()
    )

    assert [row.removed_lines for row in result] == [
        [],
        [],
        [],
        [],
        [1],
        [1, 2],
        [],
        [1, 2],
    ]
    assert [row.removed_lines for row in three_line_result] == [
        [],
        [],
        [],
        [],
        [1],
        [1, 2],
        [],
        [],
    ]


def test_short_boilerplate_footer_is_kept_only_in_first_document(spark):
    # The footer is synthetic test data.
    docs = documents(spark, [(i, f"body {i}\nAll rights reserved.") for i in range(30)])
    expected = ["body 0\nAll rights reserved.", *(f"body {i}" for i in range(1, 30))]

    for result in (remove_repeated_lines(docs), delete_repeated_lines(spark, docs, "")):
        assert [row.text for row in sorted(result.collect())] == expected


def test_duplicate_rows_do_not_count_toward_boilerplate_threshold(spark):
    rows = [(1, "a\nheading"), (2, "heading\nb"), (2, "heading\nb")]

    assert [
        row.removed_lines
        for row in remove_repeated_lines(documents(spark, rows)).collect()
    ] == [[], [], []]


def test_exactly_one_of_two_texts_with_same_id_keeps_repeated_lines(spark):
    result = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")]), report="lines"
    ).collect()

    assert sorted(row.lines for row in result) == [[], [0, 1, 2]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
