import os
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pytest

from tallyward.llm.arrays import from_binary_array
from tallyward.llm.bwt import build_bwt, inverse_suffix_array
from tallyward.llm.fragments import find_fragments, encode_anchors
from tallyward.llm.repeats import remove_repeated_substrings
from tallyward.llm.storage import scratch_folder
from tests.llm.corpus import documents, generate_prose, with_edge_case_rows


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\x01" * length
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


def found(spark, rows, length, **options):
    result = remove_repeated_substrings(
        documents(spark, rows), length, **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in result
    )


@pytest.mark.parametrize("buffer_entries", [1, 16, 10_000])
@pytest.mark.parametrize("cap", [3, 300])
def test_bwt_matches_naive_suffix_sort(dice, tmp_path, cap, buffer_entries):
    strings = [
        bytes(dice.choices([0, 97, 98, 255], k=length))
        for length in (14, 14, 9, 9, 8, 3, 1, 0)
    ]
    suffixes = sorted(
        (text[start:], string_id, start)
        for string_id, text in enumerate(strings)
        for start in range(len(text) + 1)
    )
    data, offsets = from_binary_array(pa.array(strings))

    with scratch_folder(str(tmp_path)) as scratch_dir:
        bwt = build_bwt(data, offsets, cap, scratch_dir, buffer_entries)

    ranks = inverse_suffix_array(bwt, offsets)
    for rank, (suffix, string_id, start) in enumerate(suffixes):
        assert start == 0 or bwt.symbols[rank] == strings[string_id][start - 1]
        assert bwt.common[rank] == min(
            len(os.path.commonprefix([suffix, suffixes[rank - 1][0]])), cap
        )
        assert not suffix or ranks[offsets[string_id] + start] == rank
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "alphabet, length, shrinks",
    [(b"\0\1", 12, True), (b"ab", 3, False), (b"\0\xff", 12, False)],
)
def test_anchor_encoding_preserves_window_equality(dice, alphabet, length, shrinks):
    def find_first_occurrences(data, offsets, length):
        starts = [
            start
            for low, high in pairwise(offsets)
            for start in range(low, high - length + 1)
        ]
        first_seen = {}
        return [
            first_seen.setdefault(data[start : start + length].tobytes(), i)
            for i, start in enumerate(starts)
        ]

    text = bytes(dice.choices(alphabet, k=4000))
    reach = length // 4 + 1
    spans = find_fragments(*from_binary_array(pa.array([text])), length, reach)
    fragments = from_binary_array(
        pa.array([text[start:end] for start, end in zip(spans.starts, spans.ends)])
    )

    encoded = encode_anchors(*fragments, length, reach)

    assert find_first_occurrences(*encoded) == find_first_occurrences(
        *fragments, length
    )
    assert (encoded[-1] < length) == shrinks


def test_200_byte_repeats_match_brute_force(spark, dice):
    at_limit = "".join(dice.choices("ab", k=200))
    below_limit = "".join(dice.choices("cd", k=199))
    passage = generate_prose(dice, 90)
    texts = [
        generate_prose(dice, 100),
        generate_prose(dice, 100),
        f"1{at_limit}2",
        f"3{at_limit}4",
        f"1{below_limit}2",
        f"3{below_limit}4",
    ]
    texts += [
        at_limit[:100],
        at_limit[100:],
        "y" * 200,
        "z" * 201,
        "é" * 150,
        f"{passage}|{passage}",
    ]
    texts += [
        generate_prose(dice, 60_000) + passage[:300],
        passage[100:] + generate_prose(dice, 50) + at_limit + passage,
    ]
    rows = with_edge_case_rows(texts)

    assert found(spark, rows, 200) == Counter(brute_force(rows, 200))


def test_oversized_anchor_buckets_are_split(spark, dice):
    def generate_noise():
        return "".join(dice.choices("abc", k=dice.randrange(12)))

    rows = list(
        enumerate(
            f"{generate_noise()}a common part{generate_noise()}" for _ in range(60)
        )
    )

    assert found(spark, rows, 16, bucket_fragments=24) == Counter(brute_force(rows, 16))


def test_empty_input_returns_no_rows(spark):
    assert found(spark, [], 200) == {}
