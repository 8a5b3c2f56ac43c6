import json
import os
import re
from collections import Counter
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyward.llm.packing import assemble_sequences, pack_pieces
from tallyward.llm.patterns import (
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_slots,
)
from tallyward.llm.tokens import DEFAULT_TOKENIZER, tokenize_to_pieces
from tallyward.session import checkpoint
from tests.llm.corpus import documents, generate_prose, with_edge_case_rows
from tests.support.compare import to_multiset

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "a",
    "é",
    "7",
    "!",
    "<|endoftext|>",
]


def expected_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(str(path))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, dice, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    fuzzed_texts = [
        "".join(dice.choices(TEXT_FRAGMENTS, k=dice.randrange(30))) for _ in range(300)
    ]
    rows = with_edge_case_rows(
        [generate_prose(dice, 60_000), " a" * 63, " a" * 64, *fuzzed_texts]
    )

    pieces_df = tokenize_to_pieces(documents(spark, rows), str(path), capacity=64)

    assert to_multiset(pieces_df) == Counter(expected_pieces(rows, path, 64))


def test_tokenizer_truncation_config_is_ignored(spark, tmp_path):
    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    truncation = {"max_length": 4, "strategy": "LongestFirst", "stride": 0}
    (tmp_path / "short.json").write_text(
        json.dumps(json.loads(path.read_text()) | {"truncation": truncation})
    )
    rows = [(1, "more words than the file would let through")]

    pieces_df = tokenize_to_pieces(documents(spark, rows), str(tmp_path / "short.json"))

    assert to_multiset(pieces_df) == Counter(expected_pieces(rows, path, 2048))


def test_tokenization_task_releases_memory(spark, dice, monkeypatch):
    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    docs_df = documents(spark, [])
    monkeypatch.setattr(type(docs_df), "mapInArrow", lambda df, func, schema: func)
    map_func = tokenize_to_pieces(docs_df)
    texts = [generate_prose(dice, 500).encode() for _ in range(100)] * 60
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    pa.default_memory_pool().release_unused()
    baseline_mb = get_rss_mb()

    assert sum(map(len, map_func([batch]))) == len(texts)
    assert get_rss_mb() - baseline_mb < 20


def test_packed_sequences_contain_every_piece_without_gaps(spark, dice):
    rows = with_edge_case_rows(
        [generate_prose(dice, dice.randrange(1, 80)) for _ in range(200)]
        + ["a common text"] * 100
    )
    pieces_df = checkpoint(
        tokenize_to_pieces(documents(spark, rows), capacity=128).selectExpr(
            "*", "1 as offset", "2 as row"
        )
    )

    packed_df = checkpoint(pack_pieces(pieces_df, capacity=128))

    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        pieces_df.drop("offset")
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == len(
        packed_rows
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 4 * 128
    )
    assert len(sequences) <= 1.03 * sum(row.length for row in packed_rows) / 128


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert pack_pieces(tokenize_to_pieces(documents(spark, []))).count() == 0
    with pytest.raises(ValueError):
        pack_pieces(
            spark.sql("select 1 as doc_id, 0 as piece, 9 as length"), capacity=8
        )


def test_all_full_patterns_of_available_lengths_are_enumerated():
    histogram = np.array([0, 5, 1, 0, 3, 2, 2, 9, 1, 0, 4, 1, 1])
    triples = (
        triple
        for triple in combinations_with_replacement(range(12, -1, -1), 3)
        if sum(triple) == 12
    )
    feasible = {
        triple
        for triple in triples
        if all(triple.count(n) <= histogram[n] for n in triple if n)
    }

    assert sorted(map(tuple, enumerate_full_patterns(histogram).T.tolist())) == sorted(
        feasible
    )


def test_least_squares_finds_a_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([51, 26, 23] * 6000 + [44, 28, 28] * 3000, minlength=101)
    patterns = enumerate_full_patterns(histogram)

    pattern_counts = dict(
        zip(map(tuple, patterns.T.tolist()), fit_pattern_counts(patterns, histogram))
    )
    slots = plan_slots(histogram)

    assert pattern_counts == pytest.approx({(51, 26, 23): 6000, (44, 28, 28): 3000})
    assert (slots["first_sequence"] + slots["repeats"]).max() == 9000


@pytest.mark.parametrize("scale", [1, 10**9])
def test_slot_plan_covers_every_piece_and_has_bounded_size(scale):
    histogram = np.append(0, np.random.default_rng(3).integers(0, 4, 64)) * scale

    slots = plan_slots(histogram)

    assert (
        np.bincount(slots["length"], slots["times"] * slots["repeats"], 65).tolist()
        == histogram.tolist()
    )
    assert (slots["offset"] + slots["times"] * slots["length"]).max() <= 64 and len(
        slots
    ) < 64**2 / 3
