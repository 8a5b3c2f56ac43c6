"""Tokenize documents and split them into pieces that fit in a training sequence."""

import ctypes
import json
import os
import sys
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tallyward.llm.arrays import (
    RaggedArray,
    counts_to_bounds,
    from_binary_array,
    parent_indices,
    ranges,
    to_binary_array,
)
from tallyward.llm.texts import chunk_slices, text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Possible leading bytes of a whitespace character in UTF-8.
SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
WORDS_PER_ENCODE_CALL = 1000


def tokenize_to_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and return one row per piece.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset within the document),
    ``length`` and ``ids`` (little-endian uint32).

    Each document is encoded without adding special tokens, then terminated with ``eos_id``. Documents longer than
    ``capacity`` are split into pieces of that length; only the first piece may be shorter. ``tokenizer_file`` is a
    Hugging Face tokenizers file, and defaults to the one in the TOKENIZER_DIR folder.

    Null or empty text produces only ``eos_id``. Every row is treated as a document, including duplicates and rows
    with a null id. Invalid UTF-8 is replaced with U+FFFD. Other columns are ignored.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    word_start_mask = _word_start_mask(json.loads(tokenizer_json.value))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            chunks = [batch[chunk_slice] for chunk_slice in chunk_slices(batch["text"])]
            texts = [chunk["text"] for chunk in chunks]
            encoded = (
                _encode_by_text(tokenizer, texts)
                if word_start_mask is None
                else _encode_by_word(tokenizer, texts, word_start_mask)
            )
            for chunk, (ids, bounds) in zip(chunks, encoded):
                with_eos = np.insert(ids, bounds[1:], eos_id), bounds + np.arange(
                    len(bounds)
                )
                yield _split_into_pieces(chunk["doc_id"], *with_eos, capacity)

    def tokenize_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from tokenize_batches(batches)
        _release_memory()

    valid_docs = docs.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    )
    texts = valid_docs.select("doc_id", text_bytes().alias("text"))
    return texts.mapInArrow(
        tokenize_and_release,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _release_memory() -> None:
    """Return freed memory to the OS. Spark reuses Python workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-np.diff(bounds) // capacity)
    doc_indices = parent_indices(counts_to_bounds(counts))
    piece_indices = ranges(np.zeros_like(counts), counts)
    piece_bounds = np.append(
        0,
        bounds[doc_indices + 1] - (counts[doc_indices] - 1 - piece_indices) * capacity,
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_bounds[:-1] - bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "ids": to_binary_array(ids.astype("<u4", copy=False), piece_bounds),
        }
    )


def _word_start_mask(config: dict) -> np.ndarray | None:
    """Return a mask of the byte values for which a preceding space always starts a new token.

    A plain byte-level tokenizer never merges across the last space before a word. Returns None if the tokenizer
    config does not guarantee this for any byte.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        [pre_tokenizer.get(name) for name in ("type", "add_prefix_space", "use_regex")]
        != ["ByteLevel", False, True]
        or config["normalizer"]
        or any(
            config["model"].get(name)
            for name in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            " " in token["content"] or not token["content"].isascii()
            for token in added_tokens
        )
    ):
        return None
    return ~np.isin(
        np.arange(256),
        SPACE_LEADS + [ord(token["content"][0]) for token in added_tokens],
    )


def _encode_by_text(
    tokenizer: Tokenizer, chunks: list[pa.Array]
) -> Iterator[RaggedArray]:
    for chunk in chunks:
        encodings = tokenizer.encode_batch_fast(
            chunk.cast(pa.large_string()).to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        yield ids, counts_to_bounds([len(encoding) for encoding in encodings])


def _encode_by_word(
    tokenizer: Tokenizer, chunks: list[pa.Array], word_start_mask: np.ndarray
) -> Iterator[RaggedArray]:
    """Encode each distinct word once per batch. Equivalent to ``_encode_by_text``, but several times faster."""
    word_chunks, word_bounds = zip(
        *(_pretokenize(chunk, word_start_mask) for chunk in chunks)
    )
    dict_encoded = pa.chunked_array(word_chunks).dictionary_encode().chunks
    distinct_words = dict_encoded[0].dictionary.cast(pa.string())
    del word_chunks
    _release_memory()

    def encode(words: pa.Array) -> np.ndarray:
        [encoding] = tokenizer.encode_batch_fast(
            [words.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    ids = np.concatenate(
        [
            encode(distinct_words.slice(i, WORDS_PER_ENCODE_CALL))
            for i in range(0, len(distinct_words), WORDS_PER_ENCODE_CALL)
        ]
    )
    # Byte-level tokens have one character per byte, so token lengths determine where each word's ids end.
    token_lengths = np.bincount(ids)
    used_ids = np.flatnonzero(token_lengths)
    token_lengths[used_ids] = [
        len(tokenizer.id_to_token(token_id)) for token_id in used_ids.tolist()
    ]
    token_offsets = np.searchsorted(
        counts_to_bounds(token_lengths[ids]), from_binary_array(distinct_words)[1]
    )
    token_counts = np.diff(token_offsets)
    for bounds, words in zip(word_bounds, dict_encoded):
        words = words.indices.to_numpy()
        yield ids[ranges(token_offsets[words], token_counts[words])], counts_to_bounds(
            token_counts[words]
        )[bounds]


def _pretokenize(
    texts: pa.Array, word_start_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the words and each text's word bounds."""
    data, bounds = from_binary_array(texts)
    is_space = data == ord(" ")
    is_space[bounds[bounds > 0] - 1] = False
    split_offsets = np.flatnonzero(is_space)
    split_offsets = split_offsets[word_start_mask[data[split_offsets + 1]]]
    positions = np.searchsorted(split_offsets, bounds)
    return to_binary_array(
        data, np.insert(split_offsets, positions, bounds)
    ), positions + np.arange(len(bounds))
