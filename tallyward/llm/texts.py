"""Executor-side text processing: vectorized word splitting and hashing over Arrow columns of UTF-8 bytes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tallyward.llm.arrays import (
    RaggedArray,
    counts_to_bounds,
    from_binary_array,
    segment_sums,
    mix64,
    ranges,
    run_bounds,
)

# Texts are processed in chunks that fit in the CPU cache. A text longer than this is never split.
CHUNK_BYTES = 2**18
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Byte offsets and hashes of the words in a batch of texts. ``bounds`` delimits the words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def map_text_chunks(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in an Arrow UDF, one chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts)])

    return arrow_udf(apply, return_type)(text_bytes())


def chunk_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = 4096
) -> list[slice]:
    """Return consecutive slices of at most ``max_rows`` texts, with at most ``max_bytes`` before the last text."""
    weights = np.maximum(
        np.diff(from_binary_array(texts)[1]), -(-max_bytes // max_rows)
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_bounds(counts_to_bounds(weights)[:-1] // max_bytes).tolist()
        )
    ]


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts[chunk_slice] for chunk_slice in chunk_slices(texts))


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (chunk for batch in batches for chunk in chunks(batch["text"]))


def pad_texts(
    texts: pa.Array, prefix: bytes = b"", suffix: bytes = b"\n"
) -> RaggedArray:
    """Add ``prefix`` and ``suffix`` to each text, and return the concatenated bytes with their bounds."""
    data, bounds = from_binary_array(texts)
    positions = np.repeat(
        np.column_stack([bounds[:-1], bounds[1:]]), [len(prefix), len(suffix)], axis=1
    )
    padding = np.tile(np.frombuffer(prefix + suffix, np.uint8), len(texts))
    return np.insert(data, positions.ravel(), padding), bounds + len(
        prefix + suffix
    ) * np.arange(len(bounds))


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of alphanumeric bytes. Non-ASCII bytes count as letters."""
    return is_between(data | 32, "a", "z") | is_between(data, "0", "9") | (data >= 128)


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data | is_between(data, "A", "Z").view(np.uint8) * np.uint8(32)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Split texts on ASCII whitespace (space and 0x09 to 0x0D). Each text must be padded with a whitespace byte."""
    edges = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return Words(
        starts,
        ends,
        _hash_spans(data, starts, ends - starts),
        np.searchsorted(starts, bounds),
    )


def line_bounds(data: np.ndarray) -> np.ndarray:
    """Return the bounds of all lines, including their newlines. Each text must end with a newline."""
    return np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = uint64_windows(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(windows[positions] & LOW_BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = hash_blocks(
        np.repeat(starts[long_spans], tail_counts) + offsets,
        np.repeat(lengths[long_spans], tail_counts) - offsets,
    )
    hashes[long_spans] = mix64(
        hashes[long_spans] + segment_sums(tail_hashes, counts_to_bounds(tail_counts))
    )
    return hashes
