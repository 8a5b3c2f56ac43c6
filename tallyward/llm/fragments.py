"""Split texts into overlapping fragments, so identical byte windows can be shuffled to the same partition.

A window's anchor is a minimizer: it starts at whichever of the first ``reach`` positions has the lowest hash. It is
``length - reach + 1`` bytes long and so fits within the window. Identical windows therefore have identical anchors.
Consecutive windows usually select the same position, and each such run forms a fragment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyward.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    counts_to_bounds,
    from_binary_array,
    from_list_array,
    mix64,
    ranges,
    run_bounds,
    to_binary_array,
)
from tallyward.llm.texts import LOW_BYTE_MASKS, chunk_slices, uint64_windows

NO_WINDOW = 2**64 - 1
FRAGMENTS_PER_BATCH = 8192
# An encoded anchor is this byte, which never occurs in UTF-8, followed by a dictionary code in 7-bit digits.
ANCHOR_MARKER = 0xFF


class Fragments(NamedTuple):
    """Byte ranges of fragments in the concatenated texts, with the hash and start offset of each anchor."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    anchor_starts: np.ndarray


def anchor_hashes(texts: pa.Array, length: int, reach: int) -> RaggedArray:
    data, bounds = from_binary_array(texts)
    fragments = find_fragments(data, bounds, length, reach)
    return fragments.anchors, np.searchsorted(fragments.starts, bounds)


def split_into_fragments(spans: DataFrame, length: int, reach: int) -> DataFrame:
    """Split (``text_hash``, ``start``, ``copies``, ``text``) rows into one row per fragment, adding ``anchor``.

    If there is a ``tokens`` column, drop fragments whose anchor hash matches no token in its low 32 bits.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_slices(batch["text"])
        ):
            data, bounds = from_binary_array(chunk["text"])
            fragments = find_fragments(data, bounds, length, reach)
            selected = np.arange(len(fragments.starts))
            if "tokens" in chunk.column_names:
                tokens, _ = from_list_array(chunk["tokens"])
                selected = selected[
                    np.isin(
                        fragments.anchors.astype(np.uint32), tokens.astype(np.uint32)
                    )
                ]
            for offset in range(0, len(selected), FRAGMENTS_PER_BATCH):
                starts, ends, anchors, _ = (
                    field[selected[offset : offset + FRAGMENTS_PER_BATCH]]
                    for field in fragments
                )
                row_indices = np.searchsorted(bounds, starts, side="right") - 1
                yield pa.record_batch(
                    {
                        "text_hash": chunk["text_hash"].take(row_indices),
                        "start": chunk["start"].to_numpy()[row_indices]
                        + starts
                        - bounds[row_indices],
                        "copies": chunk["copies"].take(row_indices),
                        "text": to_binary_array(
                            data[ranges(starts, ends - starts)],
                            counts_to_bounds(ends - starts),
                        ),
                        "anchor": anchors.view(np.int64),
                    }
                )

    return spans.mapInArrow(
        split_batches,
        "text_hash long, start long, copies long, text binary, anchor long",
    )


def find_fragments(
    data: np.ndarray, bounds: np.ndarray, length: int, reach: int
) -> Fragments:
    """Find the fragments of all texts. Each window of ``length`` bytes in a text belongs to exactly one fragment."""
    anchor_bytes = length - reach + 1
    packed_bytes = uint64_windows(data)
    minimizers = (packed_bytes & LOW_BYTE_MASKS[min(anchor_bytes, 8)]) * GOLDEN_RATIO_64
    minimizers &= 2**64 - 2**32
    minimizers |= np.arange(len(data), dtype=np.uint64)
    covered = 1
    while covered < reach:
        step = min(covered, reach - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    tail_lengths = np.minimum(np.diff(bounds), length - 1)
    invalid_starts = ranges(bounds[1:] - tail_lengths, tail_lengths)
    minimizers[invalid_starts[invalid_starts < len(minimizers)]] = NO_WINDOW
    runs = run_bounds(minimizers)
    is_valid = minimizers[runs[:-1]] != NO_WINDOW
    starts = runs[:-1][is_valid]
    ends = runs[1:][is_valid] + length - 1

    positions = minimizers[starts].astype(np.uint32).astype(np.int64)
    anchors = np.zeros(len(starts), np.uint64)
    for offset in range(0, anchor_bytes, 8):
        anchors = mix64(
            anchors
            + (
                packed_bytes[positions + offset]
                & LOW_BYTE_MASKS[min(anchor_bytes - offset, 8)]
            )
        )
    return Fragments(starts, ends, anchors, positions)


def encode_anchors(
    data: np.ndarray, bounds: np.ndarray, length: int, reach: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Dictionary-encode each fragment's anchor and return the new bytes, bounds and window length.

    Each window contains its full anchor, and so exactly one marker, which preserves window offsets and equality. The
    input is returned unchanged if it already contains the marker byte or if encoding would not shorten the anchors.
    """
    count = len(bounds) - 1
    anchor_bytes = length - reach + 1
    n_digits = (count.bit_length() + 6) // 7
    bytes_saved = anchor_bytes - n_digits - 1
    if bytes_saved <= 0 or ANCHOR_MARKER in data:
        return data, bounds, length
    offsets = find_fragments(data, bounds, length, reach).anchor_starts[
        :, None
    ] + np.arange(anchor_bytes)
    codes = (
        to_binary_array(data[offsets.ravel()], anchor_bytes * np.arange(count + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    encoded = data.copy()
    encoded[offsets[:, 0]] = ANCHOR_MARKER
    encoded[offsets[:, 1 : n_digits + 1]] = (
        codes[:, None] >> 7 * np.arange(n_digits) & 127
    )
    return (
        np.delete(encoded, offsets[:, n_digits + 1 :].ravel()),
        bounds - bytes_saved * np.arange(count + 1),
        length - bytes_saved,
    )
