"""Column-wise construction of the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP construction for next-generation
sequencing datasets", 2012). Each pass inserts one more suffix of every string into the sorted suffixes, one symbol
longer than the last. No strings are compared: the new row comes from that symbol's rank at the old row, and the new
LCP values from range minima up to the symbol's nearest occurrences. Each pass reads the previous pass's file
sequentially and writes the next one.

A file has one entry per suffix, in sorted order. The low byte holds the symbol preceding the suffix, and the higher
bits hold its LCP with the previous suffix. Shorter strings start in later passes, so all strings finish in the same
pass and no byte value has to be reserved as a terminator.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tallyward.llm.arrays import counts_to_bounds, run_bounds

BUFFER_ENTRIES = 2**17


class BurrowsWheelerTransform(NamedTuple):
    """The BWT (``symbols``) and LCP array (``common``), indexed by sorted suffix row with empty suffixes first.

    ``whole`` holds the row of each complete string. The symbols at those rows are placeholders.
    """

    symbols: np.ndarray
    common: np.ndarray
    whole: np.ndarray


class SuffixBatch(NamedTuple):
    """The suffixes inserted in one pass: string indices, rows, and LCP values with the previous and next rows."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_bwt(
    data: np.ndarray,
    bounds: np.ndarray,
    max_lcp: int,
    temp_fs: fs.FileSystem,
    buffer_entries: int = BUFFER_ENTRIES,
) -> BurrowsWheelerTransform:
    """Build the BWT of one or more strings, capping LCP values at ``max_lcp``. ``temp_fs`` holds the pass files."""
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    entry_dtype = np.min_scalar_type(max_lcp << 8 | 255)
    batch = SuffixBatch(*np.empty((4, 0), np.int64))
    bucket_sizes = np.zeros(256, np.int64)
    temp_fs.open_output_stream(str(lengths.max() + 1)).close()

    for column in range(lengths.max(), -1, -1):
        newly_active = np.arange(
            len(batch.strings), np.count_nonzero(lengths >= column)
        )
        empty_suffixes = SuffixBatch(
            longest_first[newly_active],
            newly_active,
            0 * newly_active,
            0 * newly_active,
        )
        n_active = len(batch.strings) + len(newly_active)
        batch = SuffixBatch(
            *map(
                np.concatenate,
                zip(empty_suffixes, batch._replace(rows=batch.rows + n_active)),
            )
        )
        symbols = (
            data[bounds[batch.strings] + column - 1]
            if column
            else np.zeros(n_active, np.uint8)
        )

        # Split buffers only where the first symbol changes, since the LCP is always zero there.
        buffer_bounds = counts_to_bounds(
            np.append(n_active, bucket_sizes[bucket_sizes > 0])
        )
        buffer_bounds = buffer_bounds[run_bounds(buffer_bounds[:-1] // buffer_entries)]
        bucket_sizes, steps = np.zeros(256, np.int64), []
        with temp_fs.open_input_stream(
            str(column + 1)
        ) as source, temp_fs.open_output_stream(str(column)) as sink:
            for entries, positions in _insert_entries(
                source, entry_dtype, buffer_bounds, batch, symbols
            ):
                sink.write(entries[:-1])
                steps.append(_backward_step(entries, positions, bucket_sizes))
        temp_fs.delete_file(str(column + 1))
        if column:
            batch = _extend_suffixes(
                batch.strings, symbols, np.hstack(steps), bucket_sizes, max_lcp
            )

    with temp_fs.open_input_stream("0") as source:
        entries = np.frombuffer(source.read(), entry_dtype)
    return BurrowsWheelerTransform(
        entries.astype(np.uint8), entries >> 8, batch.rows[np.argsort(batch.strings)]
    )


def inverse_suffix_array(
    bwt: BurrowsWheelerTransform, bounds: np.ndarray
) -> np.ndarray:
    """Return the sorted row of the suffix starting at each byte position."""
    valid_rows = np.delete(np.arange(len(bwt.symbols)), bwt.whole)
    inverse_lf = valid_rows[np.argsort(bwt.symbols[valid_rows], kind="stable")]
    suffix_rows = np.empty(bounds[-1], np.int64)
    positions = bounds[:-1]
    ends = bounds[1:]
    rows = bwt.whole
    while (in_bounds := positions < ends).any():
        positions = positions[in_bounds]
        ends = ends[in_bounds]
        rows = rows[in_bounds]
        suffix_rows[positions] = rows
        positions = positions + 1
        rows = inverse_lf[rows - len(bwt.whole)]
    return suffix_rows


def longest_match_lengths(
    bwt: BurrowsWheelerTransform, bounds: np.ndarray
) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each byte position, up to the LCP cap."""
    return np.maximum(bwt.common, np.append(bwt.common[1:], 0))[
        inverse_suffix_array(bwt, bounds)
    ]


def _insert_entries(
    source: pa.NativeFile,
    dtype: np.dtype,
    buffer_bounds: np.ndarray,
    batch: SuffixBatch,
    symbols: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge new entries into the existing ones. Yield each buffer, with a zero sentinel, and its insert positions."""
    for (start, end), batch_bounds in zip(
        pairwise(buffer_bounds), pairwise(np.searchsorted(batch.rows, buffer_bounds))
    ):
        batch_slice = slice(*batch_bounds)
        positions = batch.rows[batch_slice] - start
        is_existing = np.ones(end - start, bool)
        is_existing[positions] = False
        entries = np.zeros(end - start + 1, dtype)
        entries[:-1][is_existing] = np.frombuffer(
            source.read((end - start - len(positions)) * dtype.itemsize), dtype
        )
        entries[positions + 1] = (
            batch.below[batch_slice] << 8 | entries[positions + 1] & 255
        )
        entries[positions] = batch.above[batch_slice] << 8 | symbols[batch_slice]
        yield entries, positions


def _backward_step(
    entries: np.ndarray, rows: np.ndarray, symbol_counts: np.ndarray
) -> np.ndarray:
    """Return each new entry's symbol rank and the minimum LCP up to that symbol's previous and next occurrence.
    ``symbol_counts`` holds the counts from earlier buffers and is updated in place with this buffer's.
    """
    symbols = entries[:-1].astype(np.uint8)
    # Similar strings produce long runs of one symbol, so sort the runs instead of individual entries.
    runs = run_bounds(symbols)
    run_symbols = symbols.take(runs[:-1])
    order = np.argsort(run_symbols, kind="stable")
    offsets = counts_to_bounds(np.diff(runs).take(order))
    ends = np.searchsorted(
        run_symbols, np.arange(256, dtype=np.uint8), side="right", sorter=order
    )
    starts = np.append(0, ends[:-1])
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))

    new_symbols = symbols[rows]
    run = np.searchsorted(runs, rows, side="right") - 1
    run_rank = inverse_order[run]
    ranks = (
        symbol_counts[new_symbols]
        + offsets[run_rank]
        - offsets[starts[new_symbols]]
        + rows
        - runs[run]
    )
    symbol_counts += offsets[ends] - offsets[starts]

    prev_rows = np.where(
        run_rank > starts[new_symbols], runs[order[run_rank - 1] + 1] - 1, -1
    )
    next_rows = np.where(
        run_rank + 1 < ends[new_symbols],
        runs[order.take(run_rank + 1, mode="clip")],
        len(symbols),
    )
    neighbours = (
        np.where(rows > runs[run], rows - 1, prev_rows),
        rows,
        np.where(rows + 1 < runs[run + 1], rows + 1, next_rows),
    )
    # Reverse the entries so reduceat has no gaps to scan between one entry's ranges and the next's.
    minima = np.minimum.reduceat(
        np.append(entries, entries[-1]), np.column_stack(neighbours)[::-1].ravel() + 1
    )
    return np.stack([ranks, minima[-3::-3] >> 8, minima[-2::-3] >> 8])


def _extend_suffixes(
    string_ids: np.ndarray,
    symbols: np.ndarray,
    steps: np.ndarray,
    symbol_counts: np.ndarray,
    max_lcp: int,
) -> SuffixBatch:
    """Return the next pass's suffixes in sorted order. Their rows are not yet offset by the empty suffixes."""
    ranks, lcp_above, lcp_below = steps
    rows = counts_to_bounds(symbol_counts)[symbols] + ranks
    lcp_above = np.minimum(lcp_above + 1, max_lcp) * (ranks > 0)
    lcp_below = np.minimum(lcp_below + 1, max_lcp) * (
        ranks + 1 < symbol_counts[symbols]
    )
    order = np.argsort(symbols, kind="stable")
    return SuffixBatch(
        string_ids[order], rows[order], lcp_above[order], lcp_below[order]
    )
