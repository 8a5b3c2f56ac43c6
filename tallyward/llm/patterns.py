"""Build a packing plan from a length histogram (Krell et al., "Efficient sequence packing", 2021).

A pattern is a combination of up to three lengths that fills a sequence exactly. Non-negative least squares finds the
pattern counts that best match the histogram. The counts are rounded, and the remaining pieces are packed with best-fit
decreasing. The problem size depends only on the sequence capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from operator import itemgetter

import numpy as np

from tallyward.llm.arrays import counts_to_bounds

# A slot holds ``times`` pieces of one length, starting at ``offset``, in each of ``repeats`` consecutive sequences.
SLOT_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("length", "times", "offset", "first_sequence", "repeats")
    ]
)

Layout = tuple[tuple[int, int], ...]


def plan_slots(histogram: np.ndarray) -> np.ndarray:
    """Return slots for exactly ``histogram[n]`` pieces of each length n, sorted by length. The last n is the capacity."""
    patterns = enumerate_full_patterns(histogram)
    pattern_counts, residual = _round_pattern_counts(
        patterns, fit_pattern_counts(patterns, histogram), histogram
    )
    sequence_bounds = counts_to_bounds(pattern_counts)

    pattern_slots = np.empty(patterns.shape, SLOT_DTYPE)
    pattern_slots["length"], pattern_slots["times"], pattern_slots["offset"] = (
        patterns,
        1,
        patterns.cumsum(axis=0) - patterns,
    )
    pattern_slots["first_sequence"], pattern_slots["repeats"] = (
        sequence_bounds[:-1],
        pattern_counts,
    )

    residual_slots, next_sequence_id = [], sequence_bounds[-1]
    for layout, count in best_fit_decreasing(residual):
        offsets = counts_to_bounds(
            [length * num_pieces for length, num_pieces in layout]
        )
        residual_slots += [
            (length, num_pieces, offset, next_sequence_id, count)
            for (length, num_pieces), offset in zip(layout, offsets)
        ]
        next_sequence_id += count
    slots = np.concatenate(
        [
            pattern_slots[(patterns > 0) & (pattern_counts > 0)],
            np.array(residual_slots, SLOT_DTYPE),
        ]
    )
    return slots[np.argsort(slots["length"], kind="stable")]


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of available lengths that sum to the capacity, as columns; 0 means no piece."""
    capacity = len(histogram) - 1
    available_counts = np.append(2, histogram[1:])
    lengths = np.flatnonzero(available_counts)
    candidates = [np.empty((3, 0), np.int64)]
    for longest in lengths[3 * lengths >= capacity]:
        middle = lengths[
            (2 * lengths >= capacity - longest)
            & (lengths <= min(longest, capacity - longest))
        ]
        candidates.append(
            np.stack(
                [np.full_like(middle, longest), middle, capacity - longest - middle]
            )
        )
    patterns = np.hstack(candidates)
    required_counts = (patterns[:, None] == patterns[None]).sum(axis=1)
    return patterns[
        :, (required_counts <= available_counts[patterns]).all(axis=0)
    ].copy()


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, iterations: int = 150
) -> np.ndarray:
    """Fit pattern counts to the length histogram with weighted non-negative least squares.

    The multiplicative update of Daube-Witherspoon and Muehllehner (1986) reduces the error at each step without
    materializing a matrix. Errors are weighted more heavily for long pieces, which are hard to pack later, and for rare
    lengths.
    """
    lengths = np.arange(len(histogram))
    weights = (lengths / lengths[-1]) ** 2 / np.maximum(histogram, 1)
    weighted_targets = (weights * histogram)[patterns].sum(axis=0)
    pattern_counts = np.append(1, histogram[1:] / max(histogram.sum(), 1))[
        patterns
    ].prod(axis=0)
    for _ in range(iterations):
        fitted_histogram = sum(
            np.bincount(row, pattern_counts, len(histogram)) for row in patterns
        )
        pattern_counts *= weighted_targets / sum(
            (weights * fitted_histogram).take(row) for row in patterns
        )
    return pattern_counts


def best_fit_decreasing(histogram: np.ndarray) -> list[tuple[Layout, int]]:
    """Run best-fit decreasing bin packing, processing sequences with the same layout as a group.

    Returns (layout, sequence count) pairs, where a layout is a tuple of (length, piece count) pairs.
    """
    capacity = len(histogram) - 1
    groups: list[tuple[int, Layout, int]] = []

    def add_group(free_space: int, layout: Layout, count: int) -> None:
        if layout and count:
            insort(groups, (free_space, layout, count), key=itemgetter(0))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_fit_index = bisect_left(groups, length, key=itemgetter(0))
            free_space, layout, count = (
                groups.pop(best_fit_index)
                if best_fit_index < len(groups)
                else (capacity, (), remaining)
            )
            num_pieces = min(free_space // length, remaining)
            num_sequences = min(count, remaining // num_pieces)
            add_group(
                free_space - num_pieces * length,
                (*layout, (length, num_pieces)),
                num_sequences,
            )
            add_group(free_space, layout, count - num_sequences)
            remaining -= num_sequences * num_pieces
    return [(layout, count) for _, layout, count in groups]


def _round_pattern_counts(
    patterns: np.ndarray, fitted_counts: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer pattern counts that use only available pieces, and the residual histogram.

    Rounding error is carried from one pattern to the next, as many small fractional counts would otherwise be lost.
    """
    pattern_counts = np.diff(np.rint(np.cumsum(fitted_counts)), prepend=0).astype(
        np.int64
    )
    available_counts = histogram.tolist()
    for index in np.flatnonzero(pattern_counts)[::-1]:
        lengths = [length for length in patterns[:, index].tolist() if length]
        pattern_counts[index] = count = min(
            int(pattern_counts[index]),
            *(available_counts[length] // lengths.count(length) for length in lengths)
        )
        for length in lengths:
            available_counts[length] -= count
    return pattern_counts, np.array(available_counts)
