"""NumPy and Arrow helpers for tasks. A ragged array is flat values plus ``bounds``: row i is bounds[i]:bounds[i + 1]."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

RaggedArray = tuple[np.ndarray, np.ndarray]

# 2**64 divided by the golden ratio. It is odd, so multiplying by it is invertible modulo 2**64.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count]
    for step in range(1, width):
        windows = windows * GOLDEN_RATIO_64 + hashes[step : step + count]
    return windows


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    counts = np.broadcast_to(counts, starts.shape)
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    non_empty = bounds[:-1] < bounds[1:]
    non_empty_sums = np.add.reduceat(values[: bounds[-1]], bounds[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of all values that occur more than once."""
    order = np.argsort(values)
    duplicates = np.flatnonzero(np.diff(values[order]) == 0)
    mask = np.zeros(len(values), bool)
    mask[order[duplicates]] = mask[order[duplicates + 1]] = True
    return mask


def partial_counts(
    arrays: Iterable[np.ndarray], capacity: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Yield batches of partial (value, count) aggregates, buffering about ``capacity`` entries at a time."""

    def merge_counts() -> tuple[np.ndarray, np.ndarray]:
        values, counts = map(np.concatenate, zip(*buffered))
        order = np.argsort(values)
        runs = run_bounds(values[order])
        return values[order[runs[:-1]]], segment_sums(counts[order], runs)

    def to_batch(values: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"value": values.astype(np.int64), "count": counts})

    buffered = []
    for array in arrays:
        buffered.append(np.unique(array, return_counts=True))
        if sum(len(values) for values, _ in buffered) > capacity:
            buffered = [merge_counts()]
            if len(buffered[0][0]) > capacity // 2:
                yield to_batch(*buffered.pop())
    if buffered:
        yield to_batch(*merge_counts())


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.Array) -> RaggedArray:
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, so Spark can move it without per-element processing."""
    offsets = pa.array(np.asarray(bounds) * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def from_binary_array(blobs: pa.Array, dtype: type = np.uint8) -> RaggedArray:
    blobs = blobs.cast(pa.large_binary())
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


class SortedHashIndex:
    """Lookup index over a sorted array of uniformly distributed hashes, bucketed by their leading bits."""

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 1
        self.missing = len(hashes)
        self._shift = 64 - bits
        self._starts = counts_to_bounds(
            np.bincount(self._slots(hashes), minlength=2**bits)
        ).astype(np.int32)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash, or ``missing`` (one past the last index) if it is absent."""
        indices = self._starts.take(self._slots(queries)).astype(np.intp)
        misses = np.flatnonzero(self._hashes.take(indices) != queries)
        pending = misses
        while len(
            pending := pending[self._hashes[indices[pending]] < queries[pending]]
        ):
            indices[pending] += 1
        indices[misses[self._hashes[indices[misses]] != queries[misses]]] = self.missing
        return indices

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
