"""Lossless pruning of long posting lists with bitmaps (Sandes, Teodoro and Melo, "Bitmap filter", 2020).

Texts with a small vocabulary share shingles by chance, so their posting lists grow with the corpus even though few of
the texts are similar. Each shingle flips one bit in its set's sketch. The Hamming distance between two sketches is a
lower bound on the size of the sets' symmetric difference, so a few machine words rule out most candidate pairs. A set
is dropped from a posting list if it cannot match any other set on that list.
"""

from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode

from tallyward.llm.arrays import (
    counts_to_bounds,
    from_binary_array,
    from_list_array,
    parent_indices,
    to_binary_array,
)
from tallyward.llm.shingles import meets_jaccard_threshold
from tallyward.operators.joins import join_parent

SKETCH_WORDS = 256
# Longer posting lists are too expensive for a single task and are left unpruned.
MAX_PRUNABLE_LIST_LENGTH = 8192
WORDS_PER_CHUNK = 2**17


def token_sketches(tokens: pa.Array) -> pa.Array:
    """Build a bitmap sketch per token array: a power-of-two number of 64-bit words, with about one bit per token."""
    values, bounds = from_list_array(tokens)
    widths = 2 ** np.ceil(
        np.log2(np.clip(np.diff(bounds) / 64, 1, SKETCH_WORDS))
    ).astype(np.int64)
    starts = counts_to_bounds(widths)
    set_indices = parent_indices(bounds)
    words = np.zeros(starts[-1], np.int64)
    np.bitwise_xor.at(
        words,
        starts[set_indices] + (values >> 6) % widths[set_indices],
        1 << (values & 63),
    )
    return to_binary_array(words, starts)


def prune_postings(
    sets: DataFrame, threshold: Fraction, max_unpruned_length: int
) -> DataFrame:
    """Return the postings (``set_id``, ``typical``, ``token``), dropping some that cannot produce a match.

    ``sets`` has the columns ``prefix``, ``size``, ``own`` (the number of shingles unique to the set) and ``sketch``
    (a bitmap of the remaining shingles). Lists with more than ``max_unpruned_length`` sets are pruned. Two similar
    sets are both retained on every list they share.
    """
    postings = sets.select("set_id", "typical", explode("prefix").alias("token"))
    lengths = (
        postings.groupBy("token").agg(count("*").alias("length")).filter("length > 1")
    )
    entries = join_parent(postings, lengths, ["token"], "inner")
    should_prune = col("length").between(
        max_unpruned_length + 1, MAX_PRUNABLE_LIST_LENGTH
    )
    columns = postings.columns

    def prune_list(posting_list: pa.Table) -> pa.Table:
        return posting_list.select(columns).filter(
            _may_have_match(posting_list, threshold)
        )

    sketched = entries.filter(should_prune).join(
        sets.select("set_id", "size", "own", "sketch"), "set_id"
    )
    return (
        entries.filter(~should_prune)
        .select(columns)
        .union(sketched.groupBy("token").applyInArrow(prune_list, postings.schema))
    )


def _may_have_match(posting_list: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return a mask of the sets that pass the bitmap filter against another set on the list.

    The search for each set stops as soon as a candidate is found.
    """
    words, bounds = from_binary_array(
        posting_list["sketch"].combine_chunks(), np.uint64
    )
    sizes = posting_list["size"].to_numpy()
    unique_counts = posting_list["own"].to_numpy()
    widths = np.diff(bounds)
    has_candidate = np.zeros(len(sizes), bool)

    def xor_fold(rows: np.ndarray, width: int) -> np.ndarray:
        full_sketches = words[np.arange(widths[rows[0]])[:, None] + bounds[rows]]
        return np.bitwise_xor.reduce(full_sketches.reshape(-1, width, len(rows)))

    for probes, candidates in product(
        [np.flatnonzero(widths == width) for width in np.unique(widths)], repeat=2
    ):
        max_overlap = min(
            (sizes - unique_counts)[probes].max(),
            (sizes - unique_counts)[candidates].max(),
        )
        if not meets_jaccard_threshold(
            max_overlap, sizes[probes].min(), sizes[candidates].min(), threshold
        ):
            continue
        width = min(widths[probes[0]], widths[candidates[0]])
        sketches = xor_fold(probes, width)
        while len(candidates) and (unmatched := ~has_candidate[probes]).any():
            probes = probes[unmatched]
            sketches = sketches[:, unmatched]
            chunk_size = max(WORDS_PER_CHUNK // sketches.size, 1)
            chunk = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            hamming_distance = np.bitwise_count(
                xor_fold(chunk, width)[:, :, None] ^ sketches[:, None, :]
            ).sum(0, np.int64)
            overlap_bound = (
                (sizes - unique_counts)[chunk, None]
                + (sizes - unique_counts)[probes]
                - hamming_distance
            ) >> 1
            passes_filter = meets_jaccard_threshold(
                overlap_bound, sizes[chunk, None], sizes[probes], threshold
            )
            has_candidate[probes] = (passes_filter & (chunk[:, None] != probes)).any(0)
    return has_candidate
