"""Word shingling and Jaccard similarity checks for texts."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect

from tallyward.llm.arrays import (
    RaggedArray,
    counts_to_bounds,
    segment_sums,
    mix64,
    ranges,
    to_list_array,
    window_hashes,
)
from tallyward.llm.texts import pad_texts, ascii_lower, map_text_chunks, split_words


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    data, bounds = pad_texts(texts)
    words = split_words(ascii_lower(data), bounds)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(word_counts))
    shingles = mix64(window_hashes(padded, width)[ranges(starts, shingle_counts)])
    bounds = counts_to_bounds(shingle_counts)

    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_distinct = shingles != np.roll(shingles, 1)
    is_distinct[bounds[bounds < len(shingles)]] = True
    return shingles[is_distinct], counts_to_bounds(segment_sums(is_distinct, bounds))


def shingle_column(width: int) -> Column:
    """Return an array column of the distinct shingle hashes of ``text``."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, bounds = shingle_sets(texts, width)
        return to_list_array(shingles.view(np.int64), bounds)

    return map_text_chunks(compute_shingles, "array<bigint>")


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether Jaccard similarity meets the threshold, using integer arithmetic. Accepts columns or arrays."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (size + other_size) * threshold.numerator
    )


def are_sets_similar(left_col: str, right_col: str, threshold: Fraction) -> Column:
    """Check whether the Jaccard similarity of two shingle set columns meets the threshold."""
    sizes = (
        F.size(shingles).cast("bigint")
        for shingles in (array_intersect(left_col, right_col), left_col, right_col)
    )
    return meets_jaccard_threshold(*sizes, threshold)
