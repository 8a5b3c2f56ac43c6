"""Rule-based filtering of documents that are short, repetitive, or perplexity outliers for their language.

Perplexity is normalized per word, counting only words that contain a letter or digit. Noise between words therefore
lowers a text's probability without adding to its length. Outlier bounds are computed per language, since languages
differ in information per word.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, percentile

from tallyward.llm.arrays import (
    is_duplicated,
    segment_sums,
    parent_indices,
    to_binary_array,
    to_struct_array,
    window_hashes,
)
from tallyward.llm.documents import document_key, to_keyed_documents
from tallyward.llm.kneser_ney import NgramModel, train_ngram_model, with_log_probability
from tallyward.llm.texts import (
    Words,
    pad_texts,
    is_alphanumeric,
    is_any_of,
    is_whitespace,
    line_bounds,
    map_text_chunks,
    split_words,
)
from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Minimum interquartile range (IQR) per language, as a fraction of the midpoint of its quartiles. Prevents a few
# similar texts from narrowing the bounds until all others are rejected.
MIN_SPREAD = 0.05


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and filter result.

    Words are delimited by space and the bytes 0x09 to 0x0D. The counts are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
    (words in a 3-word window that repeats within the text). ``base_failed`` is true if there are fewer than
    ``min_words`` words or more than ``max_repeat_percent`` percent repeated words. Any other document is ``kept`` if
    its ``log_perplexity`` (base 10) is between ``band_low`` and ``band_high``, which lie ``iqr_multiplier`` IQRs beyond
    the quartiles of all documents in its ``lang``. By default, ``model`` is trained on all of ``docs``.

    A null text has no words. A text without letters or digits has null perplexity and is rejected. A null ``lang``
    forms its own group. Duplicate rows are each counted and get the same result, and ids may be null. Empty input
    produces empty output. Other columns are ignored; join on ``key`` to recover them.
    """
    texts = docs.select("doc_id", "lang", "text")
    scored = with_log_probability(texts, model or train_ngram_model(texts))
    counts = map_text_chunks(
        _count, ", ".join(f"{name} long" for name in [*COUNT_COLUMNS, "n_lettered"])
    ).alias("counts")
    metrics = checkpoint(
        scored.select(document_key(), "lang", "log_probability", counts).selectExpr(
            "key",
            "lang",
            "counts.*",
            "try_divide(-log_probability, counts.n_lettered) as log_perplexity",
        )
    )
    base_failed = expr(
        f"n_words < {min_words} or 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    within_bounds = expr(
        "coalesce(log_perplexity between band_low and band_high, false)"
    )
    return join_parent(
        metrics,
        _compute_outlier_bounds(metrics, iqr_multiplier),
        ["lang"],
        nulls_match=True,
    ).select(
        "key.doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & within_bounds).alias("kept"),
        *("lang", "log_perplexity", "band_low", "band_high", "key"),
    )


def filter_accepted_documents(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` did not reject, preserving all columns."""
    keyed_docs = to_keyed_documents(docs).withColumn("lang", col("document.lang"))
    rejected = quality_results.filter("not kept").select("key", "lang").distinct()
    return join_parent(
        keyed_docs, rejected, ["key", "lang"], "left_anti", nulls_match=True
    ).select("document.*")


def _compute_outlier_bounds(metrics: DataFrame, iqr_multiplier: float) -> DataFrame:
    # Rounding keeps the cardinality low for the exact percentile, and each task pre-aggregates its own value counts.
    quartiles = percentile(F.round("log_perplexity", 3), [0.25, 0.75])
    q1, q3 = quartiles[0], quartiles[1]
    margin = iqr_multiplier * greatest(q3 - q1, MIN_SPREAD * (q1 + q3) / 2)
    return metrics.groupBy("lang").agg(
        (q1 - margin).alias("band_low"), (q3 + margin).alias("band_high")
    )


def _count(texts: pa.Array) -> pa.Array:
    data, bounds = pad_texts(texts)
    words = split_words(data, bounds)
    has_alphanumeric = np.logical_or.reduceat(is_alphanumeric(data), words.starts)
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=segment_sums(~is_whitespace(data) & (data & 0xC0 != 0x80), bounds),
        n_symbols=segment_sums(is_any_of(data, SYMBOLS), bounds),
        n_dup_lines=_count_duplicate_lines(data, bounds, words),
        n_repeat_words=segment_sums(_in_repeated_window(words), words.bounds),
        n_lettered=segment_sums(has_alphanumeric, words.bounds),
    )


def _count_duplicate_lines(
    data: np.ndarray, bounds: np.ndarray, words: Words
) -> np.ndarray:
    line_offsets = line_bounds(data)
    non_blank = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    num_texts = len(bounds) - 1
    text_indices = parent_indices(np.searchsorted(line_offsets, bounds))[non_blank]
    line_codes = (
        to_binary_array(data, line_offsets)
        .dictionary_encode()
        .indices.to_numpy()[non_blank]
        .astype(np.int64)
    )
    return np.bincount(text_indices, minlength=num_texts) - np.bincount(
        np.unique(line_codes * num_texts + text_indices) % num_texts,
        minlength=num_texts,
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    text_indices = parent_indices(words.bounds).view(np.uint64)
    # Salt word hashes with the text index so a window cannot match one in another text or one that spans two texts.
    repeat_starts = np.flatnonzero(
        is_duplicated(window_hashes(words.hashes + text_indices, REPEAT_WINDOW))
    )
    covered = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return covered
