"""Document quality scoring based on classifying each line as good or bad.

A conditional random field (CRF) uses shape features of each line and its two neighbours: character classes, word
lengths and repetition. The features are independent of any language's vocabulary. A document's score is the
expected fraction of its bytes that belong to good lines.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, split, xxhash64

from tallyward.llm.arrays import (
    from_binary_array,
    is_duplicated,
    segment_sums,
    parent_indices,
    to_binary_array,
    to_list_array,
    to_struct_array,
    window_hashes,
)
from tallyward.llm.crf import fit, compute_marginals
from tallyward.llm.sampling import hash_sample
from tallyward.llm.texts import (
    pad_texts,
    is_alphanumeric,
    is_any_of,
    is_between,
    is_whitespace,
    line_bounds,
    map_text_chunks,
    split_words,
)
from tallyward.session import checkpoint

PUNCTUATION, SENTENCE_ENDS = b".,;:'\"-()", b".?!"
NUM_SHAPE_FEATURES = 12
NUM_FEATURES = 3 * (NUM_SHAPE_FEATURES + 1)


class LineFeatures(NamedTuple):
    """Features and byte sizes of non-blank lines, with the offsets that delimit each text's lines."""

    features: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 5000,
    sample_lines: int = 200_000,
) -> np.ndarray:
    """Fit the CRF on documents whose ``quality`` in ``labels`` is 0 or 1, and return its weights.

    Training uses a deterministic sample of at most ``sample_documents`` whole documents and ``sample_lines`` total
    lines. Null labels and ids are skipped, an id with conflicting labels is treated as bad, and an id with multiple
    texts contributes only one. If there are no labelled lines, all weights are 0.

    Labels are per document, but bad documents often contain good lines. A first pass therefore classifies lines
    independently, training on their document's label. Lines of a bad document that are predicted good are relabelled
    as good, provided they make up less than half of its bytes.
    """

    def serialize_features(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        matrix = np.column_stack([lines.features, lines.sizes]).astype(np.float32)
        return to_binary_array(matrix.ravel(), lines.bounds * (NUM_FEATURES + 1))

    sample = _sample_labelled_documents(docs, labels, sample_documents, sample_lines)
    sample = (
        sample.select(
            "doc_id",
            "quality",
            map_text_chunks(serialize_features, "binary").alias("lines"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    values, bounds = from_binary_array(sample["lines"].combine_chunks(), np.float32)
    matrix = values.reshape(-1, NUM_FEATURES + 1)
    bounds = bounds // (NUM_FEATURES + 1)
    features = matrix[:, :-1].astype(float)
    sizes = matrix[:, -1].astype(float)
    doc_indices = parent_indices(bounds)
    labelled_good = (sample["quality"].to_numpy() == 1)[doc_indices]

    base_features = features[:, : NUM_SHAPE_FEATURES + 1]
    single_line_bounds = np.arange(len(labelled_good) + 1)
    predicted_good = (
        compute_marginals(
            fit(base_features, labelled_good, single_line_bounds),
            base_features,
            single_line_bounds,
        )
        > 0.5
    )
    mostly_bad = 2 * segment_sums(sizes * predicted_good, bounds) < segment_sums(
        sizes, bounds
    )
    return fit(
        features, labelled_good | predicted_good & mostly_bad[doc_indices], bounds
    )


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``line_scores`` (the marginal of each non-blank line).

    Scores depend only on the text. Null texts and texts without words score 0. Every row is scored, including
    duplicates and rows with a null id. Empty input produces empty output, and other columns are ignored.
    """

    def score_chunk(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        line_scores = compute_marginals(weights, lines.features, lines.bounds)
        doc_scores = segment_sums(line_scores * lines.sizes, lines.bounds) / np.maximum(
            segment_sums(lines.sizes, lines.bounds), 1
        )
        return to_struct_array(
            score=np.clip(doc_scores, 0, 1),
            line_scores=to_list_array(line_scores, lines.bounds),
        )

    scores = map_text_chunks(score_chunk, "score double, line_scores array<double>")
    return docs.select("doc_id", scores.alias("found")).select("doc_id", "found.*")


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Build the feature vector of each non-blank line.

    A vector holds a bias term and the line's shape features, followed by the same values for the previous and next
    lines, zero-padded at text boundaries.
    """
    data, bounds = pad_texts(texts)
    words = split_words(data, bounds)
    line_offsets = line_bounds(data)
    word_offsets = np.searchsorted(words.starts, line_offsets)
    non_blank = np.flatnonzero(np.diff(word_offsets))
    sizes = np.diff(line_offsets)[non_blank] - 1
    word_counts = np.diff(word_offsets)[non_blank]

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return (
            np.diff(np.searchsorted(np.flatnonzero(mask), line_offsets))[non_blank]
            / sizes
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, word_offsets)[non_blank] / word_counts

    is_punctuation = is_any_of(data, PUNCTUATION)
    salted_hashes = words.hashes + parent_indices(words.bounds).view(np.uint64)
    fractions = [
        byte_fraction(is_between(data, "A", "Z")),
        byte_fraction(is_between(data, "0", "9")),
        byte_fraction(is_punctuation),
        byte_fraction(~(is_alphanumeric(data) | is_whitespace(data) | is_punctuation)),
        word_fraction(words.ends - words.starts <= 3),
        word_fraction(~is_alphanumeric(data[words.starts])),
        word_fraction(~is_alphanumeric(data[words.ends - 1])),
        word_fraction(salted_hashes == np.append(np.uint64(0), salted_hashes)[:-1]),
        word_fraction(
            is_duplicated(window_hashes(np.append(np.uint64(0), salted_hashes), 2))
        ),
    ]
    ends_sentence = is_any_of(
        data[words.ends[word_offsets[non_blank + 1] - 1] - 1], SENTENCE_ENDS
    )
    # Scale the fractions so that a single regularization penalty suits all weights.
    base_features = np.column_stack(
        [
            np.ones(len(non_blank)),
            10 * np.column_stack(fractions),
            ends_sentence,
            np.log(word_counts),
            np.log(sizes / word_counts),
        ]
    )

    bounds = np.searchsorted(line_offsets[non_blank], bounds)
    prev_features = np.roll(base_features, 1, axis=0)
    next_features = np.roll(base_features, -1, axis=0)
    prev_features[bounds[bounds < len(base_features)]] = next_features[
        bounds[bounds > 0] - 1
    ] = 0
    return LineFeatures(
        np.hstack([base_features, prev_features, next_features]), sizes, bounds
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, line_budget: int
) -> DataFrame:
    """Sample labelled documents in id hash order, skipping any that exceed the remaining line budget.

    Returns ``doc_id``, ``quality`` and ``text``.
    """
    id_hash = xxhash64("doc_id").alias("lot")
    doc_labels = (
        labels.filter("quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = hash_sample(
        checkpoint(doc_labels.join(docs.select("doc_id").distinct(), "doc_id")),
        "doc_id",
        max_documents,
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = checkpoint(
        texts.groupBy("doc_id", "quality").agg(F.max("text").alias("text")).dropna()
    )
    excluded_ids = []
    for _, doc_id, line_count in sorted(
        texts.select(id_hash, "doc_id", size(split("text", "\n"))).collect()
    ):
        if line_count <= line_budget:
            line_budget -= line_count
        else:
            excluded_ids.append(doc_id)
    return texts.filter(~col("doc_id").isin(excluded_ids))
