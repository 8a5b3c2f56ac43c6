"""An n-gram language model with modified Kneser-Ney smoothing (Chen and Goodman, 1998), trained with Spark.

The model operates on UTF-8 bytes, so it needs no tokenizer and has no out-of-vocabulary words. It is also too small to
memorize its corpus, whereas a word-level model would give duplicated documents artificially high scores.

N-grams are encoded as little-endian integers. The model is broadcast to tasks as sorted arrays of n-gram hashes.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
)

from tallyward.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    SortedHashIndex,
    segment_sums,
    partial_counts,
    ranges,
)
from tallyward.llm.texts import (
    LOW_BYTE_MASKS,
    chunks,
    uint64_windows,
    pad_texts,
    text_bytes,
    iter_text_chunks,
)
from tallyward.operators.joins import union_by_name
from tallyward.session import checkpoint

# Start and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = b"\xff", b"\xfe"
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
DEFAULT_DISCOUNTS = [0.5, 1.0, 1.5]


class NgramModel(NamedTuple):
    """A trained n-gram model. For each ``n`` up to ``order``, ``grams`` holds every ``gram`` with its interpolated
    ``probability`` and the ``backoff`` weight of its context.
    """

    order: int
    grams: DataFrame


def train_ngram_model(docs: DataFrame, order: int = 4) -> NgramModel:
    """Train an unpruned n-gram model on all texts. Null texts are treated as empty."""
    if not 3 <= order <= 7:
        raise ValueError("The order must be from 3 to 7.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_dtype = np.min_scalar_type(LOW_BYTE_MASKS[order])
        return partial_counts(
            _extract_ngrams(chunk, order)[0].astype(gram_dtype)
            for chunk in iter_text_chunks(batches)
        )

    partial_sums = docs.select(text_bytes().alias("text")).mapInArrow(
        count_ngrams, "value long, count long"
    )
    highest_order_counts = checkpoint(
        partial_sums.groupBy(col("value").alias("gram")).agg(
            F.sum("count").alias("count")
        )
    )
    # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
    continuation_counts = (
        highest_order_counts.withColumn("n", explode(sequence(lit(1), lit(order - 1))))
        .selectExpr("n", f"shiftright(gram, 8 * ({order - 1} - n)) as extended")
        .groupBy("n", shiftright("extended", 8).alias("gram"))
        .agg(count_distinct("extended").alias("count"))
    )
    counts = checkpoint(
        union_by_name(
            [highest_order_counts.withColumn("n", lit(order)), continuation_counts]
        )
    )
    counts_of_counts = {
        (n, count): num_grams
        for n, count, num_grams in counts.filter("count <= 4")
        .groupBy("n", "count")
        .count()
        .collect()
    }
    discount_table = lit(
        [
            estimate_discounts(
                {count: counts_of_counts.get((n, count), 0) for count in range(1, 5)}
            )
            for n in range(order + 1)
        ]
    )
    discount = discount_table[col("n")][least("count", lit(3)).cast("int") - 1]

    # A context has at most 256 continuations and an n-gram at most 256 extensions, so there are no hot keys.
    context_window = Window.partitionBy(
        "n", expr("gram & (shiftleft(1L, 8 * (n - 1)) - 1)")
    )
    context_total = F.sum("count").over(context_window)
    discounted_prob = ((col("count") - discount) / context_total).alias("own")
    discounted_grams = checkpoint(
        counts.select(
            "n",
            "gram",
            discounted_prob,
            (F.sum(discount).over(context_window) / context_total).alias("backoff"),
        )
    )
    levels = [discounted_grams.filter("n = 1").withColumn("lower", lit(1 / 256))]
    for n in range(2, order + 1):
        lower_order = levels[-1].selectExpr(
            "gram as tail", "own + backoff * lower as lower"
        )
        levels.append(
            discounted_grams.filter(col("n") == n)
            .withColumn("tail", shiftright("gram", 8))
            .join(lower_order, "tail")
        )
    grams = union_by_name(levels).selectExpr(
        "n", "gram", "own + backoff * lower as probability", "backoff"
    )
    return NgramModel(order, checkpoint(grams))


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    if not all(counts_of_counts.values()):
        return DEFAULT_DISCOUNTS
    base_discount = counts_of_counts[1] / (
        counts_of_counts[1] + 2 * counts_of_counts[2]
    )
    discounts = [
        count
        - (count + 1)
        * base_discount
        * counts_of_counts[count + 1]
        / counts_of_counts[count]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else DEFAULT_DISCOUNTS


def with_log_probability(
    docs: DataFrame, model: NgramModel, grams_per_shard: int = 4_000_000
) -> DataFrame:
    """Add ``log_probability``, the log10 probability of ``text`` and its end marker. Null texts are treated as empty.

    The model is broadcast in shards of about ``grams_per_shard`` n-grams, with one pass over the texts per shard. The
    shard key is the last two bytes of the context, so backoff lookups stay within a shard.
    """
    num_shards = model.grams.count() // grams_per_shard + 1
    docs = docs.withColumn("log_probability", lit(0.0))
    for shard in range(num_shards):
        grams = model.grams.filter(
            f"n < 3 or (shiftright(gram, 8 * (n - 3)) & 65535) % {num_shards} = {shard}"
        )
        lookup_bc = docs.sparkSession.sparkContext.broadcast(
            _build_lookup_arrays(grams.toArrow(), model.order)
        )
        docs = checkpoint(docs) if shard else docs
        docs = docs.withColumn(
            "log_probability",
            col("log_probability") + _shard_score(lookup_bc, shard, num_shards),
        )
    return docs


def _shard_score(lookup_bc: Broadcast, shard: int, num_shards: int) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return _score_batch(texts, lookup_bc.value, shard, num_shards)

    return arrow_udf(score, "double")(text_bytes())


def _extract_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Return the n-grams of each text: one ending at each byte and one at the end marker."""
    data, bounds = pad_texts(texts, START * (order - 1), END)
    grams = np.delete(
        uint64_windows(data) & LOW_BYTE_MASKS[order],
        ranges(bounds[1:] - order + 1, order - 1),
    )
    return grams, bounds - (order - 1) * np.arange(len(bounds))


def _build_lookup_arrays(
    grams: pa.Table, order: int
) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """Build two sorted lookups for each n: n-gram hash to log probability, and context hash to log backoff weight.

    Both value arrays end with a sentinel 0 for missing keys.
    """

    def build_lookup(
        keys: np.ndarray, values: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes, first_indices = np.unique(keys * GOLDEN_RATIO_64, return_index=True)
        return hashes, np.append(np.log10(values.to_numpy()[first_indices]), 0)

    lookup_arrays = {}
    for n in range(1, order + 1):
        level = grams.filter(grams["n"].to_numpy() == n)
        keys = level["gram"].to_numpy().astype(np.uint64)
        lookup_arrays[n] = [
            build_lookup(keys, level["probability"]),
            build_lookup(keys & LOW_BYTE_MASKS[n - 1], level["backoff"]),
        ]
    return lookup_arrays


def _score_batch(
    texts: pa.Array, lookup_arrays: dict, shard: int, num_shards: int
) -> pa.Array:
    """For each text, sum the log probabilities of the n-grams that belong to this shard."""
    levels = {
        n: [(SortedHashIndex(hashes), values) for hashes, values in lookups]
        for n, lookups in lookup_arrays.items()
    }
    order = len(levels)

    def compute_log_probs(grams: np.ndarray, n: int) -> np.ndarray:
        if n == 0 or len(grams) == 0:
            return np.full(len(grams), np.log10(1 / 256))
        (gram_index, gram_log_probs), (context_index, log_backoffs) = levels[n]
        indices = gram_index.find(grams * GOLDEN_RATIO_64)
        log_probs = gram_log_probs.take(indices)
        unseen = np.flatnonzero(indices == gram_index.missing)
        log_backoff = log_backoffs[
            context_index.find(
                (grams[unseen] & LOW_BYTE_MASKS[n - 1]) * GOLDEN_RATIO_64
            )
        ]
        log_probs[unseen] = log_backoff + compute_log_probs(grams[unseen] >> 8, n - 1)
        return log_probs

    chunk_scores = []
    for chunk in chunks(texts):
        grams, bounds = _extract_ngrams(chunk, order)
        if num_shards > 1:
            shard_indices = np.flatnonzero(
                (grams >> 8 * (order - 3) & 65535) % num_shards == shard
            )
            grams, bounds = grams[shard_indices], np.searchsorted(shard_indices, bounds)
        chunk_scores.append(segment_sums(compute_log_probs(grams, order), bounds))
    return pa.array(np.concatenate(chunk_scores))
