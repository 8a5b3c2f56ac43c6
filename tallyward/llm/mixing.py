"""Temperature-based data mixing: sample each source in proportion to a power of its token share.

An exponent of 1 keeps the natural proportions and 0 weights all sources uniformly. The chosen exponent is the smallest
adjustment that makes the mix diverse enough without oversampling small sources. Documents are processed with DataFrame
functions only.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sqrt,
    struct,
    xxhash64,
)

from tallyward.llm.documents import document_key, to_keyed_documents
from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    budget_share: float = 1.0,
    tokens: Column | None = None,
    seed: int = 0,
    fill: bool = False,
) -> DataFrame:
    """Sample a mix of ``budget_share`` times the corpus token count, with one row each time a document is sampled.

    The source weights reach ``target_entropy``, a fraction of the entropy of uniform weights, unless a source would then
    exceed ``max_epochs``. ``tokens`` is the expression for a document's token count and defaults to its word count.

    With ``fill``, ``budget_share`` is only a lower bound. The budget becomes the largest the weights allow within
    ``max_epochs``, so a source gets fewer epochs only to the extent that it is over-represented.

    Each source is hash-partitioned into blocks, which are read in a different order each epoch, up to the document that
    ends closest to the source's budget. A source of n documents has about sqrt(n) blocks, so each sort covers only
    about sqrt(n) rows.

    Returns ``doc_id``, ``source``, ``n_tokens``, a zero-based ``epoch``, ``position`` (tokens already sampled from the
    source), the source's ``weight`` and ``budget``, the ``exponent`` and the document's ``key``. Sorting by
    ``position / budget`` interleaves the sources evenly.

    A null source is treated as its own source. Documents without tokens, such as null and empty texts, are never
    sampled. Rows with the same id, text and source are sampled as one document, with their token counts summed. Ids may
    be null. The sample depends on the seed and the rows, but not on row order. Empty input produces empty output, and
    other columns are ignored.
    """
    if not 0 < budget_share <= max_epochs:
        raise ValueError(
            "The budget must be above 0 and at most max_epochs times the corpus."
        )
    tokens = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    token_counts = docs.select(
        "source", document_key(), tokens.cast("bigint").alias("n_tokens")
    )
    unique_docs = checkpoint(
        token_counts.groupBy("source", "key")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .filter("n_tokens > 0")
    )
    sources = checkpoint(
        unique_docs.groupBy("source").agg(
            F.sum("n_tokens").alias("size"), ceil(sqrt(F.count("*"))).alias("blocks")
        )
    )

    # Safe to collect: n tokens allow at most sqrt(2n) distinct sizes, regardless of the number of sources.
    size_histogram = dict(sources.groupBy("size").count().collect())
    exponent = choose_exponent(
        size_histogram, target_entropy, max_epochs / budget_share
    )
    weight = F.pow("size", exponent) / lit(_power_sum(size_histogram, exponent) or 1.0)
    if fill and size_histogram:
        budget_share = max_epochs / _max_upsampling_ratio(size_histogram, exponent)
    budget = least(
        F.round(weight * budget_share * _power_sum(size_histogram, 1)),
        floor(col("size") * max_epochs),
    )
    sources = sources.withColumns({"weight": weight, "budget": budget.cast("bigint")})
    return _sample_documents(unique_docs, sources, seed).select(
        *("key.doc_id", "source", "n_tokens", "epoch", "position", "weight", "budget"),
        lit(exponent).alias("exponent"),
        "key",
    )


def select_sampled_documents(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with all columns, once for each time ``mix_sources`` sampled them."""
    keyed_docs = to_keyed_documents(docs).withColumn("source", col("document.source"))
    join_keys = ["key", "source"]
    return join_parent(
        keyed_docs, samples.select(*join_keys), join_keys, "inner", nulls_match=True
    ).select("document.*")


def choose_exponent(
    size_histogram: Mapping[int, int], target_entropy: float, max_upsampling: float
) -> float:
    """Return the largest exponent that reaches the target entropy, increased if needed to respect ``max_upsampling``.

    ``size_histogram`` maps a token count to the number of sources of that size. Both the entropy and the upsampling
    ratio decrease as the exponent increases.
    """
    if len(size_histogram) < 2:
        return 1.0

    def entropy(exponent: float) -> float:
        total = _power_sum(size_histogram, exponent)
        weights = (
            (size**exponent / total, count) for size, count in size_histogram.items()
        )
        return -math.fsum(
            count * weight * math.log(weight) for weight, count in weights
        )

    target = target_entropy * math.log(sum(size_histogram.values()))
    return _bisect(
        lambda exponent: entropy(exponent) <= target
        and _max_upsampling_ratio(size_histogram, exponent) <= max_upsampling
    )


def _max_upsampling_ratio(size_histogram: Mapping[int, int], exponent: float) -> float:
    """Return the maximum ratio of a source's weight to its token share, which is that of the smallest source."""
    return (
        min(size_histogram) ** (exponent - 1)
        * _power_sum(size_histogram, 1)
        / _power_sum(size_histogram, exponent)
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _power_sum(size_histogram: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_histogram.items())


def _sample_documents(
    unique_docs: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    def sum_preceding_tokens(
        partition_by: list[str], *order_by: Column | str
    ) -> Column:
        running_window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("n_tokens").over(running_window) - col("n_tokens")

    doc_hash = xxhash64(lit(seed), "key")
    docs_with_blocks = join_parent(
        unique_docs, sources, ["source"], "inner", nulls_match=True
    ).withColumn("block", struct("source", pmod(doc_hash, "blocks").alias("number")))
    block_sort_key = xxhash64(lit(seed), "epoch", "block")
    block_schedule = (
        docs_with_blocks.groupBy("block", "source", "size", "weight", "budget")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "epoch", explode(expr("sequence(0, int(greatest(budget - 1, 0) div size))"))
        )
        .withColumn(
            "block_start",
            expr("epoch * size")
            + sum_preceding_tokens(["source", "epoch"], block_sort_key, "block"),
        )
        .filter("block_start < budget")
        .drop("n_tokens")
    )
    return (
        docs_with_blocks.select(
            "block",
            "key",
            "n_tokens",
            sum_preceding_tokens(["block"], doc_hash, "key").alias("within"),
        )
        .join(block_schedule, "block")
        .withColumn("position", expr("block_start + within"))
        .filter("2 * position + n_tokens <= 2 * budget")
    )
