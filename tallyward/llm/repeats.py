"""Exact substring deduplication across a corpus (Lee et al., "Deduplicating training data", 2022).

Repeats are found by sorting suffixes: a byte window is repeated if its suffix shares a prefix of that length with an
adjacent suffix. A corpus-wide suffix sort would need one pass per byte of the longest text. Instead, texts are split
into short fragments, and fragments that could share a window are shuffled to the same bucket, where one task sorts
their suffixes column by column. Before sorting, fragments with a unique anchor are dropped because they cannot contain
a repeat, and identical fragments are deduplicated and counted. Sorting is quadratic in fragment length, so each anchor
is replaced with a short code within its bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from tallyward.llm.arrays import from_binary_array, find_true_runs
from tallyward.llm.bwt import build_bwt, longest_match_lengths
from tallyward.llm.documents import to_keyed_texts
from tallyward.llm.fragments import anchor_hashes, split_into_fragments, encode_anchors
from tallyward.llm.sharing import find_shared_hashes
from tallyward.llm.storage import scratch_folder
from tallyward.operators.joins import join_parent, union_by_name
from tallyward.session import checkpoint, get_shared_folder


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, bucket_fragments: int = 4096
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    Returns each row's ``doc_id``, ``n_bytes``, ``spans`` (maximal removed ranges, as ``start`` and exclusive ``end``)
    and ``kept`` (the remaining UTF-8 bytes). Removal can split a multi-byte character. All occurrences are removed,
    including the first, and they may overlap. Matches never cross document boundaries. Each task sorts about
    ``bucket_fragments`` fragments at a time.

    Null texts are treated as empty, and texts shorter than ``length`` bytes are unchanged. Duplicate rows count as
    repeats. Ids may be null or duplicated. Empty input produces empty output, and other columns are ignored.
    """
    if length < 2:
        raise ValueError("A repeat has at least 2 bytes.")
    texts = to_keyed_texts(docs)
    spans = checkpoint(
        _merge_spans(_find_repeated_spans(texts, length, bucket_fragments))
    )
    texts_with_spans = join_parent(
        texts.select("key.doc_id", "key.text_hash", "text"), spans, ["text_hash"]
    )
    deduplicated_text = arrow_udf(_remove_spans, "binary")(
        when(isnotnull("spans"), col("text")), "spans"
    )
    return texts_with_spans.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(deduplicated_text, "text").alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, bucket_fragments: int
) -> DataFrame:
    """Return spans (``text_hash``, ``start``, ``end``) whose union covers exactly the repeated windows."""
    reach = length // 4 + 1
    candidate_texts = checkpoint(
        find_shared_hashes(texts, partial(anchor_hashes, length=length, reach=reach))
        .filter(size("tokens") > 0)
        .groupBy("key.text_hash")
        .agg(
            F.min("key").alias("key"),
            first("tokens").alias("tokens"),
            count("*").alias("copies"),
        )
    )
    segments = texts.join(candidate_texts, "key").select(
        "text_hash", lit(0).alias("start"), "copies", "text", "tokens"
    )

    spans = []
    while True:
        fragments = checkpoint(split_into_fragments(segments, length, reach))
        occurrences = fragments.selectExpr(
            "anchor",
            "xxhash64(text) as digest",
            "copies",
            "text_hash",
            "start",
            "start + length(text) as end",
        )
        variants = occurrences.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies")
        )
        duplicates = join_parent(
            occurrences,
            variants.filter("copies > 1"),
            ["anchor", "digest"],
            "left_semi",
        )
        candidate_fragments = checkpoint(_find_candidate_fragments(fragments, variants))

        # Handle skew: if an anchor's fragments would overflow a bucket, split them again with longer, more selective
        # anchors. The loop terminates because an anchor as long as the window yields no candidate fragments.
        is_skewed = (col("variants") > bucket_fragments) & lit(reach > 1)
        counts_by_skew = dict(candidate_fragments.groupBy(is_skewed).count().collect())
        num_buckets = counts_by_skew.get(False, 0) // bucket_fragments + 1
        spans.append(duplicates.select("text_hash", "start", "end"))
        spans.append(
            _find_repeats_by_bucket(
                candidate_fragments.filter(~is_skewed), length, reach, num_buckets
            )
        )
        if True not in counts_by_skew:
            return union_by_name(spans).filter("text_hash is not null")
        segments = candidate_fragments.filter(is_skewed)
        reach = max(reach // 4, 1)


def _find_candidate_fragments(fragments: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the distinct fragments of anchors with multiple variants, at least one of which occurs only once.

    A duplicated fragment is already known to repeat in full. It is kept only for matching against the others, so its
    ``text_hash`` is set to null.
    """
    anchor_stats = variants.groupBy("anchor").agg(
        count("*").alias("variants"), F.min("copies").alias("rarest")
    )
    return (
        join_parent(
            fragments,
            anchor_stats.filter("variants > 1 and rarest = 1"),
            ["anchor"],
            "inner",
        )
        .groupBy("anchor", "variants", "text")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("text_hash").alias("text_hash"),
            F.min("start").alias("start"),
        )
        .withColumn("text_hash", expr("if(copies = 1, text_hash, null)"))
    )


def _find_repeats_by_bucket(
    fragments: DataFrame, length: int, reach: int, num_buckets: int
) -> DataFrame:
    shared_folder = get_shared_folder(fragments.sparkSession)

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        data, bounds, window_length = encode_anchors(
            *from_binary_array(bucket["text"].combine_chunks()), length, reach
        )
        with scratch_folder(shared_folder) as folder:
            bwt = build_bwt(data, bounds, window_length, folder)
        starts, ends = find_true_runs(
            longest_match_lengths(bwt, bounds) >= window_length
        )
        row_indices = np.searchsorted(bounds, starts, side="right") - 1
        offsets = bucket["start"].to_numpy()[row_indices] - bounds[row_indices]
        return pa.table(
            {
                "text_hash": bucket["text_hash"].take(row_indices),
                "start": starts + offsets,
                "end": ends + offsets + length - 1,
            }
        )

    # Buckets are small but CPU-intensive, so give each its own partition and prevent Spark from coalescing them.
    partitioned = fragments.withColumn(
        "bucket", pmod("anchor", num_buckets).cast("int")
    ).repartitionById(num_buckets, "bucket")
    return checkpoint(
        partitioned.groupBy("bucket").applyInArrow(
            find_bucket_repeats, "text_hash long, start long, end long"
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted ``spans`` array per text."""
    window = Window.partitionBy("text_hash").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy("text_hash", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_hash")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    return pa.array(
        [
            text and remove_from_text(text, text_spans)
            for text, text_spans in zip(texts.to_pylist(), spans.to_pylist())
        ],
        texts.type,
    )
