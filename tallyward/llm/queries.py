"""Queries that run each operator on a full corpus with its production parameters.

``source`` is a directory containing ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from tallyward.llm.jaccard import group_near_duplicates
from tallyward.llm.line_dedup import remove_repeated_lines
from tallyward.llm.maxent import score_texts, train_maxent_model
from tallyward.llm.mixing import mix_sources
from tallyward.llm.packing import pack_pieces
from tallyward.llm.quality_classifier import score_quality, train_quality_classifier
from tallyward.llm.quality_rules import evaluate_quality
from tallyward.llm.repeats import remove_repeated_substrings
from tallyward.llm.search import (
    choose_pivots,
    build_pivot_table,
    quantize,
    search_top_k,
)
from tallyward.llm.tokens import tokenize_to_pieces
from tallyward.session import checkpoint

# DuckDB reference query for ``pivot_search``: scores every query against every row by brute force.
BEST_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN embedding])
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
    )
    QUALIFY rank <= 10
"""

# DuckDB reference query for ``jaccard_groups``: compares every pair of documents that share a shingle.
LINKED_GROUPS_SQL = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', a, b, c, d) AS shingle
        FROM (
            SELECT doc_id, generate_subscripts(words, 1) AS place,
                   unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c, unnest(words[4:]) AS d
            FROM words
        )
        WHERE d IS NOT NULL OR place = 1
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other_id FROM documents
        UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
    )
    SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other_id) AS component_id, count(*) AS n_documents
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def pivot_search(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = checkpoint(quantize(read_table(spark, source, "embeddings")))
    pivot_table = checkpoint(build_pivot_table(vectors, choose_pivots(vectors)))
    return search_top_k(pivot_table.filter("vec_id % 100 = 0"), pivot_table, k=10)


def pattern_packing(spark: SparkSession, source: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return their positions, with a checksum replacing token ids."""
    pieces = tokenize_to_pieces(read_table(spark, source, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def suffix_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, source, "documents"), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def temperature_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Sample a corpus-sized mixture with 95% of the entropy of uniform weights and at most four epochs."""
    return mix_sources(
        read_table(spark, source, "documents"), target_entropy=0.95, max_epochs=4
    ).drop("key")


def maxent_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the probability of every document under a maximum entropy model trained on six of seven folds."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, folds=7)
    model = train_maxent_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def perplexity_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return the text statistics, perplexity and filter result of every document."""
    return evaluate_quality(read_table(spark, source, "documents")).drop("key")


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove previously seen passages and boilerplate, returning each text and its removed line numbers.

    A passage has at least two lines or fifty words. Boilerplate is any line that occurs at least three times in the
    corpus.
    """
    texts = read_table(spark, source, "documents").select("doc_id", "text")
    return remove_repeated_lines(texts, min_lines=2, min_words=50, min_copies=3)


def crf_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score the quality of every document with a CRF trained on the labels from two of three folds."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(1, folds=3)
    weights = train_quality_classifier(
        docs, read_table(spark, source, "labels").filter(~held_out)
    )
    return score_quality(docs, weights).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) as predicted"),
    )


def jaccard_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    groups = group_near_duplicates(
        read_table(spark, source, "documents"), width=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_documents")


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``folds`` equals ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
