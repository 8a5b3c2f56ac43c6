"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns. See the operator docstrings for how null, empty and duplicate rows are handled. Empty input
produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from tallyward.llm.jaccard import keep_first_per_group, group_near_duplicates
from tallyward.llm.line_dedup import remove_repeated_lines
from tallyward.llm.mixing import select_sampled_documents, mix_sources
from tallyward.llm.packing import pack_pieces
from tallyward.llm.quality_rules import filter_accepted_documents, evaluate_quality
from tallyward.llm.queries import read_table
from tallyward.llm.tokens import tokenize_to_pieces
from tallyward.session import new_job_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or outside the perplexity range for its language."""
    return filter_accepted_documents(docs, evaluate_quality(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of at least 2 lines or 50 words, and lines that occur 3 or more times, keeping the first copy.

    ``n_chars`` is recomputed for modified texts. A document is dropped only if deduplication leaves it with no words.
    """
    report_col = "removed_" + "_" * max(map(len, docs.columns))
    is_modified = size(report_col) > 0
    deduped_df = remove_repeated_lines(
        docs, min_lines=2, min_words=50, min_copies=3, report=report_col
    )
    result_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        result_df = result_df.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return result_df.drop(report_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group.

    Documents are linked at a Jaccard similarity threshold of 0.8 on 5-word shingles. Texts with no words are all kept.
    """
    return keep_first_per_group(
        docs, group_near_duplicates(docs, width=5, threshold=0.8)
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample only over-represented sources, drawing the largest mix without replacement so IDs stay unique.

    Sources that are already diverse enough are kept in full. Reweighting is capped so that at most 20% of the words
    would be dropped; otherwise one tiny source could shrink all the others to its own size.
    """
    return select_sampled_documents(
        docs,
        mix_sources(
            docs, target_entropy=0.95, max_epochs=1, budget_share=0.8, fill=True
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs, their checksum and its position in a 2048-token sequence.

    Null or empty text becomes a single EOS token. Use ``assemble_sequences`` to get one row per sequence.
    """
    return pack_pieces(tokenize_to_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written to ``<output>/<stage>`` as Parquet and read back, so it survives executor loss.
    ``output`` must be a new directory and defaults to a subdirectory of the shared folder.
    """
    output = output or new_job_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
