"""Document keys for joining results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tallyward.llm.texts import text_bytes


def document_key() -> Column:
    """Build a composite key from the id and a hash of the text, since ids can be null or duplicated.

    Keys sort by id, nulls last. Rows with the same id and text share a key.
    """
    doc_id = col("doc_id").cast("bigint")
    text_hash = xxhash64(coalesce(col("text").cast("string"), lit("")))
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    ).alias("key")


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and its ``text`` as bytes."""
    return docs.select(document_key(), text_bytes().alias("text"))


def to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and nest its columns in a ``document`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("document"))
