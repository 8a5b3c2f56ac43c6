"""Maintain a table of current receipts by upserting batches of new, corrected and redelivered rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.models.payments import get_latest_receipts
from tallyward.session import checkpoint
from tallyward.sources import Source, StoredTable, open_sources
from tallyward.sources.schemas import column_names


def receipt_upsert(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Upsert the source's receipts into the current receipts table as one batch, and return the updated table."""
    merge_receipts(open_sources(spark, source)["receipt_detail"], output)
    return current_receipts(spark, output).read()


def current_receipts(spark: SparkSession, base_path: str) -> StoredTable:
    """Return the table that stores the latest version of every merged receipt."""
    return StoredTable(spark, f"{base_path}/current_receipts", ["receipt_id"])


def rejected_receipts(spark: SparkSession, base_path: str) -> StoredTable:
    """Return the table that stores the distinct rows rejected for a null receipt_id."""
    return StoredTable(
        spark, f"{base_path}/rejected_receipts", column_names("receipt_detail")
    )


def merge_receipts(batch: DataFrame, base_path: str) -> None:
    """Merge one batch into the tables under ``base_path``, writing only new or changed receipts.

    The latest version of each receipt is kept, so batches may be split, reordered, replayed or retried after a failure.
    """
    spark = batch.sparkSession
    current_table = current_receipts(spark, base_path)
    rejected_table = rejected_receipts(spark, base_path)
    null_id_rows = batch.filter("receipt_id is null").distinct()
    if not current_table.exists():
        rejected_table.upsert(null_id_rows)
        current_table.replace(get_latest_receipts(batch))
        return
    existing_rows = checkpoint(
        current_table.read().join(
            batch.select("receipt_id").distinct(), "receipt_id", "left_semi"
        )
    )
    _upsert_if_not_empty(rejected_table, null_id_rows.subtract(rejected_table.read()))
    _upsert_if_not_empty(
        current_table,
        get_latest_receipts(batch.unionByName(existing_rows)).subtract(existing_rows),
    )


def _upsert_if_not_empty(table: StoredTable, changes: DataFrame) -> None:
    changes = checkpoint(changes)
    if not changes.isEmpty():
        table.upsert(changes)
