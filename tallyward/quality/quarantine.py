"""Quarantine invalid receipts that would distort the receipt model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, when

from tallyward.models.patients import accounts
from tallyward.models.receipts import find_malformed_applications
from tallyward.operators.assertions import find_duplicate_keys
from tallyward.operators.joins import join_parent, union_by_name
from tallyward.session import checkpoint, resolve_output_folder
from tallyward.sources import Source, Sources, StoredTable, open_sources


def receipt_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split receipts into accepted and quarantined tables, overwriting both, and return each row's status."""
    folder = resolve_output_folder(spark, output)
    accepted_table = StoredTable(spark, f"{folder}/accepted_receipts")
    quarantine_table = StoredTable(spark, f"{folder}/quarantined_receipts")
    flagged = checkpoint(flag_receipts_for_quarantine(open_sources(spark, source)))
    quarantine_table.replace(flagged.filter("reason is not null"))
    accepted_table.replace(flagged.filter("reason is null").drop("reason"))
    return union_by_name([accepted_table.read(), quarantine_table.read()]).selectExpr(
        "receipt_id", "created_date", "amount", "reason is null as accepted", "reason"
    )


def flag_receipts_for_quarantine(src: Sources) -> DataFrame:
    """Return every receipt row with its first failed check as ``reason``, or null if all checks pass."""
    receipts = src["receipt_detail"]
    duplicate_ids = find_duplicate_keys(receipts, ["receipt_id"]).selectExpr(
        "receipt_id", "true as repeated"
    )
    malformed = find_malformed_applications(src).selectExpr(
        "receipt_id", "true as unreadable"
    )
    violations = (
        union_by_name([duplicate_ids, malformed])
        .groupBy("receipt_id")
        .agg(
            bool_or("repeated").alias("repeated"),
            bool_or("unreadable").alias("unreadable"),
        )
    )
    known_patients = accounts(src).selectExpr("patient_id", "true as known")
    reason = (
        when(col("receipt_id").isNull(), "null_id")
        .when(col("repeated"), "repeated_id")
        .when(expr("patient_id is not null and known is null"), "unknown_patient")
        .when(col("unreadable"), "bad_op_type")
    )
    flagged = join_parent(
        receipts, violations, ["receipt_id"], spread_nulls_by=["created_date", "amount"]
    )
    flagged = join_parent(
        flagged,
        known_patients,
        ["patient_id"],
        spread_nulls_by=["receipt_id", "created_date"],
    )
    return flagged.select(*receipts.columns, reason.alias("reason"))
