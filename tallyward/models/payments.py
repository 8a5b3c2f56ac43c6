"""Receipts and receipt applications, prepared for the payment jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallyward.functions.flags import is_payment_receipt
from tallyward.functions.money import coalesce_zero, total
from tallyward.operators.joins import join_parent
from tallyward.operators.screens import apply_bloom_filter
from tallyward.sources import Sources


def applications(src: Sources) -> DataFrame:
    """Return receipt applications with their keys renamed to ``receipt_id`` and the standard payer line key."""
    return src["receipt_subdetail"].selectExpr(
        "tran_id as receipt_id",
        "srv_tran_id as tran_id",
        "srv_sr_id as sr_id",
        "line_id",
        "op_type",
        "amount",
        "refund_amount",
    )


def with_payment_date(df: DataFrame, src: Sources, money_only: bool) -> DataFrame:
    """Add ``paid_on``, the earliest receipt_date for each receipt_id, and drop rows without one.

    If ``money_only`` is set, dates from adjustments and receipts without a payment type are ignored.
    """
    receipts = src["receipt_detail"].filter("receipt_date is not null")
    if money_only:
        receipts = receipts.filter(is_payment_receipt())
    payment_dates = receipts.groupBy("receipt_id").agg(
        F.min("receipt_date").alias("paid_on")
    )
    return join_parent(df, payment_dates, ["receipt_id"], "inner")


def sum_bill_payments(src: Sources, money_only: bool) -> DataFrame:
    """Return the total ``paid`` and the ``paid_on`` date per receipt and bill, excluding undated receipts."""
    paid_amounts = (
        applications(src)
        .groupBy("receipt_id", "tran_id")
        .agg(total("amount").alias("paid"))
    )
    return with_payment_date(paid_amounts, src, money_only)


def get_latest_receipts(receipts: DataFrame) -> DataFrame:
    """Return the latest row per receipt_id by created_date, breaking ties by the greatest values in column order.

    This is a total ordering, so the result is deterministic regardless of partitioning or input order.
    """
    value_columns = [
        name for name in receipts.columns if name not in ("receipt_id", "created_date")
    ]
    return (
        receipts.filter("receipt_id is not null")
        .groupBy("receipt_id")
        .agg(F.max(struct("created_date", *value_columns)).alias("winner"))
        .select("receipt_id", "winner.*")
        .select(receipts.columns)
    )


def get_unapplied_payments(src: Sources, payer_condition: Column) -> DataFrame:
    """Return payments whose latest version matches ``payer_condition`` and has unapplied, unrefunded ``credit``.

    Most receipts have no such credit in any version, so a Bloom filter prunes them before versions are sorted
    and compared.
    """
    receipts = src["receipt_detail"].drop("note")
    credit = coalesce_zero("unapply_amount") - coalesce_zero("refund_amount")
    has_unapplied_credit = payer_condition & is_payment_receipt() & (credit > 0)
    candidate_versions = apply_bloom_filter(
        receipts, receipts.filter(has_unapplied_credit), ["receipt_id"]
    )
    return (
        get_latest_receipts(candidate_versions)
        .withColumn("credit", credit)
        .filter(has_unapplied_credit)
    )
