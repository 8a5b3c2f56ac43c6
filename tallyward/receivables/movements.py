"""Bill balance movements: charges, write-offs and payments."""

from pyspark.sql import DataFrame

from tallyward.models.entities import sum_billed_amounts, sum_written_off_amounts
from tallyward.models.payments import sum_bill_payments
from tallyward.operators.joins import union_by_name
from tallyward.sources import Sources


def build_bill_movements(src: Sources) -> DataFrame:
    """Return each bill's charge, write-off and per-receipt payments as rows with a signed, non-zero ``amount``.

    Only payments have a ``receipt_id`` and a ``paid_on`` date. Adjustment receipts count as payments here.
    """
    return union_by_name(
        [
            sum_billed_amounts(src).selectExpr(
                "tran_id", "'charge' as entry_type", "billed as amount"
            ),
            sum_written_off_amounts(src).selectExpr(
                "tran_id", "'write_off' as entry_type", "-written_off as amount"
            ),
            sum_bill_payments(src, money_only=False).selectExpr(
                "tran_id",
                "'payment' as entry_type",
                "-paid as amount",
                "receipt_id",
                "paid_on",
            ),
        ]
    ).filter("amount <> 0")
