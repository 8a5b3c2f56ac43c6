"""The billing data mart, which combines charges and receipts in one table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tallyward.models.charges import build_charge_data, build_itemized_charges
from tallyward.models.receipts import build_receipt_data, build_receipt_lines
from tallyward.sources import Sources


def combine_models(charge_data: DataFrame, receipt_data: DataFrame) -> DataFrame:
    """Union the charge and receipt models.

    Each model is unique on its label columns and the two differ in row_type, so no deduplication shuffle is needed.
    """
    return charge_data.unionByName(receipt_data)


def build_final_bill(
    src: Sources, as_of: date | None = None, by_day: bool = False
) -> DataFrame:
    """Build the mart from the sources as one lazy plan, with balances aged to ``as_of`` (default: today).

    If ``by_day`` is set, each partition holds one row type and a date range, so the result can be written
    partitioned by month without a shuffle.
    """
    receipt_data = build_receipt_data(src, build_receipt_lines(src), by_day=by_day)
    return combine_models(build_charge_data(src, as_of, by_day=by_day), receipt_data)


def build_itemized_mart(
    src: Sources, as_of: date | None = None, labels: Collection[str] = ()
) -> DataFrame:
    """Build the mart with ``build_itemized_charges`` instead of the charge model, for reports that aggregate it."""
    receipt_data = build_receipt_data(src, build_receipt_lines(src), labels)
    return combine_models(build_itemized_charges(src, as_of, labels), receipt_data)
