"""Build one model, publish it as a temporary view of the same name and run its declared tests.

Test failures are only logged as warnings; no rows are dropped and the model is still returned.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.models.charges import build_charge_data
from tallyward.models.lines import build_billing_lines
from tallyward.models.mart import build_final_bill
from tallyward.models.receipts import (
    build_receipt_data,
    build_receipt_lines,
    find_malformed_applications,
)
from tallyward.plans.declarations import EXPECTATIONS, with_models
from tallyward.plans.expectations import run_expectations
from tallyward.sources import Source, Sources, open_sources

log = logging.getLogger(__name__)


def billing_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Publish bill lines with their bill, procedure, creators, allowed fee and position in bill, visit and history."""
    src = open_sources(spark, source)
    return _publish("billing_lines", build_billing_lines(src), src)


def receipt_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Publish every receipt row as delivered, and test for null or duplicate receipt_id values."""
    src = open_sources(spark, source)
    return _publish("receipt_lines", build_receipt_lines(src), src)


def charge_data(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Publish the charge model: counts, charges, write-offs, aged balances and net revenue under 25 labels."""
    src = open_sources(spark, source)
    return _publish("charge_data", build_charge_data(src, as_of), src)


def receipt_data(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the receipt model: revenue, refunds, overpayments, unapplied payments and adjustments under 25 labels."""
    src = open_sources(spark, source)
    if malformed_count := _publish(
        "unreadable_op_types", find_malformed_applications(src), src
    ).count():
        log.warning(
            "%d applications have an op_type that is no integer; see the view unreadable_op_types",
            malformed_count,
        )
    return _publish(
        "receipt_data", build_receipt_data(src, build_receipt_lines(src)), src
    )


def final_bill(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Publish the data mart, which combines the charge and receipt models in one 50-column table."""
    src = open_sources(spark, source)
    return _publish("final_bill", build_final_bill(src, as_of), src)


def _publish(view_name: str, df: DataFrame, src: Sources) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    run_expectations(EXPECTATIONS, {view_name: df}, with_models(src))
    return df
