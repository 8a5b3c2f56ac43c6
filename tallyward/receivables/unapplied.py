"""Propose allocations of unapplied patient payments to open bills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.functions.flags import is_patient_line, paid_by_patient
from tallyward.functions.money import total
from tallyward.models.entities import bills, open_items
from tallyward.models.payments import get_unapplied_payments
from tallyward.operators.allocation import allocate_oldest_first
from tallyward.operators.screens import apply_bloom_filter
from tallyward.sources import Source, open_sources
from tallyward.sources.schemas import BILL_KEY


def unapplied_cash_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Propose a FIFO allocation of each patient's unapplied cash: oldest payment to oldest open bill."""
    src = open_sources(spark, source)
    credits = (
        get_unapplied_payments(src, paid_by_patient())
        .filter("patient_id is not null")
        .selectExpr(
            "patient_id", "receipt_id", "receipt_date as day", "credit as amount"
        )
    )
    open_patient_items = open_items(src).filter(is_patient_line())
    headers = apply_bloom_filter(src["billing_header"], open_patient_items, BILL_KEY)
    filtered_src = src.with_tables(
        billing_header=headers.repartition(src.tasks_for("billing_aging"), *BILL_KEY)
    )
    bill_balances = (
        open_patient_items.groupBy(BILL_KEY)
        .agg(total("open_amount").alias("amount"))
        .join(bills(filtered_src, col("patient_id").isNotNull()), BILL_KEY)
        .withColumnRenamed("service_from", "day")
    )
    return allocate_oldest_first(
        credits, bill_balances, ["patient_id"], ["receipt_id"], BILL_KEY
    )
