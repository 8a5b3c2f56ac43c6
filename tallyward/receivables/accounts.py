"""Patient accounts: ledgers, statements and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from tallyward.functions.flags import (
    is_patient_line,
    is_payment_receipt,
    paid_by_patient,
    has_patient_balance,
)
from tallyward.functions.money import cast_to_total_type, total
from tallyward.models.entities import bill_lines, bills, open_items, with_bill
from tallyward.models.patients import accounts
from tallyward.operators.running import running_sum
from tallyward.receivables.movements import build_bill_movements
from tallyward.session import resolve_output_folder
from tallyward.sources import Source, Sources, StoredTable, open_sources
from tallyward.sources.schemas import BILL_KEY, LINE_KEY


def patient_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's charges, write-offs and payments with a chronological running balance.

    Charges and write-offs use the bill's service date; payments use the receipt date.
    """
    src = open_sources(spark, source)
    dated_bills = bills(
        src, expr("patient_id is not null and service_from is not null")
    )
    order_columns = ["entry_date", "entry_type", "tran_id", "receipt_id"]
    entries = (
        with_bill(build_bill_movements(src), dated_bills)
        .withColumn("entry_date", coalesce("paid_on", "service_from"))
        .select("patient_id", *order_columns, "amount")
    )
    return running_sum(
        entries, ["patient_id"], order_columns, balance="amount"
    ).withColumn("balance", cast_to_total_type("balance"))


def patient_statements(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a statement for each patient with an amount due: balance, oldest open bill and last payment date."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/patient_statements"
    )
    table.replace(build_statements(open_sources(spark, source)))
    return table.read()


def build_statements(src: Sources) -> DataFrame:
    """Build patient statements from the open aging items on the patient lines of pending bill lines."""
    owed_per_bill = (
        open_items(src)
        .filter(is_patient_line())
        .groupBy(LINE_KEY)
        .agg(total("open_amount").alias("owed"))
        .join(bill_lines(src, has_patient_balance()), LINE_KEY)
        .groupBy(BILL_KEY)
        .agg(total("owed").alias("owed"))
    )
    balances = (
        owed_per_bill.join(bills(src), BILL_KEY)
        .groupBy("patient_id")
        .agg(
            total("owed").alias("balance_due"),
            count("*").alias("open_bills"),
            F.min("service_from").alias("oldest_service"),
        )
    )
    last_payments = (
        src["receipt_detail"]
        .filter(paid_by_patient() & is_payment_receipt() & (col("amount") > 0))
        .groupBy("patient_id")
        .agg(F.max("receipt_date").alias("last_payment"))
    )
    patients = accounts(src).select("patient_id", "patient")
    return patients.join(balances, "patient_id").join(
        last_payments, "patient_id", "left"
    )


def patient_refunds_due(spark: SparkSession, source: Source) -> DataFrame:
    """Return the refund due to each patient whose overpayments exceed their outstanding balance."""
    src = open_sources(spark, source)
    has_credit = col("pat_open_credit") > 0
    credit = total("pat_open_credit", has_credit)
    owed = total("pat_balance", has_patient_balance())
    refunds = (
        with_bill(bill_lines(src, has_credit | has_patient_balance()), bills(src))
        .groupBy("patient_id")
        .agg(
            count_if(has_credit).alias("credit_lines"),
            credit.alias("open_credit"),
            owed.alias("owed"),
            cast_to_total_type(credit - owed).alias("refund_due"),
        )
        .filter("refund_due > 0")
    )
    return accounts(src).select("patient_id", "patient_no").join(refunds, "patient_id")
