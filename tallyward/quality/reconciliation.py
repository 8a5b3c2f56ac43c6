"""Reconciliation jobs that report discrepancies between totals stored in two places."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from tallyward.functions.flags import (
    is_insurer_line,
    is_patient_line,
    has_patient_balance,
)
from tallyward.functions.money import cast_to_total_type, coalesce_zero, total
from tallyward.models.entities import (
    bill_lines,
    sum_billed_amounts,
    bills,
    open_items,
    payer_lines,
)
from tallyward.models.mart import build_itemized_mart
from tallyward.models.payments import applications
from tallyward.operators.joins import union_by_name
from tallyward.sources import Source, Sources, open_sources
from tallyward.sources.schemas import BILL_KEY, LINE_KEY


def bill_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find bills whose header total differs from the sum of their lines, or that have no header or no lines."""
    src = open_sources(spark, source)
    difference = cast_to_total_type(
        coalesce_zero("total_amt") - coalesce_zero("billed")
    )
    status = (
        when(col("bill_copies").isNull(), "no_header")
        .when(col("line_count").isNull(), "no_lines")
        .when(difference != 0, "differs")
    )
    return (
        bills(src)
        .join(sum_billed_amounts(src), BILL_KEY, "full")
        .select(
            "tran_id",
            cast_to_total_type(coalesce_zero("total_amt")).alias("header_total"),
            coalesce_zero("line_count").alias("line_count"),
            coalesce_zero("billed").alias("line_total"),
            difference.alias("difference"),
            status.alias("status"),
        )
        .filter("status is not null")
    )


def receipt_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find receipts that are missing or whose latest amount differs from the applied plus unapplied amounts."""
    src = open_sources(spark, source)
    latest_receipts = (
        src["receipt_detail"]
        .filter("receipt_id is not null")
        .groupBy("receipt_id")
        .agg(F.max(struct("created_date", "amount", "unapply_amount")).alias("latest"))
    )
    applied_totals = (
        applications(src).groupBy("receipt_id").agg(total("amount").alias("applied"))
    )
    amounts = {
        "received": coalesce_zero("latest.amount"),
        "applied": coalesce_zero("applied"),
        "unapplied": coalesce_zero("latest.unapply_amount"),
    }
    difference = amounts["received"] - amounts["applied"] - amounts["unapplied"]
    status = (
        when(col("latest").isNull(), "no_receipt")
        .when(difference < 0, "overapplied")
        .when(difference > 0, "unaccounted")
    )
    return (
        latest_receipts.join(applied_totals, "receipt_id", "full")
        .select(
            "receipt_id",
            *(cast_to_total_type(value).alias(name) for name, value in amounts.items()),
            cast_to_total_type(difference).alias("difference"),
            status.alias("status"),
        )
        .filter("status is not null")
    )


def line_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find bill lines whose stored payment or write-off totals differ from their applications and payer lines."""
    src = open_sources(spark, source)

    def sum_by_payer_type(df: DataFrame, amount_column: str, measure: str) -> DataFrame:
        return df.groupBy(LINE_KEY).agg(
            total(amount_column, is_insurer_line()).alias(f"ins_{measure}"),
            total(amount_column, is_patient_line()).alias(f"patient_{measure}"),
        )

    measures = ["ins_paid", "patient_paid", "ins_writeoff", "patient_writeoff"]
    return (
        bill_lines(src)
        .join(sum_by_payer_type(applications(src), "amount", "paid"), LINE_KEY, "left")
        .join(
            sum_by_payer_type(
                payer_lines(src, col("adjusted_amt") != 0), "adjusted_amt", "writeoff"
            ),
            LINE_KEY,
            "left",
        )
        .select(
            *LINE_KEY,
            *(
                cast_to_total_type(
                    coalesce_zero(f"total_{name}") - coalesce_zero(name)
                ).alias(f"{name}_diff")
                for name in measures
            ),
        )
        .filter(" or ".join(f"{name}_diff <> 0" for name in measures))
    )


def patient_balance_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find pending lines whose patient balance differs from the sum of the patient's open aging items.

    The mart and the statements use the aging items, so a positive ``difference`` is never billed.
    """
    src = open_sources(spark, source)
    aged_balances = (
        open_items(src)
        .filter(is_patient_line())
        .groupBy(LINE_KEY)
        .agg(count("*").alias("open_items"), total("open_amount").alias("aged_balance"))
    )
    return (
        bill_lines(src, has_patient_balance())
        .select(*LINE_KEY, "pat_balance")
        .join(aged_balances, LINE_KEY, "left")
        .fillna(0, ["open_items", "aged_balance"])
        .withColumn(
            "difference", cast_to_total_type(expr("pat_balance - aged_balance"))
        )
        .filter("difference <> 0")
    )


def mart_control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compare four mart control totals with the deduplicated sources to measure what its joins drop or duplicate."""
    src = open_sources(spark, source)
    return reconcile_control_totals(build_itemized_mart(src), src)


def reconcile_control_totals(mart: DataFrame, src: Sources) -> DataFrame:
    """Reconcile the control totals of a mart (a view or a stored table) against its sources."""

    def sum_and_unpivot(df: DataFrame, value_column: str, **measures: str) -> DataFrame:
        sums = df.agg(
            *(
                total(expr(expression)).alias(name)
                for name, expression in measures.items()
            )
        )
        return sums.unpivot([], list(measures), "measure", value_column)

    control_totals = [
        sum_and_unpivot(
            mart,
            "mart_total",
            charges="coalesce(charges, 0) + coalesce(adjustment_plus, 0)",
            write_off="coalesce(pat_write_off, 0) + coalesce(ins_write_off, 0)",
            gross_revenue="gross_revenue",
            refund="refund",
        ),
        sum_and_unpivot(bill_lines(src), "source_total", charges="amount"),
        sum_and_unpivot(
            payer_lines(src, col("adjusted_amt") != 0),
            "source_total",
            write_off="adjusted_amt",
        ),
        sum_and_unpivot(
            src["receipt_detail"].distinct(),
            "source_total",
            gross_revenue="amount",
            refund="refund_amount",
        ),
    ]
    difference = total("mart_total") - total("source_total")
    return (
        union_by_name(control_totals)
        .groupBy("measure")
        .agg(
            total("mart_total").alias("mart_total"),
            total("source_total").alias("source_total"),
            cast_to_total_type(difference).alias("difference"),
            (difference == 0).alias("balanced"),
        )
    )
