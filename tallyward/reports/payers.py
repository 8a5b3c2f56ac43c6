"""Reports on charges, receipts and receivables by payer. Null measures are treated as 0.

Each report is a function of the mart or the charge model, so it can run on either a stored table or a view.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when

from tallyward.functions.dates import AGE_BUCKETS, age_in_days, month_start
from tallyward.functions.flags import has_insurer_balance, has_patient_balance
from tallyward.functions.money import safe_divide, total, sum_columns
from tallyward.models.charges import build_itemized_charges
from tallyward.models.layout import PAYER_LABELS
from tallyward.models.mart import build_itemized_mart
from tallyward.sources import Source, open_sources


def carrier_aging(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Report aged receivables by carrier and plan, with the share that is over 90 days old."""
    src = open_sources(spark, source)
    open_lines = src["billing_detail"].filter(
        has_patient_balance() | has_insurer_balance()
    )
    return summarize_aging_by_payer(
        build_itemized_charges(
            src.with_tables(billing_detail=open_lines), as_of, PAYER_LABELS
        )
    )


def summarize_aging_by_payer(charges: DataFrame) -> DataFrame:
    """Sum the aging buckets for each payer with a positive total balance.

    The buckets and ``undated`` add up to the total.
    """
    return (
        charges.filter("total_balance_due <> 0")
        .groupBy(PAYER_LABELS)
        .agg(
            *sum_columns(*AGE_BUCKETS),
            total("total_balance_due", col("actual_date").isNull()).alias("undated"),
            *sum_columns("total_balance_due"),
            count_distinct(when(col("total_balance_due") > 0, col("bill_no"))).alias(
                "open_bills"
            ),
        )
        .filter("total_balance_due > 0")
        .withColumn("over_90_share", safe_divide("ar_90", "total_balance_due"))
    )


def payer_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Report each carrier's monthly share of charges and receipts."""
    return compute_carrier_shares(
        build_itemized_mart(open_sources(spark, source), labels=PAYER_LABELS)
    )


def compute_carrier_shares(mart: DataFrame) -> DataFrame:
    """Compute monthly shares per carrier, excluding undated rows. A month's non-null shares add up to 1."""
    month_window = Window.partitionBy("month")
    return (
        mart.filter("actual_date is not null")
        .groupBy(
            month_start("actual_date").alias("month"), "carrier_id", "insurance_carrier"
        )
        .agg(*sum_columns("charges", "allowed_amount", "gross_revenue"))
        .withColumns(
            {
                "charge_share": safe_divide(
                    "charges", F.sum("charges").over(month_window)
                ),
                "receipt_share": safe_divide(
                    "gross_revenue", F.sum("gross_revenue").over(month_window)
                ),
            }
        )
    )


def days_in_receivables(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Report each office's days in receivables for patient, insurer and total balances."""
    return compute_days_outstanding(
        build_itemized_charges(open_sources(spark, source)), as_of
    )


def compute_days_outstanding(
    charges: DataFrame, as_of: date | None = None, lookback_days: int = 90
) -> DataFrame:
    """Divide each office's balances by its average daily charges over the ``lookback_days`` through ``as_of``.

    Days outstanding are null unless the total charges for that period are positive.
    """
    is_recent = age_in_days("actual_date", as_of).between(0, lookback_days - 1)
    avg_daily_charges = when(
        col("recent_charges") > 0, col("recent_charges").cast("double") / lookback_days
    )
    return (
        charges.groupBy("office_id")
        .agg(
            *sum_columns("pat_balance_due", "ins_balance_due"),
            total("charges", is_recent).alias("recent_charges"),
        )
        .withColumns(
            {
                "patient_days": safe_divide("pat_balance_due", avg_daily_charges),
                "insurer_days": safe_divide("ins_balance_due", avg_daily_charges),
                "total_days": safe_divide(
                    expr("pat_balance_due + ins_balance_due"), avg_daily_charges
                ),
            }
        )
    )
