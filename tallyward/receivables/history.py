"""Receivables history: month-end snapshots, roll-forwards and collection curves."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    last_day,
    lead,
    lit,
    sequence,
    when,
)

from tallyward.functions.columns import alias_columns
from tallyward.functions.dates import (
    age_buckets,
    month_start,
    calendar_months_between,
    utc_today,
)
from tallyward.functions.money import (
    cast_to_total_type,
    safe_divide,
    total,
    sum_columns,
)
from tallyward.models.entities import sum_billed_amounts, bills, with_bill
from tallyward.models.payments import sum_bill_payments
from tallyward.operators.joins import union_by_name
from tallyward.receivables.movements import build_bill_movements
from tallyward.sources import Source, open_sources
from tallyward.sources.schemas import BILL_KEY


def month_end_receivables(
    spark: SparkSession,
    source: Source,
    first_month: date,
    last_month: date | None = None,
) -> DataFrame:
    """Return each office's open bill count and aged balance as of every month end in the period.

    Balances are computed only for months with a movement, then forward-filled while positive,
    so a settled bill generates no rows in later months.
    """
    src = open_sources(spark, source)
    start_month = lit(first_month)
    last_month_offset = calendar_months_between(
        start_month, lit(last_month or utc_today())
    )
    bill_window = Window.partitionBy(BILL_KEY).orderBy("month")
    open_intervals = (
        build_bill_movements(src)
        .withColumn(
            "month", greatest(calendar_months_between(start_month, "paid_on"), lit(0))
        )
        .filter(col("month") <= last_month_offset)
        .groupBy(*BILL_KEY, "month")
        .agg(*sum_columns("amount"))
        .withColumns(
            {
                "balance": F.sum("amount").over(bill_window),
                "through": coalesce(
                    lead("month").over(bill_window) - 1, last_month_offset
                ),
            }
        )
        .filter("balance > 0")
    )
    month_end_balances = (
        open_intervals.join(bills(src, col("service_from").isNotNull()), BILL_KEY)
        .withColumn(
            "month",
            greatest("month", calendar_months_between(start_month, "service_from")),
        )
        .filter("month <= through")
        .withColumn("month", explode(sequence("month", "through")))
        .withColumn("month_end", last_day(add_months(start_month, "month")))
    )
    buckets = age_buckets(datediff("month_end", "service_from"))
    return month_end_balances.groupBy("month_end", "office_id").agg(
        count("*").alias("open_bills"),
        *sum_columns("balance"),
        *(
            total("balance", condition).alias(name)
            for name, condition in buckets.items()
        ),
    )


def receivables_roll_forward(spark: SparkSession, source: Source) -> DataFrame:
    """Return opening balance, charges, write-offs, payments and closing balance per office and month with activity.

    Entries are dated as in the patient ledger and attributed to their bill's office. Credit balances are netted.
    """
    src = open_sources(spark, source)
    entry_type = col("entry_type")
    amount = col("amount")
    closing_balance = F.sum("amount").over(
        Window.partitionBy("office_id").orderBy("month")
    )
    movement_totals = {
        "charges": total(amount, entry_type == "charge"),
        "write_offs": total(-amount, entry_type == "write_off"),
        "payments": total(-amount, entry_type == "payment"),
    }
    return (
        with_bill(build_bill_movements(src), bills(src, isnotnull("service_from")))
        .groupBy(
            "office_id", month_start(coalesce("paid_on", "service_from")).alias("month")
        )
        .agg(*sum_columns("amount"), *alias_columns(movement_totals))
        .withColumns(
            {
                "opening_balance": cast_to_total_type(closing_balance - amount),
                "closing_balance": cast_to_total_type(closing_balance),
            }
        )
        .select(
            "office_id", "month", "opening_balance", *movement_totals, "closing_balance"
        )
    )


def collection_curve(
    spark: SparkSession, source: Source, last_month: date | None = None
) -> DataFrame:
    """Return the amount and share of each service month's charges collected after 0, 1, 2, ... months."""
    src = open_sources(spark, source)
    end_date = last_day(lit(last_month or utc_today()))
    cohorts = bills(src, col("service_from") <= end_date).withColumn(
        "service_month", month_start("service_from")
    )
    payments = sum_bill_payments(src, money_only=True).filter(
        col("paid_on") <= end_date
    )
    cohort_payments = with_bill(payments, cohorts)
    payment_lag = greatest(calendar_months_between("service_month", "paid_on"), lit(0))
    cohort_lag_totals = (
        union_by_name(
            [cohorts.join(sum_billed_amounts(src), BILL_KEY, "left"), cohort_payments]
        )
        .groupBy("service_month", payment_lag.alias("paid_after"))
        .agg(*sum_columns("billed", "paid"))
    )
    # The data is already aggregated to one row per cohort and lag, so exploding it by month is cheap.
    return (
        cohort_lag_totals.withColumn(
            "lag_months",
            explode(
                sequence(lit(0), calendar_months_between("service_month", end_date))
            ),
        )
        .groupBy("service_month", "lag_months")
        .agg(
            *sum_columns("billed"),
            total("paid", expr("paid_after = lag_months")).alias("collected"),
            total("paid", expr("paid_after <= lag_months")).alias("cumulative"),
        )
        .withColumn(
            "collected_share",
            when(col("billed") > 0, safe_divide("cumulative", "billed")),
        )
    )
