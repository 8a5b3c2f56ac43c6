"""Insurer collections: the largest overdue balances and days-to-payment statistics."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, expr, min_by, row_number

from tallyward.functions.dates import age_in_days
from tallyward.functions.flags import has_insurer_balance, is_insurer_line
from tallyward.functions.money import safe_divide, total
from tallyward.models.entities import bill_lines, bills, payer_lines, with_bill
from tallyward.models.payments import applications, with_payment_date
from tallyward.operators.joins import join_parent
from tallyward.operators.quantiles import MEDIAN, quantile
from tallyward.sources import Source, Sources, open_sources
from tallyward.sources.schemas import LINE_KEY, PAYER_KEY


def open_claims(src: Sources) -> DataFrame:
    """Return bill lines that have an open insurer balance, with the first payer line of the responsible policy."""
    insurer_lines = src["billing_subdetail"].filter(is_insurer_line())
    return (
        join_parent(
            insurer_lines,
            bill_lines(src, has_insurer_balance()),
            LINE_KEY,
            "inner",
            where="ins_srid = resp_party_id",
        )
        .groupBy(*LINE_KEY, "ins_balance")
        .agg(
            F.min("line_id").alias("line_id"),
            min_by("insurance_id", "line_id").alias("insurance_id"),
        )
    )


def collection_worklist(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    older_than_days: int = 90,
    top: int = 100,
) -> DataFrame:
    """Rank each office's largest overdue insurer balances, summing open lines by bill and plan.

    Spark keeps only the ``top`` rows per office in each task before shuffling them for the final ranking.
    """
    src = open_sources(spark, source)
    age = age_in_days("service_from", as_of)
    overdue_bills = bills(
        src, col("office_id").isNotNull() & (age > older_than_days)
    ).withColumn("age_days", age)
    balances = (
        open_claims(src)
        .groupBy("tran_id", "insurance_id")
        .agg(count("*").alias("open_lines"), total("ins_balance").alias("balance"))
    )
    priority_order = [desc("balance"), desc("age_days"), "tran_id", "insurance_id"]
    return (
        with_bill(balances, overdue_bills)
        .withColumn(
            "position",
            row_number().over(Window.partitionBy("office_id").orderBy(priority_order)),
        )
        .filter(col("position") <= top)
        .select(
            "office_id",
            "position",
            "tran_id",
            "insurance_id",
            "age_days",
            "open_lines",
            "balance",
        )
    )


def days_to_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, median and 90th percentile of days from service to first payment for each plan.

    Percentiles are exact. They are computed from a histogram of days to payment, which has few distinct values.
    """
    src = open_sources(spark, source)
    first_payments = (
        with_payment_date(
            applications(src).filter(is_insurer_line() & (col("amount") > 0)),
            src,
            money_only=True,
        )
        .groupBy(PAYER_KEY)
        .agg(F.min("paid_on").alias("paid_on"))
    )
    insurer_lines = payer_lines(
        src, is_insurer_line() & col("insurance_id").isNotNull()
    )
    claims = insurer_lines.join(first_payments, PAYER_KEY, "left")
    plan_window = Window.partitionBy("insurance_id")
    return (
        with_bill(claims, bills(src, col("service_from").isNotNull()))
        .groupBy("insurance_id", datediff("paid_on", "service_from").alias("wait"))
        .agg(count("*").alias("lines"), count("paid_on").alias("paid"))
        .withColumns(
            {
                "through": F.sum("paid").over(plan_window.orderBy("wait")),
                "size": F.sum("paid").over(plan_window),
            }
        )
        .groupBy("insurance_id")
        .agg(
            F.sum("lines").alias("payer_lines"),
            F.sum("paid").alias("paid_lines"),
            safe_divide(expr("sum(wait * paid)"), F.sum("paid")).alias("mean_days"),
            quantile("wait", MEDIAN, "through", "size").alias("median_days"),
            quantile("wait", Fraction(9, 10), "through", "size").alias("p90_days"),
        )
    )
