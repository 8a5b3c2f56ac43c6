"""Patient activity: active days, episodes of care and cohort retention.

Windows run over a patient's distinct days or months, so their size is bounded by the date range even for
an account with a large share of all bills.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, unix_date

from tallyward.functions.dates import month_start, calendar_months_between
from tallyward.functions.flags import is_adjustment_bill, paid_by_patient
from tallyward.functions.money import safe_divide, total
from tallyward.models.entities import sum_billed_amounts, bills
from tallyward.models.patients import accounts
from tallyward.operators.intervals import assign_session_numbers
from tallyward.operators.joins import join_parent
from tallyward.sources import Source, open_sources
from tallyward.sources.schemas import BILL_KEY


def patient_activity_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct patient, date and office with a service or a patient payment."""
    src = open_sources(spark, source)
    services = src["billing_header"].select("patient_id", "service_from", "office_id")
    payments = (
        src["receipt_detail"]
        .filter(paid_by_patient())
        .select("patient_id", "receipt_date", "office_id")
    )
    return (
        services.union(payments)
        .distinct()
        .toDF("patient_id", "activity_date", "office_id")
    )


def care_episodes(
    spark: SparkSession, source: Source, max_pause_days: int = 30
) -> DataFrame:
    """Summarize each patient's bills and charges by episode of care. A gap over ``max_pause_days`` ends an episode."""
    src = open_sources(spark, source)
    patient_day_key = ["patient_id", "service_from"]
    has_patient_and_date = expr("patient_id is not null and service_from is not null")
    epoch_day = unix_date("service_from")
    service_days = (
        src["billing_header"]
        .filter(has_patient_and_date)
        .select(patient_day_key)
        .distinct()
    )
    episode_days = assign_session_numbers(
        service_days, ["patient_id"], epoch_day, epoch_day, max_pause_days, "episode_no"
    )
    return (
        join_parent(
            bills(src, has_patient_and_date).join(
                sum_billed_amounts(src), BILL_KEY, "left"
            ),
            episode_days,
            patient_day_key,
            "inner",
        )
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("service_from").alias("first_day"),
            F.max("service_from").alias("last_day"),
            count("*").alias("bills"),
            count_distinct("ref_id").alias("visits"),
            total("billed").alias("amount"),
        )
    )


def patient_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Group known patients into cohorts by first service month and count those with a bill in each later month."""
    src = open_sources(spark, source)
    active_months = (
        src["billing_header"]
        .filter(col("service_from").isNotNull() & ~is_adjustment_bill())
        .select("patient_id", month_start("service_from").alias("month"))
        .distinct()
    )
    return (
        active_months.join(accounts(src), "patient_id")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("patient_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_later"),
        )
        .agg(count("*").alias("active_patients"))
        .withColumn(
            "cohort_size",
            F.max("active_patients").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month",
            "months_later",
            "cohort_size",
            "active_patients",
            safe_divide("active_patients", "cohort_size").alias("retention"),
        )
    )
