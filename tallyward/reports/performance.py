"""Reports that compare offices, providers, procedures and referrers. Null measures are treated as 0.

Each report is a function of the mart or the charge model, so it can run on either a stored table or a view.
Ranks and shares are computed after aggregation, over one row per provider or procedure.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, rank, row_number, year

from tallyward.functions.dates import month_index, month_start
from tallyward.functions.money import coalesce_zero, safe_divide, sum_columns
from tallyward.models.charges import build_itemized_charges
from tallyward.models.layout import COUNT_COLUMNS
from tallyward.models.mart import build_itemized_mart
from tallyward.operators.subtotals import aggregate_with_subtotals
from tallyward.sources import Source, open_sources


def office_month_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Report activity, amounts and collection rates per office and month, with office subtotals and a grand total."""
    return summarize_offices(build_itemized_mart(open_sources(spark, source)))


def summarize_offices(mart: DataFrame) -> DataFrame:
    """Roll up the mart by office and month. ``level`` is 0 for a month, 1 for an office and 2 for the grand total."""
    sum_exprs = [
        *(coalesce_zero(F.sum(name)).alias(name) for name in COUNT_COLUMNS),
        *sum_columns(
            "charges",
            "gross_revenue",
            "refund",
            "total_write_off",
            "total_net_revenue",
            "total_balance_due",
        ),
    ]
    monthly = mart.groupBy("office_id", month_start("actual_date").alias("month")).agg(
        *sum_exprs
    )
    return aggregate_with_subtotals(
        monthly, {0: ["office_id", "month"], 1: ["office_id"], 2: []}, *sum_exprs
    ).withColumns(
        {
            "gross_collection_rate": safe_divide("total_net_revenue", "charges"),
            "net_collection_rate": safe_divide(
                "total_net_revenue", expr("charges - total_write_off")
            ),
        }
    )


def provider_productivity(spark: SparkSession, source: Source) -> DataFrame:
    """Report each performing provider's monthly productivity, with office rank and prior-month charges."""
    return rank_providers(
        build_itemized_charges(
            open_sources(spark, source), labels=["performing_provider"]
        )
    )


def rank_providers(charges: DataFrame) -> DataFrame:
    """Rank providers by charges within each office and month. Ties share a rank.

    ``prior_charges`` is null unless the provider worked at the same office in the preceding month.
    """
    rank_window = Window.partitionBy("office_id", "month").orderBy(desc("charges"))
    prior_month_window = (
        Window.partitionBy("office_id", "perf_doctor_id")
        .orderBy(month_index("month"))
        .rangeBetween(-1, -1)
    )
    return (
        charges.filter(
            "actual_date is not null and office_id is not null and perf_doctor_id is not null"
        )
        .groupBy(
            month_start("actual_date").alias("month"),
            "office_id",
            "perf_doctor_id",
            "performing_provider",
        )
        .agg(
            F.sum("patient_visit_count").alias("patient_visit_count"),
            *sum_columns("cpt_count", "charges", "total_net_revenue"),
        )
        .withColumn("office_rank", rank().over(rank_window).cast("bigint"))
        .withColumn("prior_charges", F.max("charges").over(prior_month_window))
    )


def top_procedures(spark: SparkSession, source: Source, top_n: int = 10) -> DataFrame:
    """Report the procedures with the highest charges per office and year, with their share of its total charges."""
    return rank_procedures(build_itemized_charges(open_sources(spark, source)), top_n)


def rank_procedures(charges: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` procedures by charges per office and year, breaking ties by ascending procedure code."""
    office_year_window = Window.partitionBy("office_id", "year")
    measures = ["cpt_count", "charges", "total_net_revenue"]
    return (
        charges.filter(
            "office_id is not null and actual_date is not null and billing_id is not null"
        )
        .groupBy("office_id", year("actual_date").alias("year"), "billing_id")
        .agg(*sum_columns(*measures))
        .select(
            "office_id",
            "year",
            row_number()
            .over(office_year_window.orderBy(desc("charges"), "billing_id"))
            .alias("position"),
            "billing_id",
            *measures,
            safe_divide("charges", F.sum("charges").over(office_year_window)).alias(
                "charge_share"
            ),
        )
        .filter(col("position") <= top_n)
    )


def referral_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue by referrer and patient type, with subtotals for each and a grand total."""
    return summarize_referrals(
        build_itemized_charges(
            open_sources(spark, source), labels=["ref_party_id", "patient_type"]
        )
    )


def summarize_referrals(charges: DataFrame) -> DataFrame:
    """Aggregate revenue and patient counts over all grouping sets of referrer and patient type.

    Each patient has one referrer and one type, so patient counts are additive and no level needs a distinct count.
    """
    dimensions = ["ref_party_id", "patient_type"]
    grouping_sets = {
        "both": dimensions,
        "referrer": ["ref_party_id"],
        "type": ["patient_type"],
        "all": [],
    }
    sum_exprs = sum_columns("charges", "total_write_off", "total_net_revenue")
    per_patient = charges.groupBy("patient_id", *dimensions).agg(*sum_exprs)
    summary = aggregate_with_subtotals(
        per_patient, grouping_sets, count("patient_id").alias("patients"), *sum_exprs
    )
    return summary.withColumn(
        "revenue_per_patient", safe_divide("total_net_revenue", "patients")
    )
