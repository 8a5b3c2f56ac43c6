"""Year-end close for 2024: date-dependent jobs with fixed dates so that runs are reproducible.

Elsewhere, dates are parameters and the as-of date defaults to today.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyward.learning import cash, claims
from tallyward.models import charges
from tallyward.operators.joins import union_by_name
from tallyward.plans import reaging, restatements, runs, tables, views
from tallyward.plans.deployment import TABLE, VIEW, Deployment, deploy_models
from tallyward.pricing import schedules
from tallyward.receivables import history, insurers
from tallyward.reports import payers
from tallyward.session import new_job_folder, resolve_output_folder
from tallyward.sources import Source, open_sources

BOOKS_OPENED = date(2023, 1, 1)
SECOND_HALF_YEAR = date(2024, 7, 1)
NOVEMBER_CLOSE = date(2024, 12, 1)
LAST_FOUR_WEEKS = date(2024, 12, 4)
FEE_REVIEW_DAY = date(2024, 12, 15)
CLOSING_DAY = date(2024, 12, 31)
AUDIT_DAY = date(2025, 2, 14)

# Materialize the staging models during reconciliation, then the mart and its upstream billing lines.
DEPLOYMENTS = (
    Deployment(layers={"staging": TABLE}, models={"receipt_lines": VIEW}),
    Deployment(layers={"marts": TABLE}, models={"billing_lines": TABLE}),
)


def charge_data(spark: SparkSession, source: Source) -> DataFrame:
    """Return the charge model, aged as of the closing date."""
    return views.charge_data(spark, source, as_of=CLOSING_DAY)


def final_bill(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billing mart, aged as of the closing date."""
    return views.final_bill(spark, source, as_of=CLOSING_DAY)


def model_run(spark: SparkSession, source: Source) -> DataFrame:
    """Publish all models as of the closing date."""
    return runs.model_run(spark, source, as_of=CLOSING_DAY)


def model_build(spark: SparkSession, source: Source) -> DataFrame:
    """Publish and test the models as of the closing date."""
    return runs.model_build(spark, source, as_of=CLOSING_DAY)


def final_bill_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Materialize the billing mart as of the closing date."""
    return tables.final_bill_table(spark, source, output, as_of=CLOSING_DAY)


def model_tables_resume(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Materialize the two line models as of the closing date, then resume the run to build the rest."""
    output_dir = output or new_job_folder(spark, "model_tables")
    tables.model_tables(
        spark, source, output_dir, as_of=CLOSING_DAY, stop_after="receipt_lines"
    )
    return tables.model_tables(spark, source, output_dir, as_of=CLOSING_DAY)


def model_deploy(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run both deployments as of the closing date and report what the model names resolve to after each."""
    sources = open_sources(spark, source)
    output_dir = resolve_output_folder(spark, output)
    return union_by_name(
        deploy_models(sources, deployment, output_dir, CLOSING_DAY)
        .select(lit(run).alias("run"), "*")
        .drop("location")
        for run, deployment in enumerate(DEPLOYMENTS, start=1)
    )


def final_bill_reaging(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Materialize the billing mart as of the closing date, then re-age it as of the audit date."""
    output_dir = output or new_job_folder(spark, "final_bill_reaging")
    tables.store_mart(open_sources(spark, source), output_dir, CLOSING_DAY)
    return reaging.final_bill_reaging(spark, output_dir, AUDIT_DAY)


def closed_month_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Return post-close changes to the months through November."""
    return restatements.closed_month_restatements(
        spark, source, cutoff=NOVEMBER_CLOSE, as_of=CLOSING_DAY
    )


def receivable_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outstanding balance per bill, aged as of the closing date."""
    return charges.receivable_aging(spark, source, as_of=CLOSING_DAY)


def carrier_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outstanding balance per carrier and plan, aged as of the closing date."""
    return payers.carrier_aging(spark, source, as_of=CLOSING_DAY)


def days_in_receivables(spark: SparkSession, source: Source) -> DataFrame:
    """Compute days in accounts receivable as of the closing date."""
    return payers.days_in_receivables(spark, source, as_of=CLOSING_DAY)


def collection_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Return insurer balances that are overdue as of the closing date."""
    return insurers.collection_worklist(spark, source, as_of=CLOSING_DAY)


def month_end_receivables(spark: SparkSession, source: Source) -> DataFrame:
    """Return aged receivables at every month end since the books were opened."""
    return history.month_end_receivables(
        spark, source, first_month=BOOKS_OPENED, last_month=CLOSING_DAY
    )


def collection_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Report how quickly each month's charges were collected, through the closing date."""
    return history.collection_curve(spark, source, last_month=CLOSING_DAY)


def fee_repricing(spark: SparkSession, source: Source) -> DataFrame:
    """Reprice historical billing lines using the fees in effect on the fee review date."""
    return schedules.fee_repricing(spark, source, day=FEE_REVIEW_DAY)


def denial_risk(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict denial risk for claims in the second half of the year."""
    return claims.denial_risk(spark, source, SECOND_HALF_YEAR, output)


def expected_insurer_payment(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict insurer payments for claims in the second half of the year."""
    return claims.expected_insurer_payment(spark, source, SECOND_HALF_YEAR, output)


def cash_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return forecast and actual cash receipts for the last four weeks of the year."""
    return cash.cash_forecast(spark, source, first_day=LAST_FOUR_WEEKS)
