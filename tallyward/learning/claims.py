"""Line-level denial risk and expected insurer payment models, trained on settled lines with earlier service dates.

Both models use only features available at billing time: plans, procedure, amount, fee and entry delay.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    floor,
    grouping,
    isnotnull,
    least,
    log,
    min_by,
    percentile_approx,
    when,
)

from tallyward.functions.columns import ColumnLike
from tallyward.functions.dates import to_utc_date
from tallyward.functions.flags import is_settled
from tallyward.learning.scorecard import fit_scorecard, with_probability
from tallyward.models.entities import bills, build_coded_lines, with_bill
from tallyward.models.fees import build_fee_calendar, with_fee
from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint, resolve_output_folder
from tallyward.sources import Source, Sources, StoredTable, open_sources
from tallyward.sources.schemas import FIRST_INSURER_LINE, LINE_KEY, SECOND_INSURER_LINE

# A claim entered more than this many days after the service counts as filed late.
TIMELY_FILING_DAYS = 10

# Columns that define a rate class. Payment rates are fitted separately for each class.
RATE_CLASS = ["has_fee", "has_second_insurer"]

# Columns needed only for pricing.
PRICE_COLUMNS = ["fee_schedule_id", "service_date", "billing_qty"]


def denial_risk(
    spark: SparkSession, source: Source, score_from: date, output: str | None = None
) -> DataFrame:
    """Predict the denial risk for each insured line with a service date on or after ``score_from``.

    A line is denied if no insurer pays anything. The scorecard is trained on settled lines before that date and
    saved as ``denial_scorecard``.
    """
    claims_df = checkpoint(
        build_insured_lines(open_sources(spark, source)).drop(*PRICE_COLUMNS)
    )
    train_df, test_df = _train_test_split(claims_df, score_from)
    model_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/denial_scorecard"
    )
    model_table.replace(fit_denials(train_df), trained_before=score_from.isoformat())
    return score_denials(test_df, model_table.read()).select(
        *LINE_KEY, "risk", "denied"
    )


def expected_insurer_payment(
    spark: SparkSession, source: Source, score_from: date, output: str | None = None
) -> DataFrame:
    """Predict the final insurer payment total for each insured line with a service date on or after ``score_from``.

    Payment rates are fitted on settled lines before that date and saved as ``payment_rates``.
    """
    src = open_sources(spark, source)
    priced_df = with_allowed_amount(build_insured_lines(src), src)
    claims_df = checkpoint(
        priced_df.select(
            *LINE_KEY,
            *RATE_CLASS,
            "service_from",
            "insurance_id",
            "amount",
            "allowed",
            "actual",
        )
    )
    train_df, test_df = _train_test_split(claims_df, score_from)
    model_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/payment_rates"
    )
    model_table.replace(
        fit_payment_rates(train_df), trained_before=score_from.isoformat()
    )
    return predict_payments(test_df, model_table.read()).select(
        *LINE_KEY, "amount", "predicted", "actual"
    )


def build_insured_lines(src: Sources) -> DataFrame:
    """Return charged lines that have a primary insurer, with their features and, once settled, their labels.

    ``actual`` is the total paid by insurers.
    """
    insurers_df = (
        src["billing_subdetail"]
        .filter(col("line_id").isin(FIRST_INSURER_LINE, SECOND_INSURER_LINE))
        .groupBy(LINE_KEY)
        .agg(
            F.min("line_id").alias("line_id"),
            min_by("insurance_id", "line_id").alias("insurance_id"),
            (F.max("line_id") == SECOND_INSURER_LINE).alias("has_second_insurer"),
        )
        .filter(col("line_id") == FIRST_INSURER_LINE)
    )
    actual_paid = when(is_settled(), col("total_ins_paid"))
    return with_bill(
        build_coded_lines(src, col("amount") > 0).join(insurers_df, LINE_KEY),
        bills(src),
    ).select(
        *LINE_KEY,
        "service_from",
        "insurance_id",
        "has_second_insurer",
        "lookup_code",
        "amount",
        datediff(to_utc_date("bill_created_date"), "service_from").alias("entry_delay"),
        *PRICE_COLUMNS,
        actual_paid.alias("actual"),
        (actual_paid == 0).alias("denied"),
    )


def with_allowed_amount(lines_df: DataFrame, src: Sources) -> DataFrame:
    """Add ``has_fee`` and ``allowed`` (the lesser of charge and fee) to the output of ``build_insured_lines``."""
    fee = expr(
        "if(allowed_min > 0 and billing_qty > 0, double(allowed_min) * double(billing_qty), null)"
    )
    priced_df = with_fee(lines_df, src, build_fee_calendar(src))
    return priced_df.withColumns(
        {"has_fee": fee.isNotNull(), "allowed": least("amount", fee)}
    )


def fit_denials(settled_df: DataFrame) -> DataFrame:
    """Fit the denial scorecard on settled lines from ``build_insured_lines``."""
    return fit_scorecard(settled_df, _denial_features(), "denied")


def score_denials(lines_df: DataFrame, scorecard_df: DataFrame) -> DataFrame:
    """Add the denial probability as ``risk`` to the output of ``build_insured_lines``."""
    return with_probability(lines_df, scorecard_df, _denial_features(), "risk")


def fit_payment_rates(settled_df: DataFrame, min_lines: int = 5) -> DataFrame:
    """Compute the median paid-to-allowed ratio per rate class, both by plan and across all plans (``any_plan``).

    The median minimizes absolute error and is robust to occasional denials.
    """
    plan_keys = [*RATE_CLASS, "insurance_id"]
    return (
        settled_df.groupingSets([plan_keys, RATE_CLASS], *plan_keys)
        .agg(
            (grouping("insurance_id") == 1).alias("any_plan"),
            count("*").alias("line_count"),
            percentile_approx(col("actual") / col("allowed"), 0.5).alias("rate"),
        )
        .filter(col("any_plan") | (col("line_count") >= min_lines))
    )


def predict_payments(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add the ``predicted`` payment to priced lines. Plans with too little history fall back to the class rate."""
    plan_keys = [*RATE_CLASS, "insurance_id"]
    df = join_parent(
        df,
        rates_df.filter("not any_plan").selectExpr(*plan_keys, "rate as plan_rate"),
        plan_keys,
    )
    df = join_parent(
        df,
        rates_df.filter("any_plan").selectExpr(*RATE_CLASS, "rate as class_rate"),
        RATE_CLASS,
    )
    predicted = expr(
        "greatest(least(allowed * coalesce(plan_rate, class_rate, 0), amount), 0)"
    )
    return df.withColumn("predicted", predicted).drop("plan_rate", "class_rate")


def _denial_features() -> dict[str, ColumnLike]:
    return {
        "plan": "insurance_id",
        "procedure": "lookup_code",
        "second_insurer": "has_second_insurer",
        "filed_late": col("entry_delay") > TIMELY_FILING_DAYS,
        "amount_band": floor(log("amount")),
    }


def _train_test_split(
    claims_df: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split by service date into settled lines before ``cutoff`` and all lines on or after it."""
    service_date = col("service_from")
    return claims_df.filter(
        (service_date < cutoff) & isnotnull("actual")
    ), claims_df.filter(service_date >= cutoff)
