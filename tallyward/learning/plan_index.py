"""Plan payment rates adjusted for procedure mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from tallyward.functions.columns import sums
from tallyward.functions.flags import is_settled
from tallyward.functions.money import safe_divide
from tallyward.models.entities import build_coded_lines, payer_lines
from tallyward.operators.factors import fit_row_factors
from tallyward.session import checkpoint
from tallyward.sources import Source, open_sources
from tallyward.sources.schemas import FIRST_INSURER_LINE, LINE_KEY


def plan_payment_index(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Compute each plan's payment rate on settled charges, both raw and adjusted for procedure mix.

    The model is payment = charge * plan factor * procedure factor. Fitting needs only the sums per plan and
    procedure, so the lines are scanned once.
    """
    src = open_sources(spark, source)
    settled_df = build_coded_lines(
        src, is_settled() & expr("amount > 0 and total_ins_paid >= 0")
    )
    primary_insurers_df = payer_lines(
        src, (col("line_id") == FIRST_INSURER_LINE) & isnotnull("insurance_id")
    )
    totals_df = checkpoint(
        settled_df.filter("lookup_code is not null")
        .join(primary_insurers_df, LINE_KEY)
        .groupBy("insurance_id", "lookup_code")
        .agg(count("*").alias("line_count"), *sums("amount", "total_ins_paid"))
    )
    factors_df = fit_row_factors(
        totals_df, "insurance_id", "lookup_code", "amount", "total_ins_paid", iterations
    )
    return (
        totals_df.groupBy("insurance_id")
        .agg(
            *sums("line_count"),
            safe_divide(F.sum("total_ins_paid"), F.sum("amount")).alias("raw_rate")
        )
        .join(factors_df.withColumnRenamed("factor", "adjusted_rate"), "insurance_id")
    )
