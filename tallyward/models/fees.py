"""Fee schedule lookups by procedure and effective date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, date_add, date_sub, expr

from tallyward.models.entities import bills, with_bill
from tallyward.operators.intervals import split_overlapping_periods, join_period
from tallyward.sources import Sources

FEE_KEY = ["fee_schedule_id", "lookup_code"]


def fees(src: Sources) -> DataFrame:
    """Return deduplicated fees, with the source row count as ``fee_copies``.

    The from_date and to_date bounds are exclusive; ``first_day`` and ``last_day`` are their inclusive equivalents.
    """
    schedule = (
        src["fee_schedule"]
        .withColumnRenamed("cpt_code", "lookup_code")
        .filter("lookup_code is not null")
    )
    return (
        schedule.repartition(*FEE_KEY)
        .groupBy(schedule.columns)
        .agg(count("*").alias("fee_copies"))
        .withColumns(
            {"first_day": date_add("from_date", 1), "last_day": date_sub("to_date", 1)}
        )
        .drop("sr_id")
    )


def build_fee_calendar(src: Sources) -> DataFrame:
    """Split the fee schedules into non-overlapping date ranges and aggregate the fees in effect in each.

    ``fee_matches`` counts distinct fees; ``fee_copies`` and ``fee_total`` include duplicate source rows.
    ``fees`` lists each distinct fee's ``allowed_amt`` and ``fee_copies``.
    """
    return split_overlapping_periods(
        fees(src),
        FEE_KEY,
        count("*").alias("fee_matches"),
        F.min("approved_amt").alias("allowed_min"),
        F.max("approved_amt").alias("allowed_max"),
        F.sum("fee_copies").alias("fee_copies"),
        F.sum(expr("approved_amt * fee_copies")).alias("fee_total"),
        expr(
            "sort_array(collect_list(struct(approved_amt as allowed_amt, fee_copies))) as fees"
        ),
    )


def with_fee(
    lines: DataFrame, src: Sources, periods: DataFrame, how: str = "left"
) -> DataFrame:
    """Join lines, which must include their bill columns, to the fee periods in effect on ``lookup_date``.

    The lookup date is the line's service date, falling back to the bill's, regardless of the line's reporting date.
    """
    dated_lines = lines.withColumn(
        "lookup_date", coalesce("service_date", "service_from")
    )
    return join_period(
        dated_lines, src.lookup("fee_schedule", periods), FEE_KEY, "lookup_date", how
    )


def with_price(lines: DataFrame, src: Sources) -> DataFrame:
    """Join coded lines to their bill and fee calendar period, if any. Lines without a bill are dropped."""
    return with_fee(with_bill(lines, bills(src)), src, build_fee_calendar(src))
