"""Jobs that compare bill lines against the fee schedules. Duplicate rows in any table are counted once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    unix_date,
    when,
)

from tallyward.functions.dates import utc_today
from tallyward.functions.flags import is_insurer_line, is_settled
from tallyward.functions.money import (
    cast_to_total_type,
    coalesce_zero,
    total,
    sum_columns,
)
from tallyward.models.entities import bills, build_coded_lines, with_bill
from tallyward.models.fees import (
    FEE_KEY,
    build_fee_calendar,
    fees,
    with_fee,
    with_price,
)
from tallyward.operators.intervals import assign_session_numbers
from tallyward.operators.joins import join_parent
from tallyward.sources import Source, open_sources
from tallyward.sources.schemas import LINE_KEY


def fee_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the effective fee for each bill line, reporting the reason when there is no unique match."""
    src = open_sources(spark, source)
    fee_keys = fees(src).select(FEE_KEY).distinct().withColumn("is_listed", lit(True))
    boundary_dates = (
        fees(src)
        .select(*FEE_KEY, explode(array("from_date", "to_date")).alias("lookup_date"))
        .distinct()
        .withColumn("on_boundary", lit(True))
    )
    outcome = (
        when(col("fee_matches") == 1, "matched")
        .when(col("fee_matches") > 1, "ambiguous")
        .when(col("is_listed").isNull(), "no_fee")
        .when(col("lookup_date").isNull(), "no_date")
        .when(col("on_boundary"), "boundary")
        .otherwise("outside")
    )
    lines = join_parent(
        with_price(build_coded_lines(src), src),
        src.lookup("fee_schedule", fee_keys),
        FEE_KEY,
    )
    lines = join_parent(
        lines, src.lookup("fee_schedule", boundary_dates), [*FEE_KEY, "lookup_date"]
    )
    return lines.select(
        *LINE_KEY,
        "lookup_code",
        "lookup_date",
        coalesce_zero("fee_matches").alias("fee_matches"),
        "allowed_min",
        "allowed_max",
        outcome.alias("outcome"),
    )


def fee_period_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find date ranges with overlapping fees, with the count and amount of bill lines they duplicate in the mart."""
    src = open_sources(spark, source)
    overlaps = build_fee_calendar(src).filter("fee_matches > 1")
    merged_overlaps = (
        assign_session_numbers(
            overlaps,
            FEE_KEY,
            unix_date("first_day"),
            unix_date("last_day"),
            max_gap=1,
            name="run",
        )
        .groupBy(*FEE_KEY, "run")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("run")
    )
    affected_totals = (
        with_fee(
            with_bill(build_coded_lines(src), bills(src)), src, merged_overlaps, "inner"
        )
        .groupBy(merged_overlaps.columns)
        .agg(count("*").alias("line_count"), *sum_columns("amount"))
    )
    return (
        merged_overlaps.join(affected_totals, merged_overlaps.columns, "left")
        .fillna(0, ["line_count", "amount"])
        .withColumnRenamed("lookup_code", "cpt_code")
    )


def fee_repricing(
    spark: SparkSession, source: Source, day: date | None = None
) -> DataFrame:
    """Compare historical allowed amounts with those under the fees effective on ``day`` (default: today).

    If several fees apply, the lowest is used. If none is effective on ``day``, the original fee is kept.
    """
    src = open_sources(spark, source)
    new_fees = (
        fees(src)
        .filter(lit(day or utc_today()).between(col("first_day"), col("last_day")))
        .groupBy(FEE_KEY)
        .agg(F.min("approved_amt").alias("new_fee"))
    )
    lines = with_price(
        build_coded_lines(src, col("billing_qty").isNotNull()), src
    ).filter("allowed_min is not null")
    old_allowed = total(cast_to_total_type(expr("billing_qty * allowed_min")))
    new_allowed = total(
        cast_to_total_type(expr("billing_qty * coalesce(new_fee, allowed_min)"))
    )
    return (
        join_parent(lines, src.lookup("fee_schedule", new_fees), FEE_KEY)
        .groupBy(FEE_KEY)
        .agg(
            count("*").alias("line_count"),
            old_allowed.alias("old_allowed"),
            new_allowed.alias("new_allowed"),
            cast_to_total_type(new_allowed - old_allowed).alias("change"),
        )
    )


def underpaid_lines(
    spark: SparkSession, source: Source, min_shortfall: int = 1
) -> DataFrame:
    """Find settled lines whose charge, net of the insurer's write-off, is below the fee schedule's allowed amount."""
    src = open_sources(spark, source)
    is_paid = is_settled() & expr(
        "amount > 0 and billing_qty > 0 and total_ins_paid > 0"
    )
    expected = cast_to_total_type(expr("least(amount, allowed_min * billing_qty)"))
    recognised = cast_to_total_type(col("amount") - coalesce_zero("total_ins_writeoff"))
    first_insurers = (
        src["billing_subdetail"]
        .filter(is_insurer_line())
        .groupBy(LINE_KEY)
        .agg(min_by("insurance_id", "line_id").alias("insurance_id"))
    )
    return (
        with_price(build_coded_lines(src, is_paid), src)
        .filter("allowed_min is not null")
        .withColumns(
            {
                "expected": expected,
                "recognised": recognised,
                "shortfall": cast_to_total_type(expected - recognised),
            }
        )
        .filter(col("shortfall") >= min_shortfall)
        .join(first_insurers, LINE_KEY, "left")
        .select(
            *LINE_KEY,
            "lookup_code",
            "insurance_id",
            "expected",
            "recognised",
            "shortfall",
        )
    )
