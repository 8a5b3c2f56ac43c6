"""Checks for duplicate charges and for bill lines that the mart drops or misattributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, min_by, when

from tallyward.functions.flags import (
    is_adjustment_bill,
    is_insurer_line,
    reported_procedure_code,
    reported_service_date,
)
from tallyward.functions.money import cast_to_total_type, coalesce_zero
from tallyward.models.entities import (
    bill_lines,
    bills,
    build_coded_lines,
    payer_lines,
    with_bill,
)
from tallyward.models.masters import with_code
from tallyward.models.patients import with_known_patient
from tallyward.operators.joins import join_parent
from tallyward.sources import Source, open_sources
from tallyward.sources.schemas import LINE_KEY


def dropped_bill_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bill lines dropped from the mart, with their amount and the first applicable reason."""
    src = open_sources(spark, source)
    lines = with_bill(
        build_coded_lines(src), with_known_patient(bills(src), src, "left"), "left"
    )
    reason = (
        when(col("bill_copies").isNull(), "no_header")
        .when(col("lookup_code").isNull(), "no_code")
        .when(col("procedure").isNull(), "unknown_code")
        .when(col("known_patient_id").isNull(), "unknown_patient")
    )
    return (
        with_code(lines, src, "procedure", "lookup_code", procedure="code")
        .select(*LINE_KEY, "lookup_code", "amount", reason.alias("reason"))
        .filter("reason is not null")
    )


def anchor_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find bill lines whose stored minimum payer line IDs do not match their actual payer lines.

    The mart assigns the charge to the stored ID. If ``anchor_missing``, no payer line has it and the charge is dropped.
    """
    src = open_sources(spark, source)
    anchor_line_id = expr("coalesce(nullif(ins_min_line_id, 0), min_line_id)")
    stored_id_columns = ["min_line_id", "ins_min_line_id"]
    return (
        join_parent(payer_lines(src), bill_lines(src), LINE_KEY, "inner")
        .groupBy(*LINE_KEY, *stored_id_columns, "amount")
        .agg(
            F.min("line_id").alias("actual_min"),
            coalesce_zero(F.min(when(is_insurer_line(), col("line_id")))).alias(
                "actual_ins_min"
            ),
            bool_and(~anchor_line_id.eqNullSafe(col("line_id"))).alias(
                "anchor_missing"
            ),
        )
        .filter(
            "not min_line_id <=> actual_min or coalesce(ins_min_line_id, 0) <> actual_ins_min"
        )
        .select(
            *LINE_KEY,
            *stored_id_columns,
            "actual_min",
            "actual_ins_min",
            "amount",
            "anchor_missing"
        )
    )


def duplicate_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Find procedures charged on multiple bills for the same patient and date. All but the first bill are excess."""
    src = open_sources(spark, source)
    service_key = ["patient_id", "service_date", "billing_id"]
    charges_per_bill = (
        with_bill(
            build_coded_lines(src, col("amount") > 0, ["form_flag"]),
            bills(src, ~is_adjustment_bill()),
        )
        .withColumns(
            {
                "service_date": reported_service_date(),
                "billing_id": reported_procedure_code(),
            }
        )
        .dropna(subset=service_key)
        .groupBy(*service_key, "tran_id")
        .agg(count("*").alias("line_count"), F.sum("amount").alias("amount"))
    )
    return (
        charges_per_bill.groupBy(service_key)
        .agg(
            count("*").alias("bill_count"),
            F.sum("line_count").alias("line_count"),
            F.min("tran_id").alias("first_tran_id"),
            cast_to_total_type(F.sum("amount") - min_by("amount", "tran_id")).alias(
                "excess_amount"
            ),
        )
        .filter("bill_count > 1")
    )
