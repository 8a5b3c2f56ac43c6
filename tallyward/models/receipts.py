"""The receipt model and its drill-downs. Source receipt rows are not deduplicated."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyward.functions.flags import (
    is_adjustment_receipt,
    paid_by_insurer,
    paid_by_patient,
)
from tallyward.functions.money import (
    cast_to_total_type,
    sum_columns_nullable,
    coalesce_zero,
)
from tallyward.functions.text import is_integer, matches_integer
from tallyward.models.layout import (
    LABEL_TYPES,
    PAYER_LABELS,
    RECEIPT_ROW,
    needs_lookup,
    conform_to_mart_schema,
)
from tallyward.models.masters import with_employee, with_party
from tallyward.models.patients import (
    PATIENT_LABELS,
    with_patient_keys,
    with_patient_labels,
)
from tallyward.models.payments import applications
from tallyward.operators.joins import join_parent
from tallyward.sources import Source, Sources, open_sources

OVERPAYMENT = 1

# Fallback labels for a missing or unknown office, employee, plan or carrier, and the label for patient payments.
ANY = "All"
ANY_PLAN = "All Insurance Plan"
ANY_CARRIER = "All Insurance Carrier"
PATIENT_PAID = "Patient Paid"

MEASURES = ["gross_revenue", "refund", "over_paid", "rmp", "adjustment_negative"]


def build_receipt_lines(src: Sources) -> DataFrame:
    """Return all source receipt rows, including duplicates, corrections and rows with a null id."""
    return src["receipt_detail"]


def build_receipt_data(
    src: Sources,
    receipt_lines: DataFrame,
    labels: Collection[str] = LABEL_TYPES,
    by_day: bool = False,
) -> DataFrame:
    """Aggregate the receipt measures by date, office, provider, payer and patient.

    The measures are revenue, refunds, overpayments, unapplied amounts and adjustments. The provider and patient
    lookups each run only if ``labels`` includes one of their columns. If ``by_day`` is set, the result is
    range-partitioned by date.
    """
    receipts = with_payer(
        with_office(build_receipts_with_measures(src, receipt_lines), src), src
    )
    aggregated = receipts.groupBy(
        col("known_patient_id").alias("patient_id"),
        "referral_party_id",
        "first_type",
        col("receipt_date").alias("actual_date"),
        "office_id",
        "office_code",
        "office",
        col("doctor_id").alias("perf_doctor_id"),
        *PAYER_LABELS,
    ).agg(*sum_columns_nullable(*MEASURES))
    if by_day:
        aggregated = aggregated.repartitionByRange(
            src.tasks_for("receipt_detail"),
            "actual_date",
            "patient_id",
            "perf_doctor_id",
        )
    if needs_lookup(labels, "doctor_id", "provider", "performing_provider"):
        aggregated = _with_provider(aggregated, src)
    if needs_lookup(labels, *PATIENT_LABELS):
        aggregated = with_patient_labels(aggregated, src)
    return conform_to_mart_schema(aggregated.withColumn("row_type", lit(RECEIPT_ROW)))


def build_receipts_with_measures(src: Sources, receipt_lines: DataFrame) -> DataFrame:
    """Add measures and patient keys to receipts. Only those paid by a known patient are attributed to that patient."""
    receipts = _with_measures(receipt_lines, src)
    receipts = receipts.withColumn(
        "patient_id", when(paid_by_patient(), col("patient_id"))
    )
    return with_patient_keys(
        receipts, src, "left", spread_nulls_by=["receipt_date", "office_id"]
    )


def receipt_payer_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the plan and carrier under which each receipt row is reported."""
    src = open_sources(spark, source)
    return with_payer(build_receipt_lines(src), src).select(
        "receipt_id", "amount", *PAYER_LABELS
    )


def receipt_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return each receipt row's contribution to the receipt model's measures."""
    src = open_sources(spark, source)
    return _with_measures(build_receipt_lines(src), src).select("receipt_id", *MEASURES)


def find_malformed_applications(src: Sources) -> DataFrame:
    """Return applications whose op_type is a non-integer string. The model does not treat them as overpayments."""
    return applications(src).filter(~is_integer("op_type"))


def with_office(receipts: DataFrame, src: Sources) -> DataFrame:
    """Add the office labels; a missing or unknown office defaults to office 0."""
    joined = with_party(
        receipts,
        src,
        "office",
        "office_id",
        known="srno",
        office_code="office_code",
        office="name",
    )
    return joined.withColumns(
        {
            "office_id": coalesce_zero("known"),
            "office_code": coalesce("office_code", lit(ANY)),
            "office": coalesce("office", lit(ANY)),
        }
    ).drop("known")


def with_payer(receipts: DataFrame, src: Sources) -> DataFrame:
    """Add payer labels. Insurers are identified by plan, which implies a carrier, or by carrier; other ids are 0."""
    paid_by_plan = paid_by_insurer() & (col("ins_type") == "P")
    paid_by_carrier = paid_by_insurer() & (col("ins_type") == "C")
    carrier_id = when(paid_by_plan, col("plan_carrier_id")).when(
        paid_by_carrier, col("insurance_carrier_id")
    )

    receipts = receipts.withColumn(
        "plan_id", when(paid_by_plan, col("insurance_id")).otherwise(0)
    )
    receipts = with_party(
        receipts,
        src,
        "plan",
        "plan_id",
        insurance_plan="name",
        plan_carrier_id="carrier_id",
    )
    receipts = receipts.withColumn("carrier_id", carrier_id.otherwise(0))
    receipts = with_party(
        receipts, src, "carrier", "carrier_id", insurance_carrier="name"
    )
    return receipts.withColumns(
        {
            label: when(paid_by_patient(), PATIENT_PAID).otherwise(
                coalesce(label, lit(fallback))
            )
            for label, fallback in {
                "insurance_plan": ANY_PLAN,
                "insurance_carrier": ANY_CARRIER,
            }.items()
        }
    )


def _with_provider(aggregated: DataFrame, src: Sources) -> DataFrame:
    aggregated = with_employee(
        aggregated, src, "perf_doctor_id", "provider", doctor_id="srno"
    )
    provider_name = when(col("doctor_id").isNull(), ANY).otherwise(col("provider"))
    return aggregated.withColumns(
        {
            "doctor_id": coalesce_zero("doctor_id"),
            "provider": provider_name,
            "performing_provider": provider_name,
        }
    )


def _with_measures(receipts: DataFrame, src: Sources) -> DataFrame:
    """Add the measures. Payments can be overpaid or unapplied; adjustments are non-cash and reduce the balance due."""
    net_overpayment = when(
        matches_integer("op_type", OVERPAYMENT),
        coalesce_zero("amount") - coalesce_zero("refund_amount"),
    ).otherwise(0)
    application_totals = (
        applications(src)
        .groupBy("receipt_id")
        .agg(F.sum("amount").alias("applied"), F.sum(net_overpayment).alias("excess"))
    )
    is_adjustment = is_adjustment_receipt()
    adjustment_amount = (
        col("applied")
        + coalesce_zero("unapply_amount")
        - coalesce_zero("refund_amount")
    )
    measures = {
        "gross_revenue": col("amount"),
        "refund": col("refund_amount"),
        "over_paid": when(~is_adjustment, col("excess")).otherwise(0),
        "rmp": when(
            ~is_adjustment & paid_by_insurer(), col("unapply_amount")
        ).otherwise(0),
        "adjustment_negative": when(is_adjustment, adjustment_amount).otherwise(0),
    }
    return join_parent(receipts, application_totals, ["receipt_id"]).withColumns(
        {name: cast_to_total_type(value) for name, value in measures.items()}
    )
