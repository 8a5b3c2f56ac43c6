"""The 50-column schema shared by the charge model, the receipt model and the mart."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallyward.functions.money import TOTAL_TYPE

CHARGE_ROW, RECEIPT_ROW = "C", "R"

# Label (dimension) columns and their types, in schema order. Together they uniquely identify a row.
LABEL_TYPES = {
    "patient_id": "bigint",
    "bill_no": "string",
    "actual_date": "date",
    "row_type": "string",
    "office_id": "bigint",
    "office_code": "string",
    "office": "string",
    "doctor_id": "bigint",
    "provider": "string",
    "perf_doctor_id": "bigint",
    "performing_provider": "string",
    "carrier_id": "bigint",
    "insurance_carrier": "string",
    "plan_id": "bigint",
    "insurance_plan": "string",
    "ref_party_id": "bigint",
    "referral_source": "string",
    "patient_type": "string",
    "patient_type_description": "string",
    "bill_created_by": "string",
    "cpt_created_by": "string",
    "billheader_created_date": "date",
    "billdetail_created_date": "date",
    "billing_id": "string",
    "cpt_descr": "string",
}
PAYER_LABELS = ["carrier_id", "insurance_carrier", "plan_id", "insurance_plan"]

# Measure columns in schema order: two counts, then decimal sums.
COUNT_COLUMNS = ["patient_count", "patient_visit_count"]
AMOUNT_COLUMNS = """
    cpt_count charges adjustment_plus allowed_amount gross_revenue
    pat_write_off ins_write_off total_write_off refund open_credit over_paid rmp adjustment_negative
    pat_balance_due ins_balance_due total_balance_due ar_30 ar_30_60 ar_60_90 ar_90
    pat_net_revenue ins_net_revenue total_net_revenue
""".split()


def needs_lookup(requested_labels: Collection[str], *labels: str) -> bool:
    """Return whether any of the ``labels`` that a lookup provides were requested."""
    return any(label in requested_labels for label in labels)


def conform_to_mart_schema(df: DataFrame) -> DataFrame:
    """Select and cast columns to match the mart schema. Missing labels default to null and missing measures to 0."""
    existing_columns = set(df.columns)

    def build_cast_expr(name: str, dtype: str, default: str) -> str:
        return f"cast({name if name in existing_columns else default} as {dtype}) as {name}"

    return df.selectExpr(
        *(build_cast_expr(name, dtype, "null") for name, dtype in LABEL_TYPES.items()),
        *(build_cast_expr(name, "bigint", "0") for name in COUNT_COLUMNS),
        *(build_cast_expr(name, TOTAL_TYPE, "0") for name in AMOUNT_COLUMNS),
    )
