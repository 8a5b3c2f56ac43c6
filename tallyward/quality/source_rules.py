"""Source constraints that the models rely on, and jobs that report violations. An empty result is a pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyward.models.masters import get_parties
from tallyward.models.receipts import find_malformed_applications
from tallyward.operators.assertions import (
    find_null_rows,
    find_orphaned_keys,
    find_duplicate_key_versions,
    find_unaccepted_values,
)
from tallyward.operators.joins import union_by_name
from tallyward.sources import Source, open_sources
from tallyward.sources.schemas import BILL_KEY, LINE_KEY, PAYER_KEY

UNIQUE_KEYS = {
    "billing_header": BILL_KEY,
    "billing_detail": LINE_KEY,
    "case_bill_detail": LINE_KEY,
    "billing_subdetail": PAYER_KEY,
    "receipt_detail": ["receipt_id"],
}

REQUIRED_COLUMNS = {
    "billing_header": ["patient_id", "service_from", "total_amt"],
    "billing_detail": ["amount", "billing_qty"],
    "receipt_detail": ["receipt_id", "receipt_date", "amount"],
    "receipt_subdetail": ["srv_tran_id", "amount"],
}

ACCEPTED_VALUES = {
    ("billing_header", "adjustment_bill"): ["Y", "N"],
    ("billing_detail", "form_flag"): ["H", "U"],
    ("billing_detail", "resp_party_type"): ["CI", "PI", "P"],
    ("billing_subdetail", "ins_category"): ["I", "P"],
    ("receipt_detail", "paid_by"): ["I", "P"],
    ("receipt_detail", "ins_type"): ["A", "C", "P"],
    ("receipt_detail", "payment_type"): ["A", "C", "D", "E", "K"],
    ("receipt_subdetail", "op_type"): ["0", "1", "2"],
}

# Relation name -> (child table, foreign key, parent table, parent key).
RELATIONS = {
    "bill_patient": ("billing_header", ["patient_id"], "patient_master", ["id"]),
    "line_bill": ("billing_detail", BILL_KEY, "billing_header", BILL_KEY),
    "payer_line": ("billing_subdetail", LINE_KEY, "billing_detail", LINE_KEY),
    "payer_plan": ("billing_subdetail", ["insurance_id"], "plans", ["srno"]),
    "aging_payer": ("billing_aging", PAYER_KEY, "billing_subdetail", PAYER_KEY),
    "receipt_patient": ("receipt_detail", ["patient_id"], "patient_master", ["id"]),
    "application_receipt": (
        "receipt_subdetail",
        ["tran_id"],
        "receipt_detail",
        ["receipt_id"],
    ),
    "application_payer": (
        "receipt_subdetail",
        ["srv_tran_id", "srv_sr_id", "line_id"],
        "billing_subdetail",
        PAYER_KEY,
    ),
}


def required_value_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per null in a required column, with the key of the source row."""
    src = open_sources(spark, source)
    return union_by_name(
        find_null_rows(src[table], column).selectExpr(
            f"'{table}' as table_name",
            f"'{column}' as column_name",
            *_alias_key_columns(UNIQUE_KEYS.get(table, ["tran_id"]), "row_id"),
        )
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    )


def repeated_key_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys. A ``version_count`` of 1 means exact duplicates; a higher count means conflicting rows."""
    src = open_sources(spark, source)
    return union_by_name(
        find_duplicate_key_versions(src[table], key).selectExpr(
            f"'{table}' as table_name",
            *_alias_key_columns(key, "row_id"),
            "row_count",
            "version_count",
        )
        for table, key in UNIQUE_KEYS.items()
    ).select("table_name", "row_id", "sr_id", "line_id", "row_count", "version_count")


def accepted_value_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Find unexpected values in the flag columns that drive model logic, with a row count for each."""
    src = open_sources(spark, source)
    return union_by_name(
        find_unaccepted_values(src[table], column, accepted).selectExpr(
            f"'{table}' as table_name",
            f"'{column}' as column_name",
            f"{column} as value",
            "row_count",
        )
        for (table, column), accepted in ACCEPTED_VALUES.items()
    )


def unreadable_op_types(spark: SparkSession, source: Source) -> DataFrame:
    """Find applications with a non-integer ``op_type``. Overpayments among them would go unreported."""
    return find_malformed_applications(open_sources(spark, source))


def relationship_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign keys, with the number of child rows for each."""
    src = open_sources(spark, source)
    src = src.with_tables(plans=get_parties(src, "plan"))

    def get_num_partitions(child: str, key: Sequence[str], parent: str) -> int | None:
        # Composite keys (line, payer line) have few child rows; patient, plan, bill and receipt keys can be skewed.
        return src.tasks_for(child, parent) if len(key) > 1 else None

    return union_by_name(
        find_orphaned_keys(
            src[child],
            key,
            src[parent],
            parent_key,
            get_num_partitions(child, key, parent),
        ).selectExpr(
            f"'{relation}' as relation",
            *_alias_key_columns(key, "parent_id"),
            "row_count as child_rows",
        )
        for relation, (child, key, parent, parent_key) in RELATIONS.items()
    ).select("relation", "parent_id", "sr_id", "line_id", "child_rows")


def _alias_key_columns(key: Sequence[str], first_alias: str) -> list[str]:
    """Alias up to three key columns as ``first_alias``, ``sr_id`` and ``line_id`` for a common output schema."""
    return [
        f"{column} as {name}"
        for column, name in zip(key, [first_alias, "sr_id", "line_id"])
    ]
