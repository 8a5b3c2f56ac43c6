"""The patient dimension, shared by the charge and receipt models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyward.functions.text import full_name
from tallyward.models.masters import with_code, with_party
from tallyward.operators.joins import join_parent
from tallyward.sources import Source, Sources, open_sources

PATIENT_LABELS = [
    "patient_type",
    "patient_type_description",
    "ref_party_id",
    "referral_source",
]


def patient_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per patient account with its name, referrer and first patient type."""
    src = open_sources(spark, source)
    patients = with_patient_labels(_with_first_type(accounts(src), src), src)
    return patients.select("patient_id", "patient_no", "patient", *PATIENT_LABELS)


def accounts(src: Sources) -> DataFrame:
    """Return patient accounts keyed by ``patient_id``, with the full name as ``patient``."""
    return src["patient_master"].select(
        col("id").alias("patient_id"),
        "patient_no",
        full_name("lastname", "firstname").alias("patient"),
        "referral_party_id",
    )


def with_known_patient(headers: DataFrame, src: Sources, how: str) -> DataFrame:
    """Add ``known_patient_id`` to bills; it is null when no patient account matches."""
    patient_ids = accounts(src).selectExpr(
        "patient_id", "patient_id as known_patient_id"
    )
    return join_parent(
        headers, patient_ids, ["patient_id"], how, spread_nulls_by=["tran_id"]
    )


def with_patient_keys(
    rows: DataFrame, src: Sources, how: str, spread_nulls_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``known_patient_id`` and the two compact join keys that ``with_patient_labels`` uses."""
    patient_keys = _with_first_type(accounts(src), src).selectExpr(
        "patient_id",
        "patient_id as known_patient_id",
        "referral_party_id",
        "first_type",
    )
    return join_parent(
        rows, patient_keys, ["patient_id"], how, spread_nulls_by=spread_nulls_by
    )


def with_patient_labels(rows: DataFrame, src: Sources) -> DataFrame:
    """Look up a patient's referrer and first type. Unmatched keys give nulls, even if a later type would match."""
    rows = with_party(
        rows,
        src,
        "referrer",
        "referral_party_id",
        ref_party_id="srno",
        referral_source="name",
    )
    return with_code(
        rows,
        src,
        "patient_type",
        "first_type",
        patient_type="code",
        patient_type_description="descr",
    )


def _with_first_type(patients: DataFrame, src: Sources) -> DataFrame:
    """Add each patient's ``first_type``, ordering by srno and then code, with nulls first in both."""
    first_type = F.min(struct("srno", "patient_type"))["patient_type"]
    first_types = (
        src["patient_type_detail"]
        .groupBy("patient_id")
        .agg(first_type.alias("first_type"))
    )
    return patients.join(first_types, "patient_id", "left")
