"""Tests for referential integrity checks where the parent table is a model."""

import pytest

from tallyward.operators.assertions import count_foreign_key_violations
from tallyward.plans.expectations import DataTestFailure, relationships
from tallyward.plans.relationships import check_relationships, model_relationship_tests
from tallyward.sources import Sources
from tests.support.clinic import Clinic
from tests.support.compare import to_multiset
from tests.support.tables import create_dataframe


def test_reports_all_checks_and_publishes_failing_rows(spark, folder_of):
    # Patient 404 has no account, patient 2 has paid but was never charged, and there is no bill 9.
    clinic = (
        Clinic()
        .add("patient_master", id=2)
        .bill(1, patient_id=404)
        .line(1)
        .line(2)
        .bill(2)
        .line()
        .payer()
    )
    clinic.receipt(1, paid_by="P", patient_id=2).applied(1).applied(1, srv_tran_id=None)
    clinic.applied(1, srv_tran_id=9).applied(1, srv_tran_id=9)

    with pytest.raises(
        DataTestFailure, match="receipt_data.patient_id to charge_data.patient_id: 1"
    ) as exc_info:
        model_relationship_tests(spark, folder_of(clinic.tables), strict=True)

    assert list(map(tuple, exc_info.value.report.collect())) == [
        (
            "receipt_data",
            "patient_id",
            "patient_dimension",
            "patient_id",
            1,
            0,
            0,
            "pass",
        ),
        (
            "billing_lines",
            "patient_id",
            "patient_dimension",
            "patient_id",
            3,
            2,
            1,
            "fail",
        ),
        ("receipt_data", "patient_id", "charge_data", "patient_id", 1, 1, 1, "fail"),
        (
            "receipt_subdetail",
            "srv_tran_id",
            "billing_lines",
            "tran_id",
            3,
            2,
            1,
            "fail",
        ),
    ]
    assert spark.table("failing_receipt_data_patient_id_in_patient_dimension").isEmpty()
    assert to_multiset(
        spark.table("failing_receipt_subdetail_srv_tran_id_in_billing_lines").select(
            "srv_tran_id"
        )
    ) == {(9,): 2}


@pytest.mark.parametrize(
    "children, parents, expected",
    [
        ([1, 1, 2, 2, 3, None], [1], (5, 3, 2)),
        ([1, 1, 2, 2, 3, None], [1, 1, None], (5, 3, 2)),
        ([1, 1, 2, 2, 3, None], [], (5, 5, 3)),
        ([], [1], (0, 0, 0)),
    ],
)
def test_counts_duplicate_child_keys_and_ignores_duplicate_parent_keys(
    spark, children, parents, expected
):
    children, parents = (
        create_dataframe(spark, "id bigint", [(value,) for value in ids])
        for ids in (children, parents)
    )

    assert to_multiset(count_foreign_key_violations(children, "id", parents, "id")) == {
        expected: 1
    }


def test_unknown_parent_raises_before_reading_any_table(spark):
    checks = [
        relationships(
            "receipt_data",
            "patient_id",
            parent="patient_dimensions",
            parent_column="patient_id",
        )
    ]

    with pytest.raises(ValueError, match="patient_dimensions"):
        check_relationships(Sources(spark, pytest.fail), checks)
