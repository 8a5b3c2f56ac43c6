"""Test the receipt model against hand-calculated results. Each rule uses its own date in a shared dataset."""

from collections import Counter
from datetime import date

import pytest

from tallyward.models.layout import PAYER_LABELS
from tallyward.plans.views import receipt_data
from tests.support.clinic import Clinic

ANY_CARRIER = "All Insurance Carrier"
ANY_PLAN = "All Insurance Plan"

# Day of month -> (the receipt's payer columns, the expected carrier and plan).
PAYERS = {
    1: (
        {"paid_by": "P", "ins_type": "P", "insurance_id": 1},
        (0, "Patient Paid", 0, "Patient Paid"),
    ),
    2: ({"paid_by": "I", "ins_type": "P", "insurance_id": 1}, (2, "Mutual", 1, "Gold")),
    3: (
        {"paid_by": "I", "ins_type": "P", "insurance_id": 9},
        (None, ANY_CARRIER, 9, ANY_PLAN),
    ),
    4: (
        {"paid_by": "I", "ins_type": "C", "insurance_carrier_id": 2},
        (2, "Mutual", 0, ANY_PLAN),
    ),
    5: ({"paid_by": "I", "ins_type": "C"}, (None, ANY_CARRIER, 0, ANY_PLAN)),
    6: ({"ins_type": "P", "insurance_id": 1}, (0, ANY_CARRIER, 0, ANY_PLAN)),
}


def day(day_of_month: int) -> dict:
    return {"receipt_date": date(2024, 1, day_of_month)}


@pytest.fixture(scope="module")
def on_day(spark, folder_of):
    """Return a function that selects columns from a given day's rows as a multiset."""
    clinic = Clinic().bill(1).line().payer()
    for day_of_month, (payer, _) in PAYERS.items():
        clinic.receipt(day_of_month, **day(day_of_month), **payer, patient_id=1)
    for doctor_id in (1, 8, 9):
        clinic.receipt(None, **day(10), doctor_id=doctor_id)
    for office_id in (1, 8, None):
        clinic.receipt(None, **day(11), office_id=office_id, amount=5)
    clinic.receipt(
        12, **day(12), payment_type="A", amount=7, unapply_amount=5, refund_amount=1
    )
    clinic.receipt(
        13, **day(13), payment_type="A", amount=7, unapply_amount=5, refund_amount=1
    ).applied(2)
    clinic.receipt(14, **day(14), payment_type=None, paid_by="I", unapply_amount=3)
    clinic.applied(10, op_type=" +01", refund_amount=4).applied(
        20, op_type="1"
    ).applied(50, op_type="n/a")
    rows = receipt_data(spark, folder_of(clinic.tables)).collect()
    return lambda day_of_month, *columns: Counter(
        tuple(row[name] for name in columns)
        for row in rows
        if row.actual_date.day == day_of_month
    )


@pytest.mark.parametrize("number", PAYERS)
def test_payer_labels(on_day, number):
    assert on_day(number, *PAYER_LABELS) == {PAYERS[number][1]: 1}


def test_patient_id_is_reported_only_for_patient_payments(on_day):
    assert on_day(1, "patient_id") == {(1,): 1}
    assert on_day(2, "patient_id") == {(None,): 1}


def test_unknown_doctors_are_grouped_by_raw_id(on_day):
    assert on_day(10, "doctor_id", "perf_doctor_id", "provider").keys() == {
        (1, 1, "Lund, Kim"),
        (0, 8, "All"),
        (0, 9, "All"),
    }


def test_unknown_and_null_offices_aggregate_into_one_row(on_day):
    assert on_day(11, "office_id", "office", "gross_revenue") == {
        (1, "North", 5): 1,
        (0, "All", 10): 1,
    }


def test_adjustment_counts_as_gross_revenue_and_has_null_value_until_applied(on_day):
    assert on_day(12, "gross_revenue", "adjustment_negative") == {(7, None): 1}
    assert on_day(13, "gross_revenue", "adjustment_negative") == {(7, 6): 1}


def test_receipt_with_null_payment_type_reports_overpaid_and_unapplied_amounts(on_day):
    assert on_day(14, "over_paid", "rmp", "adjustment_negative") == {(26, 3, 0): 1}
