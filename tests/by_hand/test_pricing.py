from datetime import date
from decimal import Decimal

import pytest

from tests.support.clinic import Clinic

NEW_YEAR = date(2024, 1, 1)
DAY_AFTER = date(2024, 1, 2)


def make_priced_clinic(*days: date | None, **line_overrides) -> Clinic:
    """Build a clinic with one X-ray line per date and overlapping fees: 40 for January to June, 45 from June on."""
    clinic = Clinic().bill(1, service_from=None)
    periods = [
        (NEW_YEAR, date(2024, 7, 1), 40),
        (date(2024, 6, 1), date(2024, 12, 31), 45),
    ]
    for sr_id, (start, end, price) in enumerate(periods):
        fee = {
            "cpt_code": "XRAY",
            "from_date": start,
            "to_date": end,
            "approved_amt": price,
        }
        clinic.add("fee_schedule", fee_schedule_id=1, sr_id=sr_id, **fee)
    for sr_id, day in enumerate(days):
        clinic.line(sr_id, fee_schedule_id=1, service_date=day, **line_overrides)
    return clinic


def test_fee_lookup_classifies_each_outcome(run):
    clinic = make_priced_clinic(
        NEW_YEAR, DAY_AFTER, date(2024, 6, 2), date(2023, 5, 5), None
    ).line(5, billing_id="CAST")

    assert run(
        "fee_lookup",
        clinic,
        "sr_id",
        "fee_matches",
        "allowed_min",
        "allowed_max",
        "outcome",
    ) == [
        (0, 0, None, None, "boundary"),
        (1, 1, 40, 40, "matched"),
        (2, 2, 40, 45, "ambiguous"),
        (3, 0, None, None, "outside"),
        (4, 0, None, None, "no_date"),
        (5, 0, None, None, "no_fee"),
    ]


def test_fee_period_overlap_excludes_boundary_dates(run):
    clinic = make_priced_clinic(
        date(2024, 6, 1), date(2024, 6, 2), date(2024, 6, 30), date(2024, 7, 1)
    )

    assert run("fee_period_overlaps", clinic) == [
        (1, "XRAY", date(2024, 6, 2), date(2024, 6, 30), 2, 200)
    ]


def test_repricing_supports_fractional_units_and_skips_lines_without_fee(run):
    assert run(
        "fee_repricing", make_priced_clinic(NEW_YEAR, DAY_AFTER, billing_qty=0.5)
    ) == [(1, "XRAY", 1, 20, 22.5, 2.5)]


def test_underpayment_requires_shortfall_of_at_least_one(run):
    paid_fields = {"is_pending": 0, "total_ins_paid": 30}
    clinic = (
        make_priced_clinic(DAY_AFTER, **paid_fields, total_ins_writeoff=61)
        .payer(2, insurance_id=8)
        .payer(1, insurance_id=9)
    )
    clinic.line(
        1,
        fee_schedule_id=1,
        service_date=DAY_AFTER,
        **paid_fields,
        total_ins_writeoff="60.99"
    )

    assert run("underpaid_lines", clinic) == [(1, 0, "XRAY", 9, 40, 39, 1)]


def test_procedure_pair_requires_three_distinct_bills(run):
    clinic = Clinic().add("code_master", kind="procedure", code="LAB")
    for tran_id, codes in enumerate(
        [
            "XRAY CAST CAST",
            "XRAY CAST LAB",
            "CAST XRAY LAB LAB",
            "XRAY",
            "LAB",
            "unknown",
        ]
    ):
        clinic.bill(tran_id)
        for sr_id, code in enumerate(codes.split()):
            clinic.line(sr_id, billing_id=code)

    assert run("procedure_pairs", clinic) == [("CAST", "XRAY", 3, 3, 4, 1.25)]


def test_outliers_differ_from_lower_median_by_more_than_factor_of_three(run):
    clinic = Clinic().bill(1)
    for sr_id, price in enumerate(["9.99", 10, 30, 31, 90, "90.01"]):
        clinic.line(sr_id, billing_amt=price)

    assert run("charge_outliers", clinic) == [
        (1, 0, "XRAY", Decimal("9.99"), 30, 6, "low"),
        (1, 5, "XRAY", Decimal("90.01"), 30, 6, "high"),
    ]


def test_audit_sample_selects_line_whose_running_total_reaches_selection_point(run):
    clinic = Clinic().bill(1)
    for sr_id, amount in enumerate(["1234.55", "0.01", "4999.99", -500, "10000.01"]):
        clinic.line(sr_id, amount=amount)

    assert run("audit_sample", clinic, "sr_id", "running_total", "hits") == [
        (1, Decimal("1234.56"), 1),
        (4, Decimal("16234.56"), 3),
    ]


def test_payment_index_adjusts_for_procedure_mix(run):
    clinic = Clinic().bill(1)
    claims = [(1, "XRAY", 80), (1, "CAST", 20), (2, "CAST", 20), (3, "XRAY", 40)]
    for sr_id, (plan_id, code, paid_amount) in enumerate(claims):
        clinic.line(
            sr_id, billing_id=code, is_pending=0, total_ins_paid=paid_amount
        ).payer(1, insurance_id=plan_id)

    # After the first iteration, the procedure factors are 120 / 90 for XRAY and 40 / 70 for CAST.
    assert run("plan_payment_index", clinic, iterations=2) == [
        (1, 2, 0.5, pytest.approx(0.525)),
        (2, 1, 0.2, pytest.approx(0.35)),
        (3, 1, 0.4, pytest.approx(0.3)),
    ]
