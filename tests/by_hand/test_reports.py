from datetime import UTC, date, datetime

import pytest

from tests.support.clinic import Clinic

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
PATIENT = "Patient Responsible"


@pytest.fixture
def clinic():
    """Build three bills: one 31 days old at year end, and two 30 days old with equal charges and different providers."""
    clinic = Clinic().bill(
        1, office_id=1, perf_provider_id=1, service_from=date(2024, 11, 30)
    )
    clinic.line(is_pending=1, pat_balance=40).payer(adjusted_amt=20).owed(40)
    clinic.receipt(
        1,
        office_id=1,
        paid_by="P",
        patient_id=1,
        amount=40,
        receipt_date=date(2024, 12, 2),
    ).applied(40)
    cast_line = {"billing_id": "CAST", "amount": 50, "is_pending": 1}
    clinic.bill(2, office_id=1, perf_provider_id=1, service_from=DECEMBER).line(
        **cast_line, pat_balance=10
    ).payer().owed(10)
    clinic.bill(3, office_id=1, perf_provider_id=2, service_from=DECEMBER)
    clinic.line(
        **cast_line,
        ins_min_line_id=1,
        ins_balance=50,
        resp_party_id=7,
        resp_party_type="CI"
    )
    return clinic.payer(1, ins_srid=7, ins_category="I", insurance_id=1)


def test_office_summary_computes_rates_from_totals_at_each_rollup_level(run, clinic):
    assert run("office_month_summary", clinic) == [
        (0, 1, NOVEMBER, 1, 1, 100, 0, 0, 20, 40, 40, 0.4, 0.5),
        (0, 1, DECEMBER, 0, 2, 100, 40, 0, 0, 0, 60, 0.0, 0.0),
        (1, 1, None, 1, 3, 200, 40, 0, 20, 40, 100, 0.2, 40 / 180),
        (2, None, None, 1, 3, 200, 40, 0, 20, 40, 100, 0.2, 40 / 180),
    ]


def test_providers_with_equal_charges_share_a_rank(run, clinic):
    assert run("provider_productivity", clinic) == [
        (NOVEMBER, 1, 1, "Lund, Kim", 1, 1, 100, 40, 1, None),
        (DECEMBER, 1, 1, "Lund, Kim", 1, 1, 50, 0, 1, 100),
        (DECEMBER, 1, 2, None, 1, 1, 50, 0, 1, None),
    ]


def test_referral_revenue_counts_distinct_patients_at_each_grouping_level(run, clinic):
    clinic.add("code_master", kind="patient_type", code="VIP")
    clinic.add("patient_type_detail", patient_id=1, patient_type="VIP")

    assert run("referral_revenue", clinic) == [
        (level, None, patient_type, 1, 200, 20, 40, 40.0)
        for level, patient_type in [
            ("all", None),
            ("both", "VIP"),
            ("referrer", None),
            ("type", "VIP"),
        ]
    ]


def test_procedures_with_equal_charges_are_ordered_by_code(run, clinic):
    assert run("top_procedures", clinic) == [
        (1, 2024, 1, "CAST", 2, 100, 0, 0.5),
        (1, 2024, 2, "XRAY", 1, 100, 40, 0.5),
    ]


def test_carrier_aging_puts_30_and_31_days_in_separate_buckets(run, clinic):
    assert run("carrier_aging", clinic) == [
        (0, PATIENT, 0, PATIENT, 10, 40, 0, 0, 0, 50, 2, 0.0),
        (2, "Mutual", 1, "Gold", 50, 0, 0, 0, 0, 50, 1, 0.0),
    ]


def test_receipt_share_is_null_for_month_without_receipts(run, clinic):
    assert run("payer_mix", clinic) == [
        (NOVEMBER, 0, PATIENT, 100, 0, 0, 1.0, None),
        (DECEMBER, 0, "Patient Paid", 0, 0, 40, 0.0, 1.0),
        (DECEMBER, 0, PATIENT, 50, 0, 0, 0.5, 0.0),
        (DECEMBER, 2, "Mutual", 50, 0, 0, 0.5, 0.0),
    ]


def test_recent_charges_use_90_day_lookback(run):
    clinic = (
        Clinic()
        .bill(1, service_from=date(2024, 10, 3))
        .line(amount=90, is_pending=1, pat_balance=30)
    )
    clinic.payer().owed(30).bill(2, service_from=date(2024, 10, 2)).line().payer()

    assert run("days_in_receivables", clinic) == [(None, 30, 0, 90, 30.0, 0.0, 30.0)]


def test_cash_sheet_running_total_excludes_adjustments_and_resets_monthly(run):
    nov_30 = date(2024, 11, 30)
    dec_2 = date(2024, 12, 2)
    clinic = Clinic().receipt(
        1, office_id=404, receipt_date=dec_2, payment_type="D", amount=7
    )
    receipts = [
        (nov_30, "C", 10, None),
        (DECEMBER, "K", 20, 5),
        (DECEMBER, "A", 99, 9),
        (dec_2, "c", 1, None),
    ]
    for day, payment_type, amount, refund in receipts:
        clinic.receipt(
            None,
            office_id=1,
            receipt_date=day,
            payment_type=payment_type,
            amount=amount,
            refund_amount=refund,
        )

    assert run("daily_cash_sheet", clinic) == [
        (nov_30, 1, 1, 10, 0, 0, 0, 0, 0, 0, 10, 10),
        (DECEMBER, 1, 2, 0, 0, 0, 20, 99, 0, 5, 15, 15),
        (dec_2, 0, 1, 0, 7, 0, 0, 0, 0, 0, 7, 7),
        (dec_2, 1, 1, 0, 0, 0, 0, 0, 1, 0, 1, 16),
    ]


def test_bill_is_late_when_entry_lag_exceeds_ten_utc_days(run):
    clinic = Clinic()
    for tran_id, day_hour_minute in enumerate([(25, 23, 59), (26, 0, 0), (12, 9, 0)]):
        clinic.bill(
            tran_id,
            createdby_id=1,
            created_date=datetime(2024, 6, *day_hour_minute, tzinfo=UTC),
        )

    assert run("charge_entry_lag", clinic) == [
        (1, date(2024, 6, 1), "LundKim", 3, 1, 1, 6.0, 11)
    ]
