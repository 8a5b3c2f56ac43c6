from datetime import UTC, datetime
from decimal import Decimal

from tests.support.clinic import SERVICE_DAY, Clinic


def test_not_null_check_reports_every_null_including_duplicates_and_allows_zero(run):
    clinic = (
        Clinic()
        .bill(1, total_amt=0, patient_id=None)
        .bill(1, total_amt=0, patient_id=None)
    )
    clinic.line(amount=None, billing_qty=None).receipt(None, amount=0)

    assert run("required_value_failures", clinic) == [
        ("billing_detail", "amount", 1, 1),
        ("billing_detail", "billing_qty", 1, 1),
        ("billing_header", "patient_id", 1, None),
        ("billing_header", "patient_id", 1, None),
        ("receipt_detail", "receipt_id", None, None),
    ]


def test_unique_key_check_distinguishes_duplicates_from_corrections_and_ignores_null_ids(
    run,
):
    clinic = Clinic().bill(1).bill(1).line().payer(1).payer(1).payer(2)
    clinic.receipt(5, amount=1).receipt(5, amount=1).receipt(5, amount=2).receipt(
        None
    ).receipt(None)

    assert run("repeated_key_failures", clinic) == [
        ("billing_header", 1, None, None, 2, 1),
        ("billing_subdetail", 1, 1, 1, 2, 1),
        ("receipt_detail", 5, None, None, 3, 2),
    ]


def test_accepted_values_check_rejects_wrong_case_padding_and_empty_strings(run):
    clinic = (
        Clinic()
        .bill(1, adjustment_bill="y")
        .bill(2, adjustment_bill="y")
        .line(form_flag=" H")
        .payer()
    )
    clinic.receipt(1, paid_by="").applied(1, op_type="01").applied(1, op_type="1")

    assert run("accepted_value_failures", clinic) == [
        ("billing_detail", "form_flag", " H", 1),
        ("billing_header", "adjustment_bill", "y", 2),
        ("receipt_detail", "paid_by", "", 1),
        ("receipt_subdetail", "op_type", "01", 1),
    ]


def test_non_null_foreign_keys_require_parent_of_matching_type(run):
    clinic = (
        Clinic()
        .bill(1, patient_id=9)
        .bill(1, patient_id=9)
        .line()
        .payer(1, insurance_id=2)
    )
    clinic.receipt(1).applied(5, line_id=2).applied(5, line_id=None).add(
        "billing_detail", tran_id=7, sr_id=1
    )

    assert run("relationship_failures", clinic) == [
        ("application_payer", 1, 1, 2, 1),
        ("bill_patient", 9, None, None, 2),
        ("line_bill", 7, None, None, 1),
        ("payer_plan", 2, None, None, 1),
    ]


def test_only_non_integer_op_types_are_reported_as_unparseable(run):
    clinic = Clinic().bill(1).line().payer().receipt(1)
    for op_type in (" 1", "01", "n/a", "", None):
        clinic.applied(1, op_type=op_type)

    assert run("unreadable_op_types", clinic, "op_type") == [("",), ("n/a",)]


def test_dropped_lines_report_first_matching_reason(run):
    clinic = (
        Clinic().bill(1).line(1).line(2, billing_id=None).line(3, billing_id="xray")
    )
    clinic.line(4, billing_id=None).case("CAST").bill(2, patient_id=None).line()

    assert run(
        "dropped_bill_lines", clinic.add("billing_detail", tran_id=3, sr_id=1)
    ) == [
        (1, 2, None, 100, "no_code"),
        (1, 3, "xray", 100, "unknown_code"),
        (2, 1, "XRAY", 100, "unknown_patient"),
        (3, 1, None, None, "no_header"),
    ]


def test_stale_anchor_is_flagged_missing_only_without_matching_payer_line(run):
    clinic = (
        Clinic()
        .bill(1)
        .line(1)
        .payer()
        .line(2, ins_min_line_id=1)
        .payer()
        .payer(2)
        .line(3)
        .payer()
        .payer(1)
    )

    assert run("anchor_mismatches", clinic) == [
        (1, 2, -1, 1, -1, 2, 100, True),
        (1, 3, -1, None, -1, 1, 100, False),
    ]


def test_duplicate_charge_excess_excludes_first_bill_adjustments_and_zero_amounts(run):
    clinic = Clinic().bill(1).line(1).line(2).bill(2).line(amount=30)
    clinic.bill(3, adjustment_bill="Y").line().bill(4).line(amount=0)

    assert run("duplicate_charges", clinic) == [(1, SERVICE_DAY, "XRAY", 2, 3, 1, 30)]


def test_bill_reconciliation_detects_one_cent_difference_and_ignores_duplicate_lines(
    run,
):
    clinic = (
        Clinic()
        .bill(1, total_amt=100)
        .line()
        .line()
        .bill(2, total_amt="100.01")
        .line()
        .bill(3)
    )

    assert run(
        "bill_total_reconciliation",
        clinic.add("billing_detail", tran_id=4, sr_id=1, amount=5),
    ) == [
        (2, Decimal("100.01"), 1, 100, Decimal("0.01"), "differs"),
        (3, 0, 0, 0, 0, "no_lines"),
        (4, 0, 1, 5, -5, "no_header"),
    ]


def test_receipt_reconciliation_uses_latest_version(run):
    clinic = Clinic().bill(1).line().payer().receipt(1, amount=99)
    clinic.receipt(
        1, amount=50, unapply_amount=10, created_date=datetime(2024, 7, 1, tzinfo=UTC)
    )
    clinic.applied(20).applied(20).receipt(2, amount=10).applied(11).receipt(
        3, amount=10
    )

    assert run(
        "receipt_reconciliation", clinic.add("receipt_subdetail", tran_id=4, amount=7)
    ) == [
        (2, 10, 11, 0, -1, "overapplied"),
        (3, 10, 0, 0, 10, "unaccounted"),
        (4, 0, 7, 0, -7, "no_receipt"),
    ]


def test_line_reconciliation_deduplicates_payer_lines_but_not_payment_applications(run):
    clinic = Clinic().bill(1).line(1, total_ins_paid=40, total_ins_writeoff=5)
    clinic.payer(1, adjusted_amt=5).payer(1, adjusted_amt=5).receipt(1).applied(
        20
    ).applied(20).applied(9, line_id=None)
    clinic.line(2, total_patient_paid=3).payer(adjusted_amt=2)

    assert run("line_total_reconciliation", clinic) == [(1, 2, 0, 3, 0, -2)]


def test_patient_balance_reconciliation_sums_installments_and_excludes_settled_items(
    run,
):
    clinic = (
        Clinic().bill(1).line(1, is_pending=1, pat_balance=20).payer().owed(10).owed(10)
    )
    clinic.line(2, is_pending=1, pat_balance=20).payer().owed(20, amt_adjusted=20)

    assert run("patient_balance_reconciliation", clinic) == [(1, 2, 20, 0, 0, 20)]


def test_control_totals_net_duplicate_bill_against_dropped_line(run):
    clinic = (
        Clinic()
        .bill(1)
        .bill(1)
        .line()
        .payer(adjusted_amt=5)
        .bill(2)
        .line(billing_id="?", amount=30)
    )

    assert run("mart_control_totals", clinic.receipt(1, amount=10)) == [
        ("charges", 200, 130, 70, False),
        ("gross_revenue", 10, 10, 0, True),
        ("refund", 0, 0, 0, True),
        ("write_off", 10, 5, 5, False),
    ]
