"""Test the charge model against hand-calculated results. Each rule uses its own bills in a shared dataset."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from tallyward.functions.dates import AGE_BUCKETS, utc_today
from tallyward.models.charges import receivable_aging
from tallyward.plans.views import charge_data
from tests.support.clinic import SERVICE_DAY, Clinic

AS_OF = date(2024, 12, 31)
BUCKET_BY_AGE = {
    -5: "ar_30",
    30: "ar_30",
    31: "ar_30_60",
    60: "ar_30_60",
    61: "ar_60_90",
    90: "ar_60_90",
    91: "ar_90",
}
PENDING = {"is_pending": 1, "pat_balance": 5}


def add_labels(clinic):
    clinic.add("party_master", kind="employee", srno=2, name="Solo")
    clinic.bill(1, doctor_id=1, perf_provider_id=2, createdby_id=1).line().payer()
    clinic.bill(2).line(billing_qty=3)
    clinic.bill(3).line(billing_id=None).case("CAST").payer()
    clinic.bill(4).line(form_flag="U", service_date=date(2024, 1, 2)).case(
        "CAST"
    ).payer()
    clinic.bill(5, patient_id=404).line().payer()


def add_anchors(clinic):
    clinic.bill(10).line(ins_min_line_id=1).payer(-1, adjusted_amt=5).payer(
        1, insurance_id=1, adjusted_amt=30
    )
    clinic.bill(11).line(ins_min_line_id=1).payer(2, insurance_id=1)
    clinic.bill(12, adjustment_bill="Y").line().payer()
    clinic.bill(13).bill(13).line().line().line().payer().payer()
    clinic.bill(14).line().payer().bill(15, bill_no=14).line().payer()


def add_fees(clinic):
    periods = [(1, 1, 7, 40), (2, 1, 7, 40), (2, 6, 12, 45)]
    for schedule_id, start, end, price in periods:
        period = {"from_date": date(2024, start, 1), "to_date": date(2024, end, 1)}
        clinic.add(
            "fee_schedule",
            fee_schedule_id=schedule_id,
            sr_id=start,
            cpt_code="XRAY",
            approved_amt=price,
            **period
        )
    for tran_id, service_date in {
        20: date(2024, 1, 1),
        21: date(2024, 1, 2),
        22: date(2024, 7, 1),
    }.items():
        clinic.bill(tran_id).line(fee_schedule_id=1, service_date=service_date).payer()
    clinic.bill(23).line(fee_schedule_id=2).payer()


def add_first_visits(clinic):
    clinic.add("patient_master", id=2)
    clinic.bill(30, patient_id=2).line(billing_id="unknown").payer()
    clinic.bill(31, patient_id=2).line().payer(-1).payer(1, insurance_id=1)
    clinic.bill(32, patient_id=2, ref_id=31).line().payer()
    clinic.bill(33, patient_id=2, ref_id=None).line().payer(-1).payer(
        1001, insurance_id=1
    )
    clinic.bill(34, patient_id=2, ref_id=None).line().payer()


def add_balances(clinic):
    clinic.bill(40).line(**PENDING).payer().owed(10).owed(10).owed(10, amt_adjusted=25)
    clinic.bill(41).line(**PENDING).payer()
    clinic.bill(42, service_from=None).line(**PENDING).payer().owed(10)
    clinic.bill(43).line(
        is_pending=1, ins_balance=70, resp_party_id=8, resp_party_type="CI"
    )
    clinic.payer(1, ins_srid=7, ins_category="I").payer(
        2, ins_srid=8, ins_category="I", insurance_id=1
    )
    clinic.bill(44).line().payer()
    for receipt_id, (payment_type, amount) in enumerate(
        [("C", 1), ("A", 10), (None, 100)]
    ):
        clinic.receipt(receipt_id, payment_type=payment_type).applied(amount)
    for age in BUCKET_BY_AGE:
        clinic.bill(1000 + age, service_from=AS_OF - timedelta(days=age)).line(
            **PENDING
        ).payer().owed(10)


def add_extremes(clinic):
    clinic.bill(50).line(1, amount="9999999999999999.99").payer().line(
        2, amount="9999999999999999.98"
    ).payer()
    clinic.bill(51).bill(51)
    for sr_id in range(10):
        clinic.line(sr_id, amount="9999999999999999.99").payer(
            adjusted_amt="9999999999999999.99"
        )


@pytest.fixture(scope="module")
def on_bill(spark, folder_of):
    """Return a function that selects columns from a bill's rows, with the patient's row first."""
    clinic = Clinic()
    for add_rows in (
        add_labels,
        add_anchors,
        add_fees,
        add_first_visits,
        add_balances,
        add_extremes,
    ):
        add_rows(clinic)
    rows_by_bill = defaultdict(list)
    for row in sorted(
        charge_data(spark, folder_of(clinic.tables), AS_OF).collect(),
        key=lambda row: row.plan_id,
    ):
        rows_by_bill[int(row.bill_no)].append(row)
    return lambda bill_no, *columns: [
        tuple(row[name] for name in columns) for row in rows_by_bill[bill_no]
    ]


def test_name_separator_applies_to_providers_not_clerks_and_partial_names_are_null(
    on_bill,
):
    assert on_bill(1, "provider", "bill_created_by", "performing_provider") == [
        ("Lund, Kim", "LundKim", None)
    ]


def test_line_without_payers_counts_quantity_with_zero_charge(on_bill):
    assert on_bill(2, "insurance_plan", "plan_id", "cpt_count", "charges") == [
        ("(Zero Charge)", 0, 3, 0)
    ]


def test_form_flag_determines_reported_values_but_not_lookup_code(on_bill):
    columns = ("billing_id", "cpt_descr", "actual_date")

    assert on_bill(3, *columns) == [(None, "Plaster cast", SERVICE_DAY)]
    assert on_bill(4, *columns) == [("CAST", "X-ray", date(2024, 1, 2))]


def test_excludes_unknown_patients_and_procedures(on_bill):
    assert on_bill(5) == on_bill(30) == []


def test_assigns_charge_to_first_insurer_and_write_offs_to_each_payer(on_bill):
    assert on_bill(
        10, "insurance_carrier", "charges", "pat_write_off", "ins_write_off"
    ) == [
        ("Patient Responsible", None, 5, 0),
        ("Mutual", 100, 0, 30),
    ]


def test_charge_is_null_when_first_insurer_reference_is_stale(on_bill):
    assert on_bill(11, "cpt_count", "charges") == [(None, None)]


def test_adjustment_bill_is_not_counted_as_charge(on_bill):
    assert on_bill(12, "charges", "adjustment_plus") == [(0, 100)]


def test_duplicates_multiply_amounts_but_not_visit_count(on_bill):
    assert on_bill(13, "charges", "patient_visit_count") == [(2 * 3 * 2 * 100, 1)]


def test_bills_with_same_number_aggregate_into_one_row(on_bill):
    assert on_bill(14, "charges", "patient_visit_count") == [(200, 2)]


def test_fee_date_bounds_are_exclusive(on_bill):
    assert [on_bill(bill_no, "allowed_amount") for bill_no in (20, 21, 22)] == [
        [(None,)],
        [(40,)],
        [(None,)],
    ]


def test_overlapping_fee_periods_double_count_line_amounts(on_bill):
    assert on_bill(23, "allowed_amount", "charges", "patient_visit_count") == [
        (85, 200, 1)
    ]


def test_patient_is_counted_on_first_payer_of_first_valid_line(on_bill):
    assert on_bill(31, "patient_count", "patient_visit_count") == [(0, 0), (1, 1)]
    assert on_bill(32, "patient_count", "patient_visit_count") == [(0, 0)]


def test_null_visit_ids_count_as_one_visit_and_patient_ranks_before_rebilled_insurer(
    on_bill,
):
    assert on_bill(33, "patient_visit_count") == [(1,), (0,)]
    assert on_bill(34, "patient_visit_count") == [(0,)]


def test_balance_sums_instalments_without_netting_negative_balances(on_bill):
    assert on_bill(40, "pat_balance_due", "total_balance_due") == [(20, 20)]


def test_pending_line_without_open_items_has_null_balance(on_bill):
    assert on_bill(41, "pat_balance_due", "total_balance_due", *AGE_BUCKETS) == [
        (None, None, 0, 0, 0, None)
    ]


def test_undated_balance_is_excluded_from_aging_buckets(on_bill):
    assert on_bill(42, "total_balance_due", *AGE_BUCKETS) == [(10, 0, 0, 0, 0)]


def test_assigns_insurer_balance_only_to_responsible_policy(on_bill):
    assert on_bill(43, "ins_balance_due") == [(0,), (70,)]


def test_net_revenue_excludes_adjustments_and_null_payment_types(on_bill):
    assert on_bill(44, "pat_net_revenue", "ins_net_revenue", "total_net_revenue") == [
        (1, 0, 1)
    ]


@pytest.mark.parametrize(("age", "bucket"), BUCKET_BY_AGE.items())
def test_aging_bucket_boundaries(on_bill, age, bucket):
    assert on_bill(1000 + age, *AGE_BUCKETS) == [
        tuple(10 if name == bucket else 0 for name in AGE_BUCKETS)
    ]


def test_sums_maximum_amounts_without_precision_loss(on_bill):
    assert str(on_bill(50, "charges")[0][0]) == "19999999999999999.97"
    assert (
        list(map(str, on_bill(51, "charges", "total_write_off")[0]))
        == ["199999999999999999.80"] * 2
    )


def test_aging_as_of_date_defaults_to_today(spark, folder_of):
    clinic = (
        Clinic()
        .bill(1, service_from=utc_today() - timedelta(days=45))
        .line(**PENDING)
        .payer()
        .owed(10)
    )

    assert tuple(
        receivable_aging(spark, folder_of(clinic.tables)).select(AGE_BUCKETS).first()
    ) == (0, 10, 0, 0)
