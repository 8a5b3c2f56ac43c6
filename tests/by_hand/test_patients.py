from datetime import date, timedelta

from tests.support.clinic import SERVICE_DAY, Clinic

JUNE = date(2024, 6, 1)


def test_new_episode_starts_when_gap_exceeds_30_days(run):
    day_30 = SERVICE_DAY + timedelta(days=30)
    day_61 = SERVICE_DAY + timedelta(days=61)
    clinic = (
        Clinic()
        .bill(1)
        .line()
        .bill(2, service_from=day_30, ref_id=None)
        .bill(3, service_from=day_61)
    )

    assert run("care_episodes", clinic) == [
        (1, 1, SERVICE_DAY, day_30, 2, 1, 100),
        (1, 2, day_61, day_61, 1, 1, 0),
    ]


def test_retention_excludes_adjustment_bills(run):
    clinic = (
        Clinic()
        .add("patient_master", id=2)
        .bill(1)
        .bill(2, service_from=date(2024, 8, 1))
        .bill(3, patient_id=2)
    )
    clinic.bill(4, patient_id=2, service_from=date(2024, 7, 31), adjustment_bill="Y")

    assert run("patient_retention", clinic) == [
        (JUNE, 0, 2, 2, 1.0),
        (JUNE, 2, 2, 1, 0.5),
    ]


def test_same_day_bill_and_payment_count_as_one_activity_day(run):
    clinic = (
        Clinic()
        .bill(1)
        .receipt(1, paid_by="P", patient_id=1)
        .receipt(2, paid_by="I", patient_id=2)
    )

    assert run("patient_activity_days", clinic) == [(1, SERVICE_DAY, None)]


def test_accounts_match_transitively_on_non_blank_name_or_number(run):
    clinic = Clinic().add(
        "patient_master", id=2, lastname=" MOSS", firstname="ida", patient_no="7"
    )
    for patient_id, patient_no in [(3, "7 "), (4, " "), (5, " ")]:
        clinic.add("patient_master", id=patient_id, patient_no=patient_no)

    assert run("duplicate_patient_accounts", clinic) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]
