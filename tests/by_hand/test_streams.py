from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support.clinic import SERVICE_DAY, Clinic
from tests.support.compare import settings

MIDNIGHT = datetime(2024, 6, 10, tzinfo=UTC)
TICK = timedelta(microseconds=1)


@pytest.fixture(autouse=True)
def one_state_partition(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def test_receipt_landing_keeps_corrections_and_drops_duplicates(run):
    clinic = (
        Clinic()
        .receipt(1, note="a")
        .receipt(1, note="a")
        .receipt(1, note="A")
        .receipt(1)
        .receipt(None)
    )

    assert run("stream_receipt_landing", clinic, "receipt_id", "note") == [
        (1, None),
        (1, "A"),
        (1, "a"),
    ]


def test_daily_receipts_count_duplicates_and_preserve_null_sums(run):
    insurer_receipt = {
        "paid_by": "I",
        "ins_type": "P",
        "insurance_id": 1,
        "office_id": 404,
        "amount": 10,
    }
    clinic = Clinic().receipt(1, **insurer_receipt).receipt(1, **insurer_receipt)

    assert run("stream_daily_receipts", clinic) == [
        (SERVICE_DAY, 0, 2, "Mutual", 2, 20, None)
    ]


def test_bill_is_settled_only_at_zero_balance(run):
    clinic = Clinic().bill(9).line()
    for tran_id, refund in enumerate([6, 5, 4]):
        clinic.bill(tran_id).line().payer(adjusted_amt=10).receipt(1).applied(
            95, refund_amount=refund
        )

    assert run("stream_bill_balances", clinic) == [
        (0, 100, 10, 1, 89, 1, "open"),
        (1, 100, 10, 1, 90, 0, "settled"),
        (2, 100, 10, 1, 91, -1, "credit"),
    ]


def test_lines_on_either_side_of_midnight_share_six_sliding_windows(run):
    clinic = (
        Clinic()
        .bill(1)
        .line(1, created_date=MIDNIGHT - TICK)
        .line(2, created_date=MIDNIGHT, amount=None)
    )

    assert run("stream_charge_capture", clinic) == [
        (date(2024, 6, 3), None, 1, 100),
        *((date(2024, 6, day), None, 2, 100) for day in range(4, 10)),
        (date(2024, 6, 10), None, 1, 0),
    ]


def test_stream_join_matches_lines_0_to_24_hours_after_bill_across_pages(run):
    clinic = Clinic().bill(1, created_date=MIDNIGHT)
    one_day = timedelta(days=1)
    for sr_id, delay in {
        1: -TICK,
        2: 0 * TICK,
        5000: one_day - TICK,
        5001: one_day,
        9000: one_day + TICK,
    }.items():
        clinic.line(sr_id, created_date=MIDNIGHT + delay)

    assert run("stream_bill_assembly", clinic, "sr_id", "delay_seconds") == [
        (2, 0),
        (5000, 86_399),
        (5001, 86_400),
    ]


def test_new_session_starts_when_gap_exceeds_30_minutes(run):
    clinic = Clinic().bill(1)
    session_gap = timedelta(minutes=30)
    for sr_id, delay in enumerate(
        [0 * session_gap, session_gap, 2 * session_gap + TICK]
    ):
        clinic.line(
            sr_id, createdby_id=1, created_date=MIDNIGHT + delay, amount=10**sr_id
        )

    assert run("stream_entry_sessions", clinic, "amount", "line_count") == [
        (11, 2),
        (100, 1),
    ]
