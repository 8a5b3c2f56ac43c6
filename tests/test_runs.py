"""Tests for the side effects of model runs: views, failure handling and restarts."""

from datetime import date

import pytest

from tallyward.plans import runs, views
from tallyward.plans.expectations import DataTestFailure
from tests.support.clinic import Clinic
from tests.support.compare import to_multiset


def make_valid_clinic() -> Clinic:
    return (
        Clinic()
        .bill(1)
        .line()
        .payer()
        .receipt(1, paid_by="P", patient_id=1, amount=100)
        .applied(100)
    )


@pytest.fixture(scope="module")
def with_a_repeated_receipt(folder_of):
    return folder_of(make_valid_clinic().receipt(1).tables)


def test_runs_all_checks_and_publishes_failing_rows(spark, with_a_repeated_receipt):
    with pytest.raises(DataTestFailure) as exc_info:
        runs.model_tests(spark, with_a_repeated_receipt, strict=True)

    assert to_multiset(exc_info.value.report.select("status")) == {
        ("pass",): 4,
        ("fail",): 1,
    }
    assert to_multiset(spark.table("failing_receipt_lines_receipt_id_unique")) == {
        (1, 2): 1
    }


def test_single_model_publishes_all_rows_and_logs_failures(
    spark, with_a_repeated_receipt, caplog
):
    views.receipt_lines(spark, with_a_repeated_receipt)

    assert spark.sql("select count(*) from receipt_lines").first()[0] == 2
    assert "unique on receipt_lines.receipt_id: 1 failures" in caplog.text
