"""Tests that streaming jobs match their SQL definitions regardless of arrival order or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyward.jobs import get_jobs
from tallyward.sources import Sources
from tallyward.sources.files import MarkerFolder
from tallyward.streaming.payments import stream_receipt_landing
from tests.support.compare import assert_matches_definition, to_multiset, settings
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_tables

STREAMED_TABLES = {
    "stream_receipt_landing": ["receipt_detail"],
    "stream_daily_receipts": ["receipt_detail"],
    "stream_bill_balances": ["receipt_subdetail"],
    "stream_charge_capture": ["billing_detail"],
    "stream_entry_sessions": ["billing_detail"],
    "stream_bill_assembly": ["billing_header", "billing_detail"],
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def split_into_two_batches(streamed_tables: list[str]) -> list[dict]:
    """Generate messy tables and split the streamed ones into two batches.

    Row order is random, so duplicates, consecutive events, and bills and their lines can land in different batches.
    """
    tables = generate_messy_tables(seed=2)
    return [
        tables | {name: tables[name][::2] for name in streamed_tables},
        {name: tables[name][1::2] for name in streamed_tables},
    ]


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_after_restart(spark, tmp_path, name):
    for batch in split_into_two_batches(STREAMED_TABLES[name]):
        source = write_tables(tmp_path / "source", batch)
        result = get_jobs()[name](spark, source, str(tmp_path / "output"))

    assert_matches_definition(result, name, source)


@pytest.mark.parametrize("name", ["stream_bill_balances", "stream_charge_capture"])
def test_replay_of_written_but_unacknowledged_batch_is_idempotent(
    spark, tmp_path, monkeypatch, name
):
    first_batch, second_batch = split_into_two_batches(STREAMED_TABLES[name])
    source = write_tables(tmp_path / "source", first_batch)
    output = str(tmp_path / "output")
    add_marker = MarkerFolder.add

    def commit_then_fail(*args):
        add_marker(*args)
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(MarkerFolder, "add", commit_then_fail)
        get_jobs()[name](spark, source, output)
    write_tables(tmp_path / "source", second_batch)

    assert_matches_definition(get_jobs()[name](spark, source, output), name, source)


def test_receipts_with_null_id_are_quarantined(spark, messy, tmp_path):
    stream_receipt_landing(spark, messy, str(tmp_path))

    receipts = Sources.from_folder(spark, messy)["receipt_detail"]
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/receipts_without_id")
    ) == to_multiset(receipts.filter("receipt_id is null"))
