"""Test the command-line interface and its data source options."""

import inspect

import pytest

from tallyward import cli
from tallyward.jobs import get_jobs, get_year_end_jobs
from tallyward.sources import Sources
from tests.support.clinic import Clinic
from tests.support.compare import to_multiset


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda: spark)


def test_every_job_is_documented_and_listed(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])

    help_tokens = capsys.readouterr().out.split()
    assert all(
        name in help_tokens and inspect.getdoc(job) for name, job in get_jobs().items()
    )
    assert all(map(inspect.getdoc, get_year_end_jobs().values()))


def test_options_are_passed_to_job(spark, folder_of, tmp_path):
    source = folder_of(
        Clinic().bill(1).line(is_pending=1, pat_balance=10).payer().owed(10).tables
    )

    exit_code = cli.main(
        [
            "receivable_aging",
            source,
            "--as-of",
            "2024-08-01",
            "--save",
            f"{tmp_path}/aging",
        ]
    )

    assert exit_code == 0
    assert spark.read.parquet(f"{tmp_path}/aging").first().ar_30_60 == 10


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_output_formats_preserve_special_characters(
    spark, folder_of, tmp_path, file_format
):
    note = 'said "später",\nagain'
    source = folder_of(Clinic().receipt(1, note=note).tables)

    cli.main(
        ["receipt_lines", source, "--save", f"{tmp_path}/rows", "--format", file_format]
    )

    saved_df = spark.read.load(
        f"{tmp_path}/rows", format=file_format, header=True, multiLine=True, escape='"'
    )
    assert to_multiset(saved_df.select("note")) == {(note,): 1}


def test_failed_data_test_prints_report_and_sets_exit_code(folder_of, capsys):
    assert cli.main(["model_tests", folder_of(Clinic().receipt(None).tables)]) == 1
    assert "fail" in capsys.readouterr().out


def test_reads_sources_from_catalog(spark, folder_of, capsys):
    src = Sources.from_folder(
        spark, folder_of(Clinic().bill(1, patient_id=4711).tables)
    )
    for name in ("billing_header", "receipt_detail"):
        src[name].selectExpr(
            "'extra' as loaded_by", *reversed(src[name].columns)
        ).createOrReplaceGlobalTempView(name)

    assert cli.main(["patient_activity_days", "global_temp", "--catalog"]) == 0
    assert "4711" in capsys.readouterr().out
