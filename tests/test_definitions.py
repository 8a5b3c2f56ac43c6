"""Test job query plans, output types and source table usage, and check that every SQL definition is used."""

import inspect

import pytest

from tallyward.definitions import DEPENDENCY_PATTERN, get_definition_files
from tallyward.jobs import get_jobs, get_year_end_jobs
from tallyward.sources import Sources
from tests.support.column_types import declared_types
from tests.support.compare import get_query_plan

JOBS = get_jobs() | get_year_end_jobs()
JOBS_WITH_DEFINITIONS = sorted(JOBS.keys() & get_definition_files().keys())

# These jobs compute a grand total, persist data or branch on a row count, so empty input is a special case.
EMPTY_INPUT_SENSITIVE_JOBS = """
    office_month_summary referral_revenue mart_control_totals final_bill_table receipt_quarantine audit_sample
    procedure_pairs settlement_groups plan_payment_index stream_bill_balances stream_charge_capture
""".split()

# Name prefixes of the tables that each job must not read.
UNUSED_TABLES = {
    "receivable_aging": ("receipt", "patient", "case", "fee", "party", "code"),
    "write_offs_net_revenue": (
        "billing_header",
        "billing_aging",
        "patient",
        "case",
        "fee",
        "party",
        "code",
    ),
    "anchored_charges": ("receipt", "billing_aging", "patient_type", "party"),
    "first_visit_counts": ("receipt", "billing_aging", "patient_type", "party"),
    "charge_items": ("receipt", "billing_aging"),
    "dropped_bill_lines": (
        "receipt",
        "billing_aging",
        "billing_subdetail",
        "patient_type",
        "fee",
        "party",
    ),
    "denial_risk": ("receipt", "billing_aging", "patient", "fee", "party", "code"),
}


def assert_valid_result(name, result_df):
    plan = get_query_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]
    assert result_df.dtypes == declared_types(name, result_df.dtypes)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITH_DEFINITIONS))
def test_jobs_without_sql_definition_have_valid_plans_and_types(
    spark, messy, tmp_path, name
):
    options = (
        {"output": str(tmp_path)}
        if "output" in inspect.signature(JOBS[name]).parameters
        else {}
    )

    assert_valid_result(name, JOBS[name](spark, messy, **options))


@pytest.mark.parametrize("name", UNUSED_TABLES)
def test_job_does_not_read_unused_tables(spark, messy, name):
    src = Sources.from_folder(spark, messy)
    accessed_tables = set()

    JOBS[name](
        spark, Sources(spark, lambda table: accessed_tables.add(table) or src[table])
    )

    assert not [
        table for table in accessed_tables if table.startswith(UNUSED_TABLES[name])
    ]


def test_every_sql_definition_is_used_by_a_job_or_another_definition():
    dependency_lists = [
        deps
        for path in get_definition_files().values()
        for deps in DEPENDENCY_PATTERN.findall(path.read_text())
    ]

    assert get_definition_files().keys() <= JOBS.keys() | set(
        ", ".join(dependency_lists).split(", ")
    )
