"""Referential integrity tests across models and source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyward.operators.assertions import count_foreign_key_violations
from tallyward.operators.joins import union_by_name
from tallyward.plans.declarations import MODELS_BY_NAME, RELATIONSHIPS, with_models
from tallyward.plans.expectations import (
    ExpectationResult,
    Relationship,
    raise_on_failure,
)
from tallyward.session import create_run_report
from tallyward.sources import Source, Sources, open_sources
from tallyward.sources.schemas import SCHEMAS

REPORT_SCHEMA = """child string, column_name string, parent string, parent_column string,
            checked bigint, failures bigint, missing_values bigint, status string"""


def model_relationship_tests(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Run the declared relationship tests to find orphaned patient and bill references.

    Failing rows are published as the view ``failing_<child>_<column>_in_<parent>``. With ``strict``, a failure
    raises ``DataTestFailure`` once all tests have run.
    """
    return check_relationships(open_sources(spark, source), RELATIONSHIPS, strict)


def check_relationships(
    src: Sources, tests: Sequence[Relationship], strict: bool = False
) -> DataFrame:
    """Report each test's counts of rows ``checked``, ``failures`` and distinct ``missing_values``.

    Unknown model or source table names are rejected before anything is built. Each model is built once,
    in dependency order, and all tests run in a single Spark query.
    """
    if not tests:
        raise ValueError("no relationship is declared")
    if unknown := {name for test in tests for name in (test.model, test.parent)} - {
        *MODELS_BY_NAME,
        *SCHEMAS,
    }:
        raise ValueError(
            f"there is no model or source table named {', '.join(sorted(unknown))}"
        )
    tables = with_models(src)
    counts = union_by_name(
        count_foreign_key_violations(
            tables[test.model], test.column, tables[test.parent], test.parent_column
        ).select(lit(index).alias("number"), "*")
        for index, test in enumerate(tests)
    )
    report_rows, results = [], []
    for test, (_, checked, failures, missing_values) in zip(
        tests, sorted(counts.collect()), strict=True
    ):
        results.append(
            ExpectationResult(
                test, failures, test.find_failures(tables[test.model], tables)
            )
        )
        results[-1].publish(f"failing_{test.model}_{test.column}_in_{test.parent}")
        test_key = (test.model, test.column, test.parent, test.parent_column)
        report_rows.append(
            (
                *test_key,
                checked,
                failures,
                missing_values,
                "fail" if failures else "pass",
            )
        )
    report = create_run_report(src.spark, report_rows, REPORT_SCHEMA)
    if strict:
        raise_on_failure(results, report)
    return report
