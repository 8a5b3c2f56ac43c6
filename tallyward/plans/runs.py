"""Entry points that build all five models, test them, or build and test each in turn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyward.operators.joins import union_by_name
from tallyward.plans.declarations import EXPECTATIONS, MODELS, with_models
from tallyward.plans.expectations import raise_on_failure, run_expectations
from tallyward.session import create_run_report
from tallyward.sources import Source, open_sources


def model_run(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Create or replace a view named after each model, and report its row and column counts."""
    src = open_sources(spark, source)
    built_models = {}
    for model in MODELS:
        built_models[model.name] = model.build(src, as_of, built_models)
        model.publish(built_models[model.name])
    return union_by_name(
        spark.table(model.name).agg(
            lit(model.name).alias("model"),
            lit(model.layer).alias("layer"),
            count("*").alias("row_count"),
            lit(len(spark.table(model.name).columns)).alias("column_count"),
        )
        for model in MODELS
    )


def model_tests(spark: SparkSession, source: Source, strict: bool = False) -> DataFrame:
    """Run every declared data test and report pass or fail for each.

    Failing rows are published as the view ``failing_<model>_<column>_<test>``. With ``strict``, a
    failure raises ``DataTestFailure`` once all tests have run.
    """
    tables = with_models(open_sources(spark, source))
    results = run_expectations(
        EXPECTATIONS, {model.name: tables[model.name] for model in MODELS}, tables
    )
    report_rows = []
    for result in results:
        test_key = (
            result.expectation.model,
            result.expectation.column,
            result.expectation.test,
        )
        report_rows.append(
            (*test_key, result.failures, "fail" if result.failures else "pass")
        )
    report = create_run_report(
        spark,
        report_rows,
        "model string, column_name string, test string, failures bigint, status string",
    )
    if strict:
        raise_on_failure(results, report)
    return report


def model_build(
    spark: SparkSession, source: Source, as_of: date | None = None, strict: bool = False
) -> DataFrame:
    """Build, publish and test each model in turn, skipping those downstream of a failed model.

    A skipped model is not published, and its view from any previous run is dropped. With ``strict``, a failure
    raises ``DataTestFailure`` once the unaffected models have been built.
    """
    src = open_sources(spark, source)
    passed_models, results, report_rows = {}, [], []
    for model in MODELS:
        if not all(name in passed_models for name in model.reads):
            spark.catalog.dropTempView(model.name)
            report_rows.append((model.name, "skipped", None, None))
            continue
        df = model.build(src, as_of, passed_models)
        model.publish(df)
        model_results = run_expectations(
            EXPECTATIONS,
            {model.name: df},
            with_models(src, as_of).with_tables(**passed_models),
        )
        failed_tests = sum(1 for result in model_results if result.failures)
        if not failed_tests:
            passed_models[model.name] = df
        results += model_results
        report_rows.append(
            (
                model.name,
                "failed" if failed_tests else "passed",
                failed_tests,
                df.count(),
            )
        )
    report = create_run_report(
        spark,
        report_rows,
        "model string, status string, failed_tests bigint, row_count bigint",
    )
    if strict:
        raise_on_failure(results, report)
    return report
