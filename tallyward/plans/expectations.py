"""Declare, run and report column-level data tests on models."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyward.operators.assertions import (
    find_null_rows,
    find_orphaned_rows,
    find_duplicate_keys,
    find_unaccepted_values,
)
from tallyward.operators.joins import union_by_name
from tallyward.sources import Sources

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Expectation:
    """A data test on one column. ``find_failures`` takes the model's DataFrame and all tables keyed by name."""

    model: str
    column: str
    test: str
    find_failures: Callable[[DataFrame, Sources], DataFrame]

    def __str__(self) -> str:
        return f"{self.test} on {self.model}.{self.column}"


@dataclass(frozen=True)
class Relationship(Expectation):
    """A referential integrity test: the column's values must exist in ``parent_column`` of ``parent``."""

    parent: str
    parent_column: str

    def __str__(self) -> str:
        return f"{super().__str__()} to {self.parent}.{self.parent_column}"


@dataclass(frozen=True)
class ExpectationResult:
    """An expectation's failure count and its failing rows or values."""

    expectation: Expectation
    failures: int
    failing_rows: DataFrame

    def __str__(self) -> str:
        return f"{self.expectation}: {self.failures} failures"

    def publish(self, view_name: str) -> None:
        """Register the failing rows as a temporary view and log the result."""
        self.failing_rows.createOrReplaceTempView(view_name)
        log.log(logging.WARNING if self.failures else logging.INFO, "%s", self)


class DataTestFailure(Exception):
    """Raised at the end of a strict run if any test failed. ``report`` holds the full run report."""

    def __init__(self, failed: Sequence[ExpectationResult], report: DataFrame):
        super().__init__("; ".join(map(str, failed)))
        self.failed = failed
        self.report = report


def not_null(model: str, column: str) -> Expectation:
    return Expectation(
        model, column, "not_null", lambda df, src: find_null_rows(df, column)
    )


def unique(model: str, column: str) -> Expectation:
    return Expectation(
        model, column, "unique", lambda df, src: find_duplicate_keys(df, [column])
    )


def accepted_values(model: str, column: str, values: Sequence) -> Expectation:
    return Expectation(
        model,
        column,
        "accepted_values",
        lambda df, src: find_unaccepted_values(df, column, values),
    )


def relationships(
    model: str, column: str, parent: str, parent_column: str
) -> Relationship:
    """Expect every non-null value to exist in ``parent_column`` of ``parent``, a source table or a model."""

    def find_orphans(df: DataFrame, src: Sources) -> DataFrame:
        return find_orphaned_rows(df, column, src[parent], parent_column)

    return Relationship(
        model, column, "relationships", find_orphans, parent, parent_column
    )


def run_expectations(
    expectations: Iterable[Expectation], models: Mapping[str, DataFrame], src: Sources
) -> list[ExpectationResult]:
    """Run the expectations that apply to ``models`` in a single Spark query.

    Each result is logged, and its failing rows are published as the view ``failing_<model>_<column>_<test>``.
    """
    tests = [test for test in expectations if test.model in models]
    if not tests:
        return []
    failing_dfs = [test.find_failures(models[test.model], src) for test in tests]
    indexed_failures = union_by_name(
        df.select(lit(index).alias("number")) for index, df in enumerate(failing_dfs)
    )
    counts = dict(indexed_failures.groupBy("number").count().collect())
    results = [
        ExpectationResult(test, counts.get(index, 0), failing_dfs[index])
        for index, test in enumerate(tests)
    ]
    for test, result in zip(tests, results):
        result.publish(f"failing_{test.model}_{test.column}_{test.test}")
    return results


def raise_on_failure(results: Iterable[ExpectationResult], report: DataFrame) -> None:
    if failed := [result for result in results if result.failures]:
        raise DataTestFailure(failed, report)
