"""Helpers for comparing Spark results against DuckDB and inspecting query plans."""

import io
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyward.definitions import build_definition_query
from tallyward.sources.schemas import SCHEMAS


class ShuffleMetrics(NamedTuple):
    columns: list[str]
    rows: int
    partitions: int


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the source tables in ``data_dir`` and any extra named tables."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(
        result_df.toArrow(), run_sql(data_dir, build_definition_query(name))
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, including duplicates, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, err_msg=name
        )


def to_multiset(df: DataFrame) -> Counter:
    """Collect the DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.collect()))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute the query and return the columns, row count and partition count of each shuffle."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append(
                ShuffleMetrics(
                    list(node.schema().fieldNames()),
                    records_written,
                    node.numPartitions(),
                )
            )
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


def count_python_workers(df: DataFrame) -> int:
    """Return the peak number of concurrent Python workers per task, counting one per Python operator in a stage."""

    def count_workers(node) -> list[int]:
        """Return the worker count for this node's task, followed by the maximum for each child subtree."""
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_workers(node.initialPlan())
        child_counts = [
            count_workers(node.children().apply(i))
            for i in range(node.children().size())
        ]
        combine = max if node.nodeName() == "Union" else sum
        task_workers = combine(counts[0] for counts in child_counts) + bool(
            re.search("Python|Arrow|Pandas", node.nodeName())
        )
        return [
            0 if node.nodeName().endswith("Exchange") else task_workers,
            *map(max, child_counts),
        ]

    return max(count_workers(df._jdf.queryExecution().executedPlan()))


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
