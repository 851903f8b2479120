"""Helpers for running the SQL definitions in DuckDB and comparing results as multisets of rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stormledger.definitions import load_sql_definition
from stormledger.schemas import INPUT_TABLES


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against views of the input tables in ``input_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in INPUT_TABLES:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(statement))


def run_sql_definition(name: str, input_dir: str) -> pa.Table:
    """Run the named SQL definition against the input tables in ``input_dir``."""
    return run_sql(load_sql_definition(name), input_dir)


def get_executed_plan(rows: DataFrame) -> str:
    """Return the physical plan as text. After the rows are collected, this is the final adaptive plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def count_rows_by_task(rows: DataFrame) -> list[int]:
    """Return the row count of each final-stage task, omitting tasks with no output."""
    partition_ids = rows.selectExpr("*", "spark_partition_id() AS task").toArrow()[
        "task"
    ]
    return list(Counter(partition_ids.to_pylist()).values())


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, replacing NaN with the string ``nan`` so that it compares equal to itself."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    columns = (
        ["nan" if value != value else value for value in column.to_pylist()]
        for column in table.columns
    )
    return list(zip(*columns))


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so that rounding errors cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-10)
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual_counts = Counter(tuples(actual))
    expected_counts = Counter(expected)
    unexpected, missing = (
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    mismatches = [
        pair
        for pair in zip(unexpected, missing)
        if not all(_is_close(*values) for values in zip(*pair, strict=True))
    ]
    assert len(unexpected) == len(
        missing
    ), f"{actual_counts.total()} rows for {expected_counts.total()}: {unexpected[:3]} for {missing[:3]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as {mismatches[0][0]} for {mismatches[0][1]}"


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same column names and rows."""
    assert actual.schema.names == expected.schema.names
    assert_rows(actual, tuples(expected))
