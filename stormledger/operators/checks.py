"""Declarative data quality checks and their enforcement."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional weight column giving the number of records that each row of a model represents.
ROW_COUNT_COLUMN = "copies"


class DataQualityError(Exception):
    """Raised when data quality checks fail. The tables and check results are still written."""


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


@dataclass(frozen=True)
class NotNull:
    """Count one failure for each row of ``model`` in which ``column`` is null."""

    model: str
    column: str
    name: ClassVar[str] = "not_null"

    def count(self, df: DataFrame, row_weight: Column) -> DataFrame:
        """Return a single row with ``checked_rows`` and ``failures``."""
        null_weight = F.when(F.col(self.column).isNull(), row_weight)
        return df.agg(
            _sum_or_zero(row_weight).alias("checked_rows"),
            _sum_or_zero(null_weight).alias("failures"),
        )


@dataclass(frozen=True)
class Unique:
    """Count one failure for each non-null value of ``column`` that is duplicated in ``model``."""

    model: str
    column: str
    name: ClassVar[str] = "unique"

    def count(self, df: DataFrame, row_weight: Column) -> DataFrame:
        """Return a single row with ``checked_rows`` and ``failures``."""
        value_counts = df.groupBy(self.column).agg(F.sum(row_weight).alias("n_records"))
        is_duplicate = F.col(self.column).isNotNull() & (F.col("n_records") > 1)
        return value_counts.agg(
            _sum_or_zero(F.col("n_records")).alias("checked_rows"),
            F.count_if(is_duplicate).alias("failures"),
        )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicated non-null values as ``unique_field``, with their counts in ``n_records``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count("*").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def run_checks(
    models: Mapping[str, DataFrame], checks: Sequence[NotNull | Unique]
) -> DataFrame:
    """Return one result row per check. All checks run in a single query, so one failure never masks another."""

    def evaluate_check(check: NotNull | Unique) -> DataFrame:
        df = models[check.model]
        has_failures = F.col("failures") != 0
        return check.count(
            df, F.col(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in df.columns else F.lit(1)
        ).select(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("test"),
            "checked_rows",
            "failures",
            has_failures.alias("should_warn"),
            has_failures.alias("should_error"),
        )

    results = reduce(DataFrame.union, map(evaluate_check, checks))
    summary = results.agg(
        F.collect_list(F.struct(*results.columns)).alias("results"),
        (~F.bool_or("should_error")).alias("gate_passed"),
    )
    return summary.select(F.inline("results"), "gate_passed")


def enforce_checks(results: DataFrame) -> None:
    """Raise ``DataQualityError`` if any result from ``run_checks`` is an error."""
    failed_checks = results.filter("should_error").collect()
    if failed_checks:
        raise DataQualityError(
            "; ".join(
                f"{row.test}({row.model}.{row.column_name}): {row.failures}"
                for row in failed_checks
            )
        )
