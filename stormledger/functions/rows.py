"""Helpers for generating rows from columns and literals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stack(label_column: str, rows: Mapping[str, Mapping[str, str]]) -> Column:
    """Return a generator expression with one row per entry: its key in ``label_column``, then its SQL columns."""

    def to_struct_sql(name: str, columns: Mapping[str, str]) -> str:
        fields = (
            f"{value} AS {column}"
            for column, value in {label_column: f"'{name}'", **columns}.items()
        )
        return f"struct({', '.join(fields)})"

    return F.expr(
        f"inline(array({', '.join(to_struct_sql(name, columns) for name, columns in rows.items())}))"
    )


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a one-row DataFrame for selecting literals. Unlike ``createDataFrame``, it starts no Python worker."""
    return spark.range(0, 1, numPartitions=1).select()
