"""Column expressions composed of Spark built-in functions, so they benefit from code generation.

A ``str`` argument is a column name or any other SQL expression. Frequently used expressions are written as
SQL strings, which need a single JVM call, whereas each ``Column`` operator needs several.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns, for methods such as ``agg`` that have no ``selectExpr``-style variant."""
    return [F.expr(expression) for expression in expressions]
