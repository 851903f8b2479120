"""Expressions for parsing numbers from dirty strings and handling NaN or infinite doubles.

Spark sorts NaN above every number, so ``NaN > 35`` is true. Wrap a measure in
``NAN_TO_NULL_SQL`` or ``FINITE_OR_NULL_SQL`` before comparing it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL templates that replace NaN, or any non-finite value, with null. ``{0}`` is the placeholder for the value.
NAN_TO_NULL_SQL = "nanvl({0}, NULL)"
FINITE_OR_NULL_SQL = "IF(abs({0}) < double('inf'), {0}, NULL)"

_COUNT_PATTERN = r"\A[0-9]{1,9}\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
_DECIMAL_PART_PATTERNS = (r"\A[ +-]*([0-9]*)", r"\.([0-9]*)", r"[eE]([+-]?[0-9]+)")


def is_finite(*values: str) -> Column:
    """Return a predicate matching rows in which none of the values is null, NaN or infinite."""
    return F.expr(" AND ".join(f"abs({value}) < double('inf')" for value in values))


def parse_count(text: str) -> Column:
    """Parse a string of one to nine ASCII digits as a bigint; return null for anything else."""
    return F.expr(
        f"IF({text} RLIKE r'{_COUNT_PATTERN}', try_cast({text} AS bigint), NULL)"
    )


def lenient_count(text: str) -> Column:
    """Parse a decimal with optional sign, fraction, exponent and surrounding spaces, truncating toward zero.

    Invalid input and values that overflow 64 bits return 0. The cast to double is only a range check. The
    fraction is truncated with string operations, because any cast would round it.
    """
    whole, fraction, exponent = (
        f"regexp_extract({text}, r'{pattern}')" for pattern in _DECIMAL_PART_PATTERNS
    )
    num_digits = f"length({whole}) + coalesce(try_cast({exponent} AS int), 0)"
    digits = f"concat(IF(ltrim({text}) LIKE '-%', '-', ''), rpad(concat({whole}, {fraction}), {num_digits}, '0'))"
    is_valid = f"{text} RLIKE r'{_DECIMAL_PATTERN}' AND abs(try_cast({text} AS double)) BETWEEN 1 AND 1e19"
    truncated = F.expr(f"IF({is_valid}, try_cast({digits} AS bigint), NULL)")
    return F.coalesce(parse_count(text), truncated, F.lit(0))


def safe_corr(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate over rows with non-null ``x``; null if either column is constant.

    ``corr`` fails on a constant column in ANSI mode, and floating-point error can give such a column a tiny
    nonzero variance, so constant columns are detected by comparing min and max.
    """
    y = f"IF({x} IS NULL, NULL, {y})"
    return F.expr(
        f"""IF(min({x}) < max({x}) AND min({y}) < max({y}),
               try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"""
    )
