"""Running aggregates, ranks and medians over groups too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_E_FOLD = 1024


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results over two row ranges can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of ``value``."""
    return RunningAggregate(
        value,
        F.sum,
        lambda prefix, current: F.coalesce(prefix + current, prefix, current),
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of ``value``."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of ``value``."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    columns: Mapping[str, RunningAggregate],
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row. Keys must not be null.

    A plain window would sort a skewed key in a single task. Instead, each key is split by ``bucket``,
    which must be non-decreasing in ``order``. Buckets are aggregated in parallel, and each is then
    combined with the aggregate of all preceding buckets.
    """
    direction = F.desc if descending else F.asc
    bucketed = df.withColumn("bucket", bucket)
    bucket_keys = [*keys, "bucket"]

    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("bucket"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        bucketed.groupBy(*bucket_keys)
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
        .select(
            *bucket_keys,
            *(
                spec.aggregate(name).over(prefix_window).alias(f"before_{name}")
                for name, spec in columns.items()
            ),
        )
    )

    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The window needs the same shuffle as a sort-merge join, so a broadcast would only add work.
    return bucketed.join(prefix_aggregates.hint("merge"), bucket_keys).select(
        *df.columns,
        *(
            spec.combine(
                F.col(f"before_{name}"), spec.aggregate(spec.value).over(bucket_window)
            ).alias(name)
            for name, spec in columns.items()
        ),
    )


def magnitude_bucket(value_col: str) -> Column:
    """Return an order-preserving log-scale bucket, about 0.1% wide, for numbers of unknown range."""
    return F.expr(
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BUCKETS_PER_E_FOLD})"
    )


def exact_median(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact median per key from distinct ``value_col`` values and their ``weight_col`` frequencies.

    Spark's ``median`` collects all distinct values of a key in one buffer; this finds the middle ranks
    with a running count instead. For an even count, the result is the mean of the two middle values.
    """
    ranked = with_running_aggregates(
        counts,
        keys,
        [value_col],
        magnitude_bucket(value_col),
        {"up_to": running_sum(weight_col)},
    )
    totals = counts.groupBy(*keys).agg(F.sum(weight_col).alias("total"))
    median_rows = ranked.join(totals, list(keys)).filter(
        f"2 * up_to >= total AND 2 * (up_to - {weight_col}) <= total"
    )
    return median_rows.groupBy(*keys).agg(F.avg(value_col).alias(output_col))


def with_rank(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Rank rows by ``count_col`` in descending order. Ties share a rank, as in SQL ``RANK``.

    Only the distinct counts are sorted. Counts that sum to n have at most about sqrt(2n) distinct
    values, so the unpartitioned window stays small regardless of the row count.
    """
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        df.groupBy(count_col)
        .agg(F.count("*").alias("ties"))
        .select(
            count_col,
            (F.coalesce(F.sum("ties").over(preceding_window), F.lit(0)) + 1).alias(
                output_col
            ),
        )
    )
    return df.join(ranks, count_col).select(*df.columns, output_col)
