"""Operations on regular time series, such as one row per location and epoch hour.

The windows here run over rows that are already unique per key and time step. Each window partition
is therefore bounded by the time range, regardless of how many raw rows the key had.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# With a dozen columns, this many rows take about 100 MB in a task's hash table.
ROWS_PER_TASK = 500_000

_RANGE_CHUNK_SIZE = 4096


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data. The explicit partition count prevents AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_task_count(*dfs: DataFrame) -> int:
    """Return the task count for ``dfs``: one per ``ROWS_PER_TASK`` rows, and at least one per core."""
    row_count = sum(df.count() for df in dfs)
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        dfs[0].sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_row_count(df: DataFrame, *keys: str) -> DataFrame:
    """Count stored rows and repartition them to a bounded size before grouping by nearly unique ``keys``.

    Otherwise Spark runs a partial aggregation in each scan task, which fills memory and removes few rows.
    The subsequent aggregation needs no additional shuffle.
    """
    return df.repartition(estimate_task_count(df), *keys)


def explode_range(
    df: DataFrame, output_col: str, start: str, end: str, shared: bool = False
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, dropping rows with an empty range.

    The range is generated in chunks to keep array sizes bounded. If ``shared`` is set, the chunks are
    repartitioned so that a long range is distributed across tasks.
    """
    chunks = df.selectExpr(
        "*",
        f"explode(IF({start} <= {end}, sequence({start}, {end}, {_RANGE_CHUNK_SIZE}), NULL)) AS chunk",
    )
    if shared:
        chunks = repartition_for_compute(chunks)
    explode_expr = f"explode(sequence(chunk, least(chunk + {_RANGE_CHUNK_SIZE - 1}, {end}))) AS {output_col}"
    return chunks.selectExpr("* EXCEPT (chunk)", explode_expr)


def forward_fill(
    columns: Sequence[str], keys: Sequence[str], *order: str
) -> dict[str, Column]:
    """Return expressions that fill each column with its last non-null value, with no lookback limit."""
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return {name: F.last(name, ignorenulls=True).over(fill_window) for name in columns}


def join_future_hours(
    series: DataFrame,
    keys: Sequence[str],
    current: Column,
    future: Column,
    horizon: int,
) -> DataFrame:
    """Pair each row of an hourly series with the rows of the same key 0 to ``horizon`` hours later.

    ``series`` must have one row per key and ``hour``. The result has ``hours_ahead``, ``now`` (``current``
    on the earlier row) and ``later`` (``future`` on the later row). Rows are collected into blocks of
    ``horizon`` hours, and pairs are generated from each block and the next, so pairs are never shuffled.
    """
    step_struct = F.struct("hour", current.alias("now"), future.alias("later"))
    next_block = F.lead("steps").over(Window.partitionBy(*keys).orderBy("block"))
    return (
        series.groupBy(*keys, F.expr(f"floor(hour / {horizon}) AS block"))
        .agg(F.collect_list(step_struct).alias("steps"))
        .select("steps", next_block.alias("successor"))
        .selectExpr("steps", "coalesce(concat(steps, successor), steps) AS reach")
        .selectExpr("reach", "explode(steps) AS origin")
        .selectExpr("origin", "explode(reach) AS target")
        .selectExpr(
            "target.hour - origin.hour AS hours_ahead", "origin.now", "target.later"
        )
        .filter(f"hours_ahead BETWEEN 0 AND {horizon}")
    )
