"""Helpers for running NumPy and other native code over Arrow batches in size-bounded chunks.

Unless the session already sets a byte limit for Arrow batches, using this module sets it to ``BATCH_BYTES``.
Spark's default is eight times larger, and several copies of each batch are held outside the executor's heap.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stormledger.llm.ragged import chunk_slices

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_VALUE = 16


def map_texts(
    func: Callable[..., Any],
    result_type: str,
    text_col: Column | str,
    *other_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of about ``CHUNK_BYTES``, never splitting a text.

    ``func`` receives the texts as a list of UTF-8 bytes (nulls become empty), then one list per additional column.
    It must return a list or array with one value per text; structs may be returned as tuples.
    """
    _set_default_batch_limit(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *other_arrays = batch if isinstance(batch, tuple) else (batch,)
            texts = texts.cast(pa.large_binary()).fill_null(b"")
            for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
                yield pa.array(
                    func(
                        *(
                            column[chunk].to_pylist()
                            for column in (texts, *other_arrays)
                        )
                    ),
                    arrow_type,
                )

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in every filter on its result.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(
        text_col, *other_cols
    )


def map_stream(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator without holding the full input or output in memory."""
    _set_default_batch_limit(df.sparkSession)
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batch_by_size(
            func(_iter_rows(batches)), _estimate_row_bytes, 4 * CHUNK_BYTES
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(process_partition, spark_type)


def batch_by_size(
    items: Iterable, size_func: Callable[[Any], int], limit: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_func(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def broadcast_with_worker_cache(
    spark: SparkSession, payload: Any, factory: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Broadcast plain data of bounded size and return a getter that tasks call to obtain ``factory(payload)``.

    Python workers keep broadcasts across tasks, so the built object and anything it caches are reused.
    """
    broadcast = spark.sparkContext.broadcast({"payload": payload})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["payload"])
        return cache["built"]

    return get_or_build


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        rows_per_chunk = max(1, len(batch) * CHUNK_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_chunk):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, rows_per_chunk).columns
                )
            )


def _estimate_row_bytes(row: tuple) -> int:
    n_values = len(row) + sum(len(value) for value in row if isinstance(value, list))
    return (
        sum(len(value) for value in row if isinstance(value, (bytes, str)))
        + _BYTES_PER_VALUE * n_values
    )
