"""Shared streaming helpers for triggers, checkpoints and batch replay."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stormledger.functions.clock import SECONDS_PER_HOUR, seconds_between
from stormledger.sources.inputs import stream_input
from stormledger.sources.scratch import short_lived_scratch
from stormledger.sources.table import Batch
from stormledger.sources.warehouse import Warehouse

POLL_INTERVAL = "15 minutes"
MAX_POLL_DELAY = 6 * SECONDS_PER_HOUR


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. ``every`` is the batch interval; if unset, process the available data and stop.

    Rows are expected to arrive in time order. Streams that evict old state tolerate files that are
    up to ``disorder_hours`` out of order.
    """

    every: str | None = None
    files_per_batch: int | None = None
    disorder_hours: int = 12


AVAILABLE_NOW = TriggerConfig()


def is_within_allowed_lateness() -> Column:
    """Return whether a polled feature landed within six hours of its poll.

    Lateness is evaluated per row, because a watermark would make the result depend on batch boundaries.
    """
    return seconds_between("polled_at", "landed_at") <= MAX_POLL_DELAY


def read_stream(
    warehouse: Warehouse, table_name: str, pace: TriggerConfig
) -> DataFrame:
    """Read a warehouse input table as a stream with its declared schema."""
    return stream_input(
        warehouse.spark, warehouse.inputs, table_name, pace.files_per_batch
    )


def create_stream_writer(
    stream_df: DataFrame, warehouse: Warehouse, stream_name: str, pace: TriggerConfig
) -> DataStreamWriter:
    """Create a stream writer with the configured trigger and a checkpoint in the warehouse."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", warehouse.path(f"checkpoints/{stream_name}")
    ).trigger(**trigger)


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    pace: TriggerConfig,
    batch_fn: Callable[[Warehouse, DataFrame, Batch], object],
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_fn`` on every micro-batch.

    After a failure, Spark replays the last batch with the same ``Batch``, so tables that already committed
    it can skip it. A new checkpoint has a new query id, so its batches are treated as new.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch(warehouse.spark):
            batch_fn(warehouse, batch_df, Batch(stream_name, f"{query_id}:{batch_id}"))

    return (
        create_stream_writer(stream_df, warehouse, stream_name, pace)
        .foreachBatch(process_batch)
        .start()
    )


def load_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    pace: TriggerConfig,
    load_fn: Callable[[Warehouse, DataFrame], object],
) -> StreamingQuery:
    """Start a streaming query that runs an idempotent batch job on every micro-batch."""
    return for_each_batch(
        stream_df,
        warehouse,
        stream_name,
        pace,
        lambda target, batch_df, _: load_fn(target, batch_df),
    )
