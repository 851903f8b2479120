"""State store for the recent rows that a stream compares new rows against.

Rows are appended to time partitions, and whole partitions are evicted once they fall behind the watermark.
Each batch therefore writes only its own rows, and the state does not grow with the age of the stream.
"""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.clock import (
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    to_time_bucket,
)
from stormledger.sources.table import Batch, Partitions, to_storage_partitions
from stormledger.sources.warehouse import Warehouse

PARTITION_SECONDS = 6 * SECONDS_PER_HOUR

logger = logging.getLogger(__name__)


def time_partition(time_col: str) -> Column:
    """Return the time partition expression for streaming tables."""
    return to_time_bucket(time_col, PARTITION_SECONDS)


class RecentRowStore:
    """Store rows, timestamped by ``time_col``, that can affect other rows up to ``reach`` seconds away.

    Stream time is the minimum of the latest values seen in each of the ``clocks`` columns. The watermark
    trails it by ``allowed_lateness`` seconds.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        time_col: str,
        clocks: list[str],
        allowed_lateness: int,
        reach: int = 0,
    ):
        self.table = warehouse.table(name, time_partition(time_col))
        self._overdue = warehouse.table(f"{name}_overdue")
        self._time = time_col
        self._clocks = clocks
        self._lateness = allowed_lateness
        self._reach = math.ceil(reach / PARTITION_SECONDS)
        self._note = self.table.note or {"clocks": [None] * len(clocks), "periods": []}

    def admit(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Return the rows in open partitions and quarantine the rest, which are mostly old redeliveries."""
        first_open_partition = self._first_open_period(self._note["clocks"])
        if first_open_partition is None:
            return df
        _, late_count = self._overdue.append(
            df.filter(time_partition(self._time) < first_open_partition), batch
        )
        if late_count:
            logger.warning(
                "%d rows came too far out of order and went to %s",
                late_count,
                self._overdue.path,
            )
        return df.filter(time_partition(self._time) >= first_open_partition)

    def periods_around(self, df: DataFrame) -> Partitions:
        """Return the partitions that ``df`` touches and their neighbours within ``reach``."""
        partitions = self.table.touched_by(df)
        return partitions and {
            partition + offset
            for partition in partitions
            for offset in range(-self._reach, self._reach + 1)
        }

    def add(self, df: DataFrame, incoming_df: DataFrame, batch: Batch) -> None:
        """Store ``df``, advance the watermark from ``incoming_df``, and evict expired partitions."""
        max_time_exprs = (to_epoch_seconds(f"max({name})") for name in self._clocks)
        *batch_max_times, partitions = incoming_df.agg(
            *max_time_exprs, F.collect_set(time_partition(self._time))
        ).first()
        clocks = [
            max({*pair} - {None}, default=None)
            for pair in zip(self._note["clocks"], batch_max_times)
        ]
        partitions = {*self._note["periods"], *partitions}
        retained_partitions = partitions
        if (first_open_partition := self._first_open_period(clocks)) is not None:
            retained_partitions = {
                partition
                for partition in partitions
                if partition >= first_open_partition - self._reach
            }
            df = df.filter(
                time_partition(self._time) >= first_open_partition - self._reach
            )
        expired_partitions = to_storage_partitions(partitions) - to_storage_partitions(
            retained_partitions
        )
        self.table.replace(
            df,
            expired_partitions,
            batch,
            {"clocks": clocks, "periods": sorted(retained_partitions)},
        )

    def _first_open_period(self, clocks: list[int | None]) -> int | None:
        return (
            None
            if None in clocks
            else (min(clocks) - self._lateness) // PARTITION_SECONDS
        )
