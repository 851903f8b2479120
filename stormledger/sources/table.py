"""Atomic commits for Parquet tables.

Spark's overwrite mode deletes the old data before writing the new data, and cannot overwrite a table
that it is reading. Each write therefore goes to a new directory, and a small versioned JSON manifest then
lists the table's directories. A job that fails before committing the manifest leaves the table unchanged.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormledger.sources.files import FileSystem
from stormledger.sources.scratch import write_and_count

# Partition values are taken modulo this number, which bounds the size of every partition list.
MAX_PARTITIONS = 1 << 14

_PARTITION_COLUMN = "part"

# The partition values to select, or None for the whole table.
Partitions = Collection[int] | None

logger = logging.getLogger(__name__)


class Batch(NamedTuple):
    """Identifies a batch from a source, so a table can distinguish a retry from new data."""

    source: str
    id: int | str


@dataclass(frozen=True)
class _Pointer:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int | str] = field(default_factory=dict)
    note: Any = None


class Table:
    """A snapshot of a table taken when it was opened, plus any writes made through this instance.

    ``partition`` is an integer expression, such as an epoch day, used to partition storage, reads and overwrites.
    ``initial`` supplies the table's seed data until the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        initial: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition = (
            None
            if partition is None
            else F.pmod(F.coalesce(partition, F.lit(-1)), MAX_PARTITIONS)
        )
        self._initial = initial
        self._files = FileSystem(spark, path)
        latest_commit = self._files.last_name(f"{self.path}/commits/*.json")
        self._pointer = _Pointer(
            **(
                json.loads(
                    self._files.read_text(f"{self.path}/commits/{latest_commit}")
                )
                if latest_commit
                else {}
            )
        )

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table has never been written."""
        return self._pointer.version

    @property
    def note(self) -> Any:
        """The JSON metadata stored with the latest commit."""
        return self._pointer.note

    def holds(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` is the most recently committed batch from its source."""
        return (
            batch is not None
            and self._pointer.last_batches.get(batch.source) == batch.id
        )

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the whole table or the given partitions. Later writes don't affect the returned DataFrame."""
        if self.version:
            return self._read_folders(self._folders_of(partitions))
        if not self._initial:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        df = self._initial()
        return (
            df
            if partitions is None
            else df.filter(self._partition.isin(*to_storage_partitions(partitions)))
        )

    def touched_by(self, df: DataFrame) -> Partitions:
        """Return the partitions affected by writing ``df``, or None (all) for an unpartitioned table or a first write."""
        if self._partition is None or not self.version:
            return None
        return [value for (value,) in df.select(self._partition).distinct().collect()]

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions = None,
        batch: Batch | None = None,
        note: Any = None,
        unless_empty: bool = False,
    ) -> int:
        """Overwrite the whole table or the given partitions with ``df`` and return the number of rows written.

        Rows in other partitions are appended. With ``unless_empty``, an empty ``df`` leaves an existing table unchanged.
        """
        if self.holds(batch):
            return 0
        new_dirs, row_count = self._write(df)
        if row_count or not (unless_empty and self.version):
            replaced_dirs = set(self._folders_of(partitions))
            retained_dirs = [
                directory
                for directory in self._pointer.folders
                if directory not in replaced_dirs
            ]
            self._publish(df.schema, retained_dirs + new_dirs, batch, note)
        return row_count

    def append(
        self, df: DataFrame, batch: Batch | None = None
    ) -> tuple[DataFrame, int]:
        """Append ``df`` without rewriting existing data, and return the appended rows and their count."""
        if self.holds(batch):
            return self._read_folders([]), 0
        existing_dirs = (
            self._write(self._initial())[0]
            if self._initial and not self.version
            else self._pointer.folders
        )
        new_dirs, row_count = self._write(df)
        if row_count or not self.version:
            self._publish(df.schema, existing_dirs + new_dirs, batch, self.note)
        return self._read_folders(new_dirs), row_count

    def upsert(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``df``, applying ``merge_fn`` to the union of existing and new rows."""
        if not self.holds(batch):
            partitions = self.touched_by(df)
            self.replace(
                merge_fn(self.read(partitions).unionByName(df) if self.version else df),
                partitions,
                batch,
            )

    def locations(self) -> list[str]:
        """Return this version's Parquet directories. After a full overwrite there is exactly one, with no stale files."""
        return sorted(
            {
                self._locate(directory.partition("/")[0])
                for directory in self._pointer.folders
            }
        )

    def superseded_folders(self) -> list[str]:
        """Return directories this version doesn't reference. They are safe to delete once no reader or writer uses them."""
        referenced_dirs = {*self.locations(), *map(self._locate, self._pointer.folders)}
        write_dirs = [
            self._locate(name) for name in self._files.names(self._locate("*"))
        ]
        partition_dirs = [
            f"{write_dir}/{name}"
            for write_dir in self.locations()
            for name in self._files.names(f"{write_dir}/{_PARTITION_COLUMN}=*")
        ]
        return [
            directory
            for directory in write_dirs + partition_dirs
            if directory not in referenced_dirs
        ]

    def _locate(self, directory: str) -> str:
        return f"{self.path}/data/{directory}"

    def _folders_of(self, partitions: Partitions) -> list[str]:
        if partitions is None:
            return self._pointer.folders
        storage_partitions = to_storage_partitions(partitions)
        return [
            directory
            for directory in self._pointer.folders
            if int(directory.rpartition("=")[2]) in storage_partitions
        ]

    def _read_folders(self, directories: list[str]) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(self._pointer.schema)
        ).parquet(*map(self._locate, directories))

    def _write(self, df: DataFrame) -> tuple[list[str], int]:
        write_id = uuid.uuid4().hex
        if self._partition is None:
            return [write_id], write_and_count(df, self._locate(write_id))
        # Rebalancing coalesces small partitions into a few tasks and splits skewed ones across many.
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        row_count = write_and_count(
            partitioned_df, self._locate(write_id), _PARTITION_COLUMN
        )
        return [
            f"{write_id}/{name}"
            for name in self._files.names(
                self._locate(f"{write_id}/{_PARTITION_COLUMN}=*")
            )
        ], row_count

    def _publish(
        self, schema: StructType, directories: list[str], batch: Batch | None, note: Any
    ) -> None:
        last_batches = self._pointer.last_batches | (
            {batch.source: batch.id} if batch else {}
        )
        manifest = _Pointer(
            self.version + 1, schema.jsonValue(), directories, last_batches, note
        )
        self._files.create_text(
            f"{self.path}/commits/{manifest.version:012d}.json",
            json.dumps(asdict(manifest)),
        )
        self._pointer = manifest
        logger.info("published version %d of %s", self.version, self.path)


def to_storage_partitions(partitions: Collection[int]) -> set[int]:
    """Map logical partition values to the partition numbers used in storage."""
    return {value % MAX_PARTITIONS for value in partitions}
