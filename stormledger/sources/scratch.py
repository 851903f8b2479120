"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stormledger.sources.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_short_lived_folders: ContextVar[list[str]] = ContextVar("short_lived_folders")


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="stormledger-")


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is accessible to all executors and deleted when the application exits."""
    scratch_root = _get_scratch_root(spark)
    directory = FileSystem(spark, scratch_root).create_session_folder(
        scratch_root, f"stormledger-{label}"
    )
    _short_lived_folders.get([]).append(directory)
    return directory


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created inside the block when it exits. Intended for long-running applications."""
    directories = []
    token = _short_lived_folders.set(directories)
    try:
        yield
    finally:
        _short_lived_folders.reset(token)
        for directory in directories:
            FileSystem(spark, directory).remove_session_folder(directory)


def write_and_count(df: DataFrame, path: str, *partition_by: str) -> int:
    """Write ``df`` as Parquet to a path that must not exist yet, and count its rows in the same pass."""
    observation = Observation()
    df.observe(observation, F.expr("count(*) AS rows")).write.partitionBy(
        *partition_by
    ).parquet(path)
    return observation.get["rows"]


def materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Write ``df`` to scratch storage and return the reloaded DataFrame and its row count.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so it broadcasts small results and shuffles large ones.
    """
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    row_count = write_and_count(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path), row_count


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with ``materialize_and_count`` and discard the row count."""
    return materialize_and_count(df, label)[0]
