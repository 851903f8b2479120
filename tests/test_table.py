"""Tests for atomic table writes and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.sources.scratch import create_scratch_folder, short_lived_scratch
from stormledger.sources.table import Batch


@pytest.fixture
def tens(warehouse):
    """Return a factory that opens the `ids` table, partitioned by `id div 10`."""
    return lambda: warehouse.table("ids", F.expr("id div 10"))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_write_preserves_existing_rows(spark, tens, fail_once):
    tens().replace(spark.range(3))
    fail_once("ids")
    with pytest.raises(OSError):
        tens().replace(spark.range(50, 60))
    assert ids(tens().read()) == [0, 1, 2]
    assert len(tens().superseded_folders()) == 1


def test_only_affected_partitions_are_rewritten(spark, tens):
    tens().replace(spark.range(0, 30, 5))
    unaffected_files = set(tens().read([0, 2]).inputFiles())
    tens().upsert(spark.range(15, 17), DataFrame.distinct)
    assert ids(tens().read()) == [0, 5, 10, 15, 16, 20, 25]
    assert unaffected_files < set(tens().read().inputFiles())
    tens().replace(spark.range(0), partitions=[1])
    assert ids(tens().read()) == [0, 5, 20, 25]


def test_replaced_partitions_are_listed_as_superseded(spark, tens):
    tens().replace(spark.range(0, 30, 5))
    (old_folder,) = {Path(file).parent.name for file in tens().read([1]).inputFiles()}
    tens().replace(spark.range(12, 13), partitions=[1])
    assert [Path(folder).name for folder in tens().superseded_folders()] == [old_folder]


def test_append_is_idempotent_on_batch_replay(spark, tens):
    for batch, start in (
        (Batch("feed", 0), 0),
        (Batch("feed", 0), 0),
        (Batch("feed", 1), 1),
    ):
        tens().append(spark.range(start, start + 2), batch)
    assert ids(tens().read()) == [0, 1, 1, 2]


def test_stale_writer_fails_on_commit_conflict(spark, tens):
    stale_writer, concurrent_writer = tens(), tens()
    concurrent_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(5))
    assert ids(tens().read()) == [0]


def test_reading_unwritten_table_raises(tens):
    with pytest.raises(FileNotFoundError):
        tens().read()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_short_lived_scratch_deletes_only_folders_created_in_its_scope(spark):
    outer_folder = create_scratch_folder(spark, "test")
    with short_lived_scratch(spark):
        scoped_folder = create_scratch_folder(spark, "test")
    assert Path(outer_folder).exists() and not Path(scoped_folder).exists()
