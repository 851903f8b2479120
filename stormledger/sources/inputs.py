"""Batch and streaming readers for the input tables, using their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stormledger.schemas import INPUT_TABLES, to_ddl
from stormledger.sources.files import FileSystem
from stormledger.sources.table import Table

# Either a directory containing ``<table>.parquet`` for each input, or a mapping from table name to path.
Inputs = str | Mapping[str, str]


def resolve_input_path(inputs: Inputs, table_name: str) -> str:
    """Return the path of an input table."""
    if not isinstance(inputs, Mapping):
        return f"{str(inputs).rstrip('/')}/{table_name}.parquet"
    if table_name not in inputs:
        raise FileNotFoundError(
            f"no location was given for the input table {table_name}"
        )
    return inputs[table_name]


def has_input(spark: SparkSession, inputs: Inputs, table_name: str) -> bool:
    """Return whether an input table is listed in the mapping or exists in the input directory."""
    if isinstance(inputs, Mapping):
        return table_name in inputs
    path = resolve_input_path(inputs, table_name)
    return FileSystem(spark, path).exists(path)


def empty_input(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an empty DataFrame with an input table's declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet()


def read_input(spark: SparkSession, inputs: Inputs, table_name: str) -> DataFrame:
    """Read an input table's declared columns from plain Parquet or from a table written by a job."""
    path = resolve_input_path(inputs, table_name)
    if not path.endswith(".parquet") and (table := Table(spark, path)).version:
        return table.read().select(*INPUT_TABLES[table_name])
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(path)


def read_raw_input(spark: SparkSession, inputs: Inputs, table_name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for schema validation steps."""
    return spark.read.parquet(resolve_input_path(inputs, table_name))


def stream_input(
    spark: SparkSession,
    inputs: Inputs,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land at an input table's path, oldest first."""
    path = resolve_input_path(inputs, table_name)
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table_name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
