"""Register the sources, models and forecast in the catalog so any Spark session or dashboard can query them.

The tables are plain Parquet directories registered as external tables. With a metastore the catalog entries
persist. Without one they are lost when the application exits, so the DDL is also written to a script
that a later session can run once, for example with ``spark-sql -i``.
"""

import logging
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.numbers import NAN_TO_NULL_SQL
from stormledger.functions.outages import PLANNED
from stormledger.jobs.forecast import COUNTY_FORECASTS, publish_county_forecast
from stormledger.jobs.ingest import read_stored_outages
from stormledger.jobs.models import build_and_test
from stormledger.plans.warehouse import models
from stormledger.schemas import MEASURES
from stormledger.sources.files import FileSystem
from stormledger.sources.inputs import Inputs
from stormledger.sources.scratch import create_scratch_folder
from stormledger.sources.table import Table
from stormledger.sources.warehouse import OUTAGES, WEATHER, Warehouse

LAYERS = {
    "raw": (OUTAGES, WEATHER),
    "analytics": (
        models.OUTAGE_MODEL,
        models.WEATHER_MODEL,
        models.JOINED_MODEL,
        COUNTY_FORECASTS,
    ),
}
SCRIPTS = "catalog"

logger = logging.getLogger(__name__)


def publish_catalog(warehouse: Warehouse, prefix: str = "") -> str:
    """Rebuild the models and the forecast, and register them and their sources in the catalog.

    Uses the ``raw`` and ``analytics`` databases, each prefixed with ``prefix``. All data is written before the
    catalog changes, and each entry is then updated atomically. Returns the path of the DDL script.
    """
    sources = {
        OUTAGES: read_stored_outages(warehouse),
        WEATHER: warehouse.weather().read(),
    }
    build_and_test(warehouse)
    publish_county_forecast(warehouse)

    fs = FileSystem(warehouse.spark, warehouse.root)
    raw_db, analytics_db = (f"{prefix}{layer}" for layer in LAYERS)
    tables = {
        f"{raw_db}.{name}": _write_snapshot(warehouse, name, df)
        for name, df in sources.items()
    }
    for name in (models.JOINED_MODEL, COUNTY_FORECASTS):
        table = warehouse.table(name)
        # An empty partitioned table has no directory to register, so write a snapshot instead.
        tables[f"{analytics_db}.{name}"] = (
            table
            if table.locations()
            else _write_snapshot(warehouse, name, table.read())
        )

    def quote_path(path: str) -> str:
        return "'" + fs.qualified(path).replace("\\", "\\\\").replace("'", "\\'") + "'"

    statements = [
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_path(warehouse.path(f'databases/{name}'))}"
        for name in (raw_db, analytics_db)
    ]
    for name, table in tables.items():
        (location,) = map(quote_path, table.locations())
        columns = ", ".join(
            f"{column} {data_type}" for column, data_type in table.read().dtypes
        )
        statements += [
            f"CREATE TABLE IF NOT EXISTS {name} ({columns})"
            f" USING parquet OPTIONS (recursiveFileLookup true) LOCATION {location}",
            f"ALTER TABLE {name} SET LOCATION {location}",
        ]
    measures = ", ".join(
        f"{NAN_TO_NULL_SQL.format(name)} AS {name}" for name in MEASURES
    )
    statements += [
        f"CREATE OR REPLACE VIEW {analytics_db}.{models.OUTAGE_MODEL} AS"
        f" SELECT {', '.join(models.STAGED_OUTAGE_COLUMNS)} FROM {raw_db}.{OUTAGES} WHERE outage_type != '{PLANNED}'",
        f"CREATE OR REPLACE VIEW {analytics_db}.{models.WEATHER_MODEL} AS"
        f" SELECT incident_id, latitude, longitude, {measures} FROM {raw_db}.{WEATHER}",
    ]

    for statement in statements:
        warehouse.spark.sql(statement)
    script_path = warehouse.path(f"{SCRIPTS}/{time.time_ns():020d}.sql")
    fs.create_text(script_path, "".join(f"{statement};\n" for statement in statements))
    logger.info(
        "published the databases %s and %s; %s restores their names",
        raw_db,
        analytics_db,
        script_path,
    )
    return script_path


def describe_catalog(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Describe the published relations as seen by ``spark``: one row per column, with row and null counts."""
    descriptions = [
        _describe_relation(spark, layer, f"{prefix}{layer}", name)
        for layer in LAYERS
        for name in LAYERS[layer]
    ]
    return reduce(DataFrame.union, descriptions)


def _write_snapshot(warehouse: Warehouse, name: str, df: DataFrame) -> Table:
    """Write a single-directory snapshot, since a catalog entry needs one location and loads create many."""
    table = warehouse.table(f"published_{name}")
    table.replace(df)
    return table


def _describe_relation(
    spark: SparkSession, layer: str, database: str, name: str
) -> DataFrame:
    df = spark.table(f"{database}.{name}")
    is_view = spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW"
    column_stats = (
        f"""struct('{column}' AS column_name, {index} AS column_index, '{data_type}' AS data_type,
                   count(*) AS row_count, count(*) - count({column}) AS null_rows)"""
        for index, (column, data_type) in enumerate(df.dtypes, 1)
    )
    return df.agg(F.expr(f"array({', '.join(column_stats)}) AS columns")).select(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("relation_name"),
        F.lit("VIEW" if is_view else "BASE TABLE").alias("kind"),
        F.inline("columns"),
    )


def warehouse_publish_job(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Register the sources, models and forecast, and return the catalog as seen from a new session."""
    prefix = "scratch_"
    publish_catalog(Warehouse.scratch(spark, inputs), prefix)
    output_path = f"{create_scratch_folder(spark, 'catalog')}/seen"
    describe_catalog(spark.newSession(), prefix).write.parquet(output_path)
    return spark.read.parquet(output_path)
