"""The two staging models and their join, with the data tests that they must pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.measures import build_measure_columns
from stormledger.functions.numbers import NAN_TO_NULL_SQL
from stormledger.functions.outages import is_unplanned
from stormledger.operators.checks import ROW_COUNT_COLUMN, NotNull
from stormledger.operators.joins import fan_out_join
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs, read_input

OUTAGE_MODEL = "stg_outage_data"
WEATHER_MODEL = "stg_weather_data"
JOINED_MODEL = "int_outage_weather_joined"

MODEL_CHECKS = (
    NotNull(OUTAGE_MODEL, "incident_id"),
    NotNull(WEATHER_MODEL, "incident_id"),
    NotNull(JOINED_MODEL, "incident_id"),
)

STAGED_OUTAGE_COLUMNS = (
    "incident_id",
    "start_time",
    "county",
    "latitude",
    "longitude",
    "utility_company",
    "customers_affected",
    "outage_type",
    "status",
)

# Outage columns included in the joined model.
JOINED_OUTAGE_COLUMNS = (
    "incident_id",
    "latitude",
    "longitude",
    "outage_type",
    "start_time",
    "county",
    "utility_company",
    "customers_affected",
)

# Incident table columns taken from each incident's latest outage.
_INCIDENT_COLUMNS = (
    "start_time",
    "county",
    "utility_company",
    "customers_affected",
    "latitude",
    "longitude",
)


def stage_outages(outages: DataFrame) -> DataFrame:
    """Filter to unplanned outages and select the columns that analysts use."""
    return outages.filter(is_unplanned()).select(*STAGED_OUTAGE_COLUMNS)


def stage_weather(weather: DataFrame) -> DataFrame:
    """Select the incident id, location and measures of each weather row, replacing NaN measures with null."""
    return weather.select(
        "incident_id", "latitude", "longitude", *build_measure_columns(NAN_TO_NULL_SQL)
    )


def join_weather(staged_outages: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Left join staged outages to all weather rows with the same ``incident_id``."""
    return fan_out_join(
        staged_outages.select(*JOINED_OUTAGE_COLUMNS),
        staged_weather.select("incident_id", *MEASURES),
        "incident_id",
    )


def count_rows_per_incident(outages: DataFrame, weather: DataFrame) -> DataFrame:
    """Count staged outages, filtered-out outages, weather rows and resulting joined rows per incident id.

    Outages with a null id form a separate group that matches no weather.
    """
    outage_side = outages.select(
        "incident_id",
        F.when(is_unplanned(), "outage").otherwise("filtered").alias("side"),
    )
    weather_side = weather.filter("incident_id IS NOT NULL").selectExpr(
        "incident_id", "'weather'"
    )
    return (
        outage_side.union(weather_side)
        .groupBy("incident_id")
        .agg(
            *(
                F.expr(f"count_if(side = '{side}') AS {side}_rows")
                for side in ("outage", "filtered", "weather")
            )
        )
        .selectExpr("*", "outage_rows * greatest(weather_rows, 1) AS joined_rows")
    )


def joined_incident_ids(outages: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the joined model's row count per ``incident_id``, so it can be tested without running the join."""
    counts = count_rows_per_incident(outages, weather).filter(F.col("outage_rows") > 0)
    return counts.select("incident_id", F.col("joined_rows").alias(ROW_COUNT_COLUMN))


def incidents_with_weather(outages: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row per incident with its latest outage and latest weather, breaking ties by the greatest values."""
    has_id = F.col("incident_id").isNotNull()
    incidents = (
        outages.filter(is_unplanned() & has_id)
        .groupBy("incident_id")
        .agg(
            F.count("*").alias("outage_rows"),
            F.max(F.struct("objectid", *_INCIDENT_COLUMNS)).alias("outage"),
        )
    )
    weather_struct = F.struct("enriched_at", *build_measure_columns(NAN_TO_NULL_SQL))
    latest_weather = (
        weather.filter(has_id)
        .groupBy("incident_id")
        .agg(F.max(weather_struct).alias("weather"))
    )
    return (
        incidents.join(latest_weather, "incident_id", "left")
        .select("incident_id", "outage_rows", "outage.*", "weather.*")
        .drop("objectid")
    )


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register a model as a session-scoped temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def staging_outages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish the view ``stg_outage_data``: unplanned outages with the nine columns that analysts use."""
    return publish_view(
        OUTAGE_MODEL, stage_outages(read_input(spark, inputs, "outage_data"))
    )


def staging_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish the view ``stg_weather_data``: incident id, location and the six measures."""
    return publish_view(
        WEATHER_MODEL, stage_weather(read_input(spark, inputs, "weather_data"))
    )
