"""Weather and outage facts per grid point and hour, including outage-free hours missing from the joined table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.clock import to_epoch_hour
from stormledger.functions.outages import is_unplanned, parse_customer_count
from stormledger.functions.risk import at_risk
from stormledger.plans.weather.readings import (
    POINT_HOUR_KEYS,
    get_latest_readings,
    snap_to_grid,
    location_and_time_columns,
)
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs, read_input


def with_outage_counts(
    readings: DataFrame, outages: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add the count and any extra ``aggregates`` of unplanned outages starting at each reading's point and hour."""
    aggregates = {"outages": F.count("*"), **aggregates}
    grouped_outages = outages.filter(is_unplanned()).groupBy(
        *snap_to_grid("start_time")
    )
    outage_totals = grouped_outages.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return readings.join(outage_totals, list(POINT_HOUR_KEYS), "left").fillna(
        0, subset=list(aggregates)
    )


def label_readings(
    hourly_weather: DataFrame, outages: DataFrame, **aggregates: Column
) -> DataFrame:
    """Apply ``with_outage_counts`` to the readings up to the latest unplanned outage start.

    Later readings are excluded, since a zero count would only mean that no outages are stored yet.
    """
    last_hour = (
        outages.filter(is_unplanned()).agg(to_epoch_hour("max(start_time)")).scalar()
    )
    return with_outage_counts(
        get_latest_readings(hourly_weather).filter(F.col("hour") <= last_hour),
        outages,
        **aggregates
    )


def read_labelled_readings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the hourly weather and outage tables and apply ``label_readings``."""
    return label_readings(
        read_input(spark, inputs, "weather_hourly"),
        read_input(spark, inputs, "outage_data"),
    )


def build_hourly_facts(hourly_weather: DataFrame, outages: DataFrame) -> DataFrame:
    """Return one row per reading with its measures, risk flag, and outage, incident and customer counts."""
    facts = label_readings(
        hourly_weather,
        outages,
        incidents=F.count_distinct("incident_id"),
        customers=F.sum(parse_customer_count()),
    )
    return facts.select(
        *location_and_time_columns(),
        *MEASURES,
        "outages",
        "incidents",
        "customers",
        at_risk().alias("at_risk")
    )
