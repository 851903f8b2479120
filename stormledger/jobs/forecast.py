"""Publish 24-hour forecasts per county, postal zone and grid block, and backfill the forecast history."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormledger.functions.outages import is_unplanned
from stormledger.jobs.models import rebuild_models
from stormledger.plans.forecast import persistence
from stormledger.plans.forecast.series import replay_daily_forecasts
from stormledger.plans.places.zones import with_zone
from stormledger.plans.weather.readings import get_latest_readings
from stormledger.sources.inputs import Inputs
from stormledger.sources.warehouse import Warehouse

COUNTY_FORECASTS = "county_weather_forecasts"
ZONE_FORECASTS = "zone_weather_forecasts"
BLOCK_FORECASTS = "block_weather_forecasts"
FORECAST_HISTORY = "county_forecast_history"


def _read_outages_with_first_weather(warehouse: Warehouse) -> DataFrame:
    return persistence.join_first_weather(
        warehouse.outages().read(), warehouse.weather().read()
    )


def publish_county_forecast(warehouse: Warehouse) -> DataFrame:
    """Overwrite the county forecast table with a 24-hour persistence forecast and outage risk flags.

    Reads only the materialized joined table, which is built first if it is missing.
    """
    if not warehouse.joined().version:
        rebuild_models(warehouse)
    joined = persistence.deduplicate_joined_outages(warehouse.joined().read())
    return warehouse.publish(COUNTY_FORECASTS, persistence.forecast_counties(joined))


def publish_zone_forecast(warehouse: Warehouse) -> DataFrame:
    """Overwrite the forecast table for postal zones that have had outages."""
    outages_with_zone = with_zone(
        warehouse.outages().read().filter(is_unplanned()),
        warehouse.input("postal_zones"),
    )
    joined = persistence.join_first_weather(
        outages_with_zone, warehouse.weather().read()
    )
    return warehouse.publish(ZONE_FORECASTS, persistence.forecast_zones(joined))


def publish_block_forecast(warehouse: Warehouse) -> DataFrame:
    """Overwrite the forecast table for all weather grid points."""
    readings = get_latest_readings(warehouse.input("weather_hourly"))
    return warehouse.publish(BLOCK_FORECASTS, persistence.forecast_grid(readings))


def backfill_forecasts(warehouse: Warehouse, dates: Collection[date] = ()) -> DataFrame:
    """Backfill the daily forecasts that later runs overwrote, for ``dates`` (default: all dates)."""
    return warehouse.publish_dates(
        FORECAST_HISTORY,
        replay_daily_forecasts(_read_outages_with_first_weather(warehouse)),
        "run_date",
        dates,
    )


def county_forecast_job(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return the 24-hour forecast and risk flag per county."""
    return publish_county_forecast(Warehouse.scratch(spark, inputs))


def postal_zone_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return the 24-hour forecast and risk flag per postal zone."""
    return publish_zone_forecast(Warehouse.scratch(spark, inputs))


def grid_block_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return the 24-hour forecast and risk flag per weather grid block."""
    return publish_block_forecast(Warehouse.scratch(spark, inputs))


def county_forecast_backfill(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backfill and return all historical daily forecasts with the actual outages that followed each one."""
    return backfill_forecasts(Warehouse.scratch(spark, inputs))
