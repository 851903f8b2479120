"""Jobs that publish the dashboard tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormledger.functions.numbers import FINITE_OR_NULL_SQL
from stormledger.plans.forecast.persistence import forecast_counties, join_first_weather
from stormledger.plans.forecast.series import build_hourly_series
from stormledger.plans.forecast.summaries import (
    summarize_county_hours,
    compute_outage_correlations,
    rank_counties,
)
from stormledger.plans.impact.sketches import combine_sketches, build_daily_sketches
from stormledger.plans.risk.facts import build_hourly_facts
from stormledger.sources.inputs import Inputs
from stormledger.sources.scratch import materialize
from stormledger.sources.warehouse import Warehouse

OVERVIEW = "forecast_overview"
CORRELATIONS = "weather_outage_correlations"
HOUR_FACTS = "grid_hour_facts"
INCIDENT_SKETCHES = "incident_sketches"


def publish_overview(warehouse: Warehouse) -> DataFrame:
    """Overwrite the overview table: forecast outage hours, the most affected counties and the triggered rules."""
    joined = join_first_weather(warehouse.outages().read(), warehouse.weather().read())
    county_hours = materialize(
        summarize_county_hours(forecast_counties(joined)), "county-hours"
    )
    return warehouse.publish(OVERVIEW, rank_counties(county_hours))


def publish_correlations(warehouse: Warehouse) -> DataFrame:
    """Overwrite the correlations between each weather measure and hourly outage counts, per county and overall."""
    joined = join_first_weather(
        warehouse.outages().read(),
        warehouse.weather().read(),
        usable=FINITE_OR_NULL_SQL,
    )
    return warehouse.publish(
        CORRELATIONS, compute_outage_correlations(build_hourly_series(joined))
    )


def publish_hour_facts(warehouse: Warehouse) -> DataFrame:
    """Overwrite the fact table of weather and outages per grid point and hour."""
    return warehouse.publish(
        HOUR_FACTS,
        build_hourly_facts(
            warehouse.input("weather_hourly"), warehouse.outages().read()
        ),
    )


def publish_incident_sketches(
    warehouse: Warehouse, dates: Collection[date] = ()
) -> DataFrame:
    """Overwrite the daily sketches used to count distinct incidents for ``dates`` (default: all dates)."""
    sketches = build_daily_sketches(warehouse.input("outage_features"))
    return warehouse.publish_dates(INCIDENT_SKETCHES, sketches, "poll_date", dates)


def forecast_overview_dashboard(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return the overview dashboard's table."""
    return publish_overview(Warehouse.scratch(spark, inputs))


def weather_outage_correlation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return the correlation dashboards' table."""
    return publish_correlations(Warehouse.scratch(spark, inputs))


def grid_hour_outage_facts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return weather and outage facts for every grid point and hour, including those with no outages."""
    return publish_hour_facts(Warehouse.scratch(spark, inputs))


def approx_distinct_incidents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish the incident sketches and estimate distinct incidents by county and day from the sketches alone."""
    return combine_sketches(publish_incident_sketches(Warehouse.scratch(spark, inputs)))
