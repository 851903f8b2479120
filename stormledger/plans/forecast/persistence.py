"""The persistence forecast: each area's last known weather is carried forward for 24 hours.

An area's series is the weather at its outages, resampled hourly and forward-filled. Its last value is
the first value of the latest hour with data, so the series never has to be built. The forecast is one
``min`` per measure over sortable *observation* structs, which Spark partially aggregates before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.clock import format_timestamp, from_epoch_hour, to_epoch_hour
from stormledger.functions.measures import build_measure_columns
from stormledger.functions.numbers import NAN_TO_NULL_SQL
from stormledger.functions.outages import is_unplanned
from stormledger.functions.risk import at_risk
from stormledger.operators.joins import lookup_join
from stormledger.plans.weather.readings import POINT_KEYS, grid_coordinate_columns
from stormledger.schemas import MEASURES

HORIZON_HOURS = 24


def join_first_weather(
    outages: DataFrame, weather: DataFrame, usable: str = NAN_TO_NULL_SQL
) -> DataFrame:
    """Join weather without fan-out, returning one row per unplanned outage with its ``weather_rows`` count.

    The joined rows of an outage are ranked by value, so only the incident's minimum of each measure can
    be selected. Every forecast gives the same result on these rows as on the full joined table.
    """
    min_weather = (
        weather.filter(F.col("incident_id").isNotNull())
        .groupBy("incident_id")
        .agg(
            *build_measure_columns(f"min({usable})"), F.count("*").alias("weather_rows")
        )
    )
    return lookup_join(outages.filter(is_unplanned()), min_weather, ["incident_id"])


def deduplicate_joined_outages(joined: DataFrame) -> DataFrame:
    """Apply the same reduction as ``join_first_weather`` to an existing joined table.

    This is a hash aggregation, so the fan-out of a large incident is collapsed before any sort.
    """
    return joined.groupBy("county", "start_time", "incident_id").agg(
        *build_measure_columns(f"min({NAN_TO_NULL_SQL})")
    )


def extract_observations(joined: DataFrame, area_col: str) -> DataFrame:
    """Filter to rows with an area and a start time, and wrap each measure in a sortable struct.

    The minimum struct is carried forward: latest hour, then earliest start, lowest incident id, lowest value.
    """
    struct_template = "IF({0} IS NULL OR isnan({0}), NULL, struct(-hour AS age, start_time, incident_id, {0} AS value))"
    valid = joined.filter(
        f"{area_col} IS NOT NULL AND start_time IS NOT NULL"
    ).withColumn("hour", to_epoch_hour("start_time"))
    return valid.withColumns(
        {name: F.expr(struct_template.format(name)) for name in MEASURES}
    )


def best_observation_aggregates() -> list[Column]:
    """Return aggregate expressions that select the observation to carry forward for each measure."""
    return build_measure_columns("min({0})")


def get_latest_observations(observations: DataFrame, area_col: str) -> DataFrame:
    """Return each area's latest ``hour`` and the observation to carry forward for each measure.

    Results are mergeable: applying this to a union of its outputs equals applying it to all their input rows.
    """
    return observations.groupBy(area_col).agg(
        F.max("hour").alias("hour"), *best_observation_aggregates()
    )


def unwrap_observations() -> dict[str, Column]:
    """Return expressions that extract each measure's value from its observation struct."""
    return {name: F.expr(f"{name}.value") for name in MEASURES}


def build_persistence_forecast(
    last_values: DataFrame, *area_cols: Column | str
) -> DataFrame:
    """Build 24 rows per area, with ``ds`` 1 to 24 hours after its ``hour``, the measures and the risk flag."""
    return (
        last_values.withColumn("forecast_outage", at_risk())
        .selectExpr(
            "*", f"explode(sequence(hour + 1, hour + {HORIZON_HOURS})) AS ahead"
        )
        .select(
            *area_cols,
            from_epoch_hour("ahead").alias("ds"),
            *MEASURES,
            "forecast_outage",
        )
    )


def get_last_values(joined: DataFrame, area_col: str) -> DataFrame:
    """Return each area's latest outage ``hour`` and the measure values to carry forward."""
    return get_latest_observations(
        extract_observations(joined, area_col), area_col
    ).withColumns(unwrap_observations())


def build_county_forecast(county_values: DataFrame) -> DataFrame:
    """Build the county forecast table from ``get_last_values`` output, with a string ``ds`` as the first column."""
    forecast = build_persistence_forecast(county_values, "county")
    return forecast.select(
        format_timestamp("ds").alias("ds"), "county", *MEASURES, "forecast_outage"
    )


def forecast_counties(joined: DataFrame) -> DataFrame:
    """Build the 24-hour forecast and risk flag for each county, starting from its own latest outage hour."""
    return build_county_forecast(get_last_values(joined, "county"))


def forecast_zones(joined_with_zones: DataFrame) -> DataFrame:
    """Build the persistence forecast for each ``zone_id``."""
    return build_persistence_forecast(
        get_last_values(joined_with_zones, "zone_id"), "zone_id"
    )


def forecast_grid(readings: DataFrame) -> DataFrame:
    """Build the persistence forecast for each grid point from the provider's readings instead of outage rows."""
    last_values = readings.groupBy(*POINT_KEYS).agg(
        F.max("hour").alias("hour"),
        *build_measure_columns("max_by({0}, IF({0} IS NULL, NULL, hour))"),
    )
    return build_persistence_forecast(last_values, *grid_coordinate_columns())
