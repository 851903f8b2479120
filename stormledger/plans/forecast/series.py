"""County time series for the forecast: input rows, hourly resampling, last observations and historical replay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions.clock import epoch_hour_to_day, from_epoch_hour
from stormledger.functions.measures import unpivot_measures
from stormledger.functions.risk import at_risk
from stormledger.operators.series import forward_fill, explode_range
from stormledger.plans.forecast.persistence import (
    best_observation_aggregates,
    join_first_weather,
    get_latest_observations,
    extract_observations,
    unwrap_observations,
)
from stormledger.plans.warehouse.models import (
    join_weather,
    stage_outages,
    stage_weather,
)
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs, read_input


def build_hourly_series(outage_weather: DataFrame) -> DataFrame:
    """Build a forward-filled hourly series for each county, from its first outage to its last.

    Expects the output of ``join_first_weather``. ``outages`` counts the outages that started in the hour,
    and ``joined_rows`` counts the rows they produce in the joined table.
    """
    hourly = (
        extract_observations(outage_weather, "county")
        .groupBy("county", F.col("hour").alias("outage_hour"))
        .agg(
            *best_observation_aggregates(),
            F.count("*").alias("outages"),
            F.sum(F.coalesce("weather_rows", F.lit(1))).alias("joined_rows"),
        )
        .withColumns(unwrap_observations())
    )
    next_hour = F.lead("outage_hour").over(
        Window.partitionBy("county").orderBy("outage_hour")
    )
    intervals = hourly.withColumns(
        {
            **forward_fill(MEASURES, ["county"], "outage_hour"),
            "until": F.coalesce(next_hour - 1, "outage_hour"),
        }
    )
    count_exprs = (
        f"IF(hour = outage_hour, {name}, 0) AS {name}"
        for name in ("outages", "joined_rows")
    )
    return explode_range(intervals, "hour", "outage_hour", "until").selectExpr(
        "county", "hour", *MEASURES, *count_exprs
    )


def trace_forecast_observations(joined: DataFrame) -> DataFrame:
    """Return the carried-forward value per county and measure, with its source incident, hour and age."""
    latest_observations = get_latest_observations(
        extract_observations(joined, "county"), "county"
    )
    return latest_observations.select(
        "county", "hour", unpivot_measures(seen="{0}")
    ).select(
        "county",
        "measure",
        F.expr("seen.value AS carried_value"),
        "seen.incident_id",
        from_epoch_hour("-seen.age").alias("observed_hour"),
        from_epoch_hour("hour").alias("last_hour"),
        F.expr("hour + seen.age AS age_hours"),
    )


def replay_daily_forecasts(outage_weather: DataFrame) -> DataFrame:
    """Replay the midnight forecast for each county and ``run_date``, alongside that day's actual outage count.

    Expects the output of ``join_first_weather``. A day with outages determines every run up to the county's
    next such day, so all runs are computed in a single pass over the history.
    """
    daily = (
        extract_observations(outage_weather, "county")
        .groupBy("county", epoch_hour_to_day("hour").alias("day"))
        .agg(
            F.max("hour").alias("hour"),
            *best_observation_aggregates(),
            F.count("*").alias("outages"),
        )
        .withColumns(unwrap_observations())
    )
    county_window = Window.partitionBy("county").orderBy("day")
    intervals = daily.withColumns(
        {
            **forward_fill(MEASURES, ["county"], "day"),
            "next_day": F.lead("day").over(county_window),
            "next_outages": F.lead("outages").over(county_window),
        }
    )
    return explode_range(
        intervals, "run_day", "day + 1", "coalesce(next_day, day + 1)"
    ).select(
        "county",
        F.expr("date_from_unix_date(int(run_day)) AS run_date"),
        from_epoch_hour("hour + 1").alias("first_ds"),
        *MEASURES,
        at_risk().alias("forecast_outage"),
        F.expr("IF(run_day = next_day, next_outages, 0) AS actual_outages"),
    )


def read_first_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the outage and weather input tables and apply ``join_first_weather``."""
    return join_first_weather(
        read_input(spark, inputs, "outage_data"),
        read_input(spark, inputs, "weather_data"),
    )


def county_hourly_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the forecast's input series: forward-filled outage weather per county and hour."""
    series = build_hourly_series(read_first_weather(spark, inputs))
    return series.select(
        "county", from_epoch_hour("hour").alias("ds"), *MEASURES, "joined_rows"
    )


def county_last_observation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the source observation and its staleness for each measure of each county's forecast."""
    return trace_forecast_observations(read_first_weather(spark, inputs))


def forecast_input(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the forecast's raw input: the time, county and weather of every joined row with a start time."""
    outages = stage_outages(read_input(spark, inputs, "outage_data")).filter(
        "start_time IS NOT NULL"
    )
    joined = join_weather(
        outages, stage_weather(read_input(spark, inputs, "weather_data"))
    )
    return joined.selectExpr("start_time AS ds", "county", *MEASURES)
