"""Weather exposure analysis: outage rates by band, lag correlations and risk periods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions.clock import from_epoch_hour
from stormledger.functions.measures import build_measure_columns, unpivot_measures
from stormledger.functions.numbers import safe_corr
from stormledger.functions.risk import at_risk
from stormledger.functions.rows import stack
from stormledger.operators.series import join_future_hours
from stormledger.plans.risk.facts import read_labelled_readings, with_outage_counts
from stormledger.plans.weather.readings import (
    POINT_KEYS,
    grid_coordinate_columns,
    get_latest_readings,
)
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs, read_input

BAND_WIDTHS = {**dict.fromkeys(MEASURES, 5.0), "precip_mm": 0.5}
MAX_LAG_HOURS = 24


def compute_outage_rates_by_band(labelled_readings: DataFrame) -> DataFrame:
    """Bin each measure into bands and return each band's hour count and fraction of hours with an outage."""
    bands = {
        name: {"band_start": f"floor({name} / {width}D) * {width}D"}
        for name, width in BAND_WIDTHS.items()
    }
    return (
        labelled_readings.select(stack("measure", bands), "outages")
        .groupBy("measure", "band_start")
        .agg(
            F.count("*").alias("hours"),
            F.count_if(F.col("outages") > 0).alias("outage_hours"),
            F.sum("outages").alias("outages"),
        )
        .withColumn("outage_rate", F.col("outage_hours") / F.col("hours"))
    )


def compute_lag_correlations(labelled_readings: DataFrame) -> DataFrame:
    """Correlate each measure with later outage counts at the same grid point, for each hourly lag."""
    pairs = join_future_hours(
        labelled_readings.repartition(*POINT_KEYS),
        POINT_KEYS,
        F.struct(*MEASURES),
        F.col("outages"),
        MAX_LAG_HOURS,
    )
    correlations = (
        pairs.select("hours_ahead", "now.*", "later")
        .groupBy("hours_ahead")
        .agg(
            *build_measure_columns("count({0})", "{0}_pairs"),
            *(safe_corr(name, "later").alias(name) for name in MEASURES),
        )
    )
    measures = unpivot_measures(
        lag_hours="int(hours_ahead)", pairs="coalesce({0}_pairs, 0)", correlation="{0}"
    )
    lags = labelled_readings.sparkSession.range(
        0, MAX_LAG_HOURS + 1, numPartitions=1
    ).toDF("hours_ahead")
    return lags.join(correlations, "hours_ahead", "left").select(measures)


def find_risk_periods(readings: DataFrame, outages: DataFrame) -> DataFrame:
    """Return one row per grid point and period of consecutive at-risk hours, counting outages that began in it."""
    # Gaps and islands: hour minus row number is constant across consecutive hours, so it identifies the period.
    period_id = F.col("hour") - F.row_number().over(
        Window.partitionBy(*POINT_KEYS).orderBy("hour")
    )
    periods = (
        with_outage_counts(readings.filter(at_risk()), outages)
        .withColumn("run", period_id)
        .groupBy(*POINT_KEYS, "run")
        .agg(
            from_epoch_hour("min(hour)").alias("first_hour"),
            from_epoch_hour("max(hour)").alias("last_hour"),
            F.count("*").alias("hours"),
            F.max("windspeed_kph").alias("peak_windspeed_kph"),
            F.sum("outages").alias("outages"),
        )
    )
    return periods.select(*grid_coordinate_columns(), "*").drop(*POINT_KEYS, "run")


def outage_rate_by_weather_band(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report outage frequency for each band of each measure, normalized by hours of exposure."""
    return compute_outage_rates_by_band(read_labelled_readings(spark, inputs))


def weather_lag_correlation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how each weather measure's correlation with outages varies with the lag in hours."""
    return compute_lag_correlations(read_labelled_readings(spark, inputs))


def risk_episodes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each grid point's continuous at-risk periods and count the outages that began during them."""
    readings = get_latest_readings(read_input(spark, inputs, "weather_hourly"))
    return find_risk_periods(readings, read_input(spark, inputs, "outage_data"))
