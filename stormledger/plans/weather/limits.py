"""Extreme weather thresholds for each grid point."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.functions.measures import build_measure_columns, unpivot_measures
from stormledger.plans.weather.readings import (
    POINT_KEYS,
    grid_coordinate_columns,
    get_latest_readings,
)
from stormledger.sources.inputs import Inputs, read_input

QUANTILE_LEVELS = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_local_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the approximate p05, p50 and p95 of each measure, per grid point and overall (null coordinates)."""
    levels = ", ".join(map(str, QUANTILE_LEVELS.values()))
    summaries = readings.groupingSets([POINT_KEYS, []], *POINT_KEYS).agg(
        *build_measure_columns("count({0})", "{0}_count"),
        *build_measure_columns(
            f"percentile_approx({{0}}, array({levels}), {_QUANTILE_ACCURACY})"
        ),
    )
    quantiles = {
        level: f"{{0}}[{index}]" for index, level in enumerate(QUANTILE_LEVELS)
    }
    thresholds = summaries.select(
        *grid_coordinate_columns(),
        unpivot_measures(value_count="{0}_count", **quantiles),
    )
    return thresholds.filter("value_count > 0")


def approx_local_weather_limits(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate extreme weather thresholds per grid point, as a local alternative to the fixed risk thresholds."""
    return compute_local_quantiles(
        get_latest_readings(read_input(spark, inputs, "weather_hourly"))
    )
