"""Error metrics for the persistence forecast, alone and compared with the provider's outlooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.clock import SECONDS_PER_HOUR, seconds_between
from stormledger.functions.measures import build_measure_columns, unpivot_measures
from stormledger.operators.joins import force_shuffle_join, lookup_join
from stormledger.operators.series import forward_fill, join_future_hours
from stormledger.plans.forecast.persistence import HORIZON_HOURS
from stormledger.plans.weather.outlooks import explode_outlooks
from stormledger.plans.weather.readings import (
    POINT_KEYS,
    POINT_HOUR_KEYS,
    get_latest_readings,
    snap_to_grid,
)
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs, read_input


def backtest(readings: DataFrame) -> DataFrame:
    """Compute persistence MAE and RMSE per measure and lead time, using every reading as a forecast origin."""
    origins = readings.withColumn("actual", F.struct(*MEASURES)).withColumns(
        forward_fill(MEASURES, POINT_KEYS, "hour")
    )
    error_sums = (
        join_future_hours(
            origins, POINT_KEYS, F.struct(*MEASURES), F.col("actual"), HORIZON_HOURS
        )
        .select("hours_ahead", *build_measure_columns("abs(now.{0} - later.{0})"))
        .groupBy("hours_ahead")
        .agg(
            *build_measure_columns("count({0})", "{0}_pairs"),
            *build_measure_columns("sum({0})", "{0}_absolute"),
            *build_measure_columns("sum({0} * {0})", "{0}_squared"),
        )
    )
    metrics = unpivot_measures(
        lead_hours="int(hours_ahead)",
        pairs="coalesce({0}_pairs, 0)",
        mae="try_divide({0}_absolute, {0}_pairs)",
        rmse="sqrt(try_divide({0}_squared, {0}_pairs))",
    )
    lead_times = readings.sparkSession.range(
        1, HORIZON_HOURS + 1, numPartitions=1
    ).toDF("hours_ahead")
    return lead_times.join(error_sums, "hours_ahead", "left").select(metrics)


def compare_outlooks(outlooks: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute outlook and persistence MAE per measure and lead time, over the hours where both can be scored."""
    lead_hours = seconds_between("issued_at", "ds") / SECONDS_PER_HOUR
    forecasts = outlooks.filter(
        lead_hours.between(1, HORIZON_HOURS) & (lead_hours % 1 == 0)
    ).select(
        *snap_to_grid("issued_at"),
        lead_hours.cast("int").alias("lead_hours"),
        F.struct(*MEASURES).alias("outlook"),
    )

    # Spark infers this filter for the join below. Applying it up front lets both uses of the readings share one scan.
    readings = readings.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in POINT_HOUR_KEYS)
    )

    # As-of join: union the issue hours into each grid point's series and forward-fill the last known values.
    issue_hours = (
        forecasts.select(*POINT_HOUR_KEYS)
        .distinct()
        .withColumn("is_issue", F.lit(True))
    )
    persistence = (
        readings.withColumn("is_issue", F.lit(False))
        .unionByName(issue_hours, allowMissingColumns=True)
        .withColumns(forward_fill(MEASURES, POINT_KEYS, "hour", "is_issue"))
        .filter("is_issue")
        .select(*POINT_HOUR_KEYS, F.struct(*MEASURES).alias("persistence"))
    )
    predictions = lookup_join(forecasts, persistence, POINT_HOUR_KEYS).withColumn(
        "hour", F.col("hour") + F.col("lead_hours")
    )
    actuals = force_shuffle_join(readings).select(
        *POINT_HOUR_KEYS, F.struct(*MEASURES).alias("actual")
    )
    matched = lookup_join(predictions, actuals, POINT_HOUR_KEYS, "inner")

    methods = ("outlook", "persistence")
    errors = unpivot_measures(
        outlook="abs(outlook.{0} - actual.{0})",
        persistence="abs(persistence.{0} - actual.{0})",
    )
    return (
        matched.select("lead_hours", errors)
        .dropna(subset=methods)
        .groupBy("measure", "lead_hours")
        .agg(
            F.count("*").alias("cases"),
            *(F.avg(method).alias(f"{method}_mae") for method in methods),
        )
    )


def persistence_backtest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the persistence forecast's error for each measure, 1 to 24 hours ahead."""
    return backtest(get_latest_readings(read_input(spark, inputs, "weather_hourly")))


def outlook_versus_persistence(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the provider's outlooks with the persistence forecast to see which should drive the risk flag."""
    outlooks = explode_outlooks(read_input(spark, inputs, "weather_outlooks"))
    return compare_outlooks(
        outlooks, get_latest_readings(read_input(spark, inputs, "weather_hourly"))
    )
