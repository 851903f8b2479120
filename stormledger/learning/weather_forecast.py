"""A learned 24-hour forecast of the six measures, as an alternative to the persistence (forward-fill) forecast.

Weather reverts to the mean for its location and time of day. For each measure and lead time, a small
regression estimates the rate of reversion as a correction to the persistence forecast. A single aggregation
computes the normal equations of all 144 regressions.
"""

from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.clock import HOURS_PER_DAY, from_epoch_hour
from stormledger.functions.measures import build_measure_columns, unpivot_measures
from stormledger.learning.common import HOLDOUT_START_DATE, first_epoch_hour
from stormledger.learning.store import save_model, get_model_path
from stormledger.plans.forecast.persistence import HORIZON_HOURS
from stormledger.plans.weather.readings import (
    POINT_KEYS,
    grid_coordinate_columns,
    get_latest_readings,
)
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs
from stormledger.sources.scratch import materialize
from stormledger.sources.warehouse import Warehouse

MODEL = "weather_forecast"
QUALITY = "weather_forecast_quality"
PREDICTIONS = "learned_weather_forecasts"

# The baseline for each time of day is its mean over this many preceding days.
BASELINE_DAYS = 28

_TREND_READINGS = 3
_RIDGE_PENALTY = 1e-3
_TERMS = ("to_usual", "anomaly", "trend")


def _with_forecast_origins(readings: DataFrame) -> DataFrame:
    """Return the rows 1 to 24 hours after a midnight reading, with the features available at that ``origin``."""
    partition_keys = ", ".join(POINT_KEYS)
    baseline_window = f"""PARTITION BY {partition_keys}, time_of_day ORDER BY hour
                       RANGE BETWEEN {BASELINE_DAYS * HOURS_PER_DAY} PRECEDING AND 1 PRECEDING"""
    point_window = f"PARTITION BY {partition_keys} ORDER BY hour"
    forward_fill = f"IGNORE NULLS OVER ({point_window} ROWS UNBOUNDED PRECEDING)"
    origin_fields = ", ".join(
        f"{name}_{suffix}"
        for name in MEASURES
        for suffix in ("persistence", "anomaly", "trend")
    )
    origin = f"""last(IF(time_of_day = 0, struct(hour, {origin_fields}), NULL)) IGNORE NULLS
                 OVER ({point_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS origin"""
    return (
        readings.repartition(*POINT_KEYS)
        .selectExpr("*", f"pmod(hour, {HOURS_PER_DAY}) AS time_of_day")
        .select(
            "*",
            *build_measure_columns(f"avg({{0}}) OVER ({baseline_window})", "{0}_usual"),
        )
        .select("*", *build_measure_columns("{0} - {0}_usual", "{0}_unusual"))
        .select(
            "*",
            *build_measure_columns(f"last({{0}}) {forward_fill}", "{0}_persistence"),
            *build_measure_columns(
                f"last({{0}}_unusual) {forward_fill}", "{0}_anomaly"
            ),
            *build_measure_columns(
                f"{{0}}_unusual - lag({{0}}_unusual, {_TREND_READINGS}) OVER ({point_window})",
                "{0}_trend",
            ),
        )
        .selectExpr(
            *POINT_KEYS,
            "hour",
            origin,
            *MEASURES,
            *(f"{name}_usual" for name in MEASURES),
        )
        .filter(f"hour - origin.hour <= {HORIZON_HOURS}")
    )


def _build_regression_examples(readings_with_origins: DataFrame) -> DataFrame:
    """Unpivot to one row of regression terms per origin, lead time and measure with a non-null ``persistence``."""
    measures = unpivot_measures(
        persistence="origin.{0}_persistence",
        actual="{0}",
        to_usual="coalesce({0}_usual - origin.{0}_persistence, 0)",
        anomaly="coalesce(origin.{0}_anomaly, 0)",
        trend="coalesce(origin.{0}_trend, 0)",
    )
    time_columns = sql(
        "origin.hour AS origin_hour", "int(hour - origin.hour) AS lead_hours"
    )
    return readings_with_origins.select(*POINT_KEYS, *time_columns, measures).filter(
        "persistence IS NOT NULL"
    )


def fit_weights(examples: DataFrame) -> DataFrame:
    """Fit a ridge regression of ``actual - persistence`` per measure and lead time, and return the ``weights``."""
    terms = [F.col(term) for term in _TERMS]
    residual = F.col("actual") - F.col("persistence")
    normal_equations = examples.groupBy("measure", "lead_hours").agg(
        F.array(*(F.avg(a * b) for a, b in product(terms, [*terms, residual]))).alias(
            "moments"
        )
    )
    # Safe to collect to the driver: at most six measures times 24 lead times.
    table = normal_equations.toArrow()
    moments = np.array(table["moments"].to_pylist()).reshape(
        -1, len(terms), len(terms) + 1
    )
    weights = np.linalg.solve(
        moments[:, :, :-1] + _RIDGE_PENALTY * np.eye(len(terms)), moments[:, :, -1:]
    )[:, :, 0]
    table = table.drop_columns("moments").append_column(
        "weights", pa.array(weights.tolist(), pa.list_(pa.float64()))
    )
    return examples.sparkSession.createDataFrame(table).coalesce(1)


def _apply_weights(examples: DataFrame, weights: DataFrame) -> DataFrame:
    correction = sum(
        F.col(term) * F.col("weights")[index] for index, term in enumerate(_TERMS)
    )
    return examples.join(weights, ["measure", "lead_hours"], "left").select(
        *grid_coordinate_columns(),
        from_epoch_hour("origin_hour").alias("origin_at"),
        "measure",
        "lead_hours",
        "persistence",
        "actual",
        (F.col("persistence") + F.coalesce(correction, F.lit(0.0))).alias("predicted"),
    )


def _load_weights(warehouse: Warehouse) -> DataFrame:
    schema = "measure string, lead_hours int, weights array<double>"
    return warehouse.spark.read.schema(schema).parquet(get_model_path(warehouse, MODEL))


def train_weather_forecast(
    warehouse: Warehouse, hold_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save the weather forecast model, and publish the test RMSE for it and the persistence forecast."""
    history = materialize(
        _with_forecast_origins(get_latest_readings(warehouse.input("weather_hourly"))),
        "forecast-origins",
    )
    train_df = _build_regression_examples(
        history.filter(F.col("hour") < first_epoch_hour(hold_out_from))
    ).dropna(subset=["actual"])
    save_model(warehouse, MODEL, fit_weights(train_df).write.parquet)

    test_df = _build_regression_examples(
        history.filter(F.col("origin.hour") >= first_epoch_hour(hold_out_from))
    ).dropna(subset=["actual"])
    predictions = _apply_weights(test_df, _load_weights(warehouse))
    rmse_columns = (
        F.sqrt(F.avg(F.pow(F.col(method) - F.col("actual"), 2))).alias(f"{method}_rmse")
        for method in ("predicted", "persistence")
    )
    warehouse.publish(
        QUALITY,
        predictions.groupBy("measure").agg(F.count("*").alias("cases"), *rmse_columns),
    )
    return predictions


def predict_weather(warehouse: Warehouse) -> DataFrame:
    """Publish the saved model's forecast for the 24 hours after each point's latest midnight reading."""
    readings = get_latest_readings(warehouse.input("weather_hourly"))
    hour, origin = F.col("hour"), F.col("last_origin")
    origins = (
        readings.filter(hour % HOURS_PER_DAY == 0)
        .groupBy(*POINT_KEYS)
        .agg(F.max(hour).alias("last_origin"))
    )
    history = readings.join(origins, list(POINT_KEYS)).filter(hour <= origin)
    future_hours = origins.withColumn(
        "hour", F.explode(F.sequence(origin + 1, origin + HORIZON_HOURS))
    )
    features_df = _with_forecast_origins(
        history.unionByName(future_hours, allowMissingColumns=True)
    ).join(origins, list(POINT_KEYS))
    forecast = _apply_weights(
        _build_regression_examples(features_df.filter(hour > origin)),
        _load_weights(warehouse),
    )
    return warehouse.publish(PREDICTIONS, forecast.drop("actual"))


def learned_weather_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train a 24-hour forecast of the six measures, and return model and persistence forecasts for the held-out days."""
    return train_weather_forecast(Warehouse.scratch(spark, inputs))
