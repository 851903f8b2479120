"""Predict how long an outage will stay listed in the feed, based on its first observation."""

import math
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.clock import (
    SECONDS_PER_MINUTE,
    seconds_between,
    to_epoch_seconds,
)
from stormledger.functions.numbers import lenient_count
from stormledger.learning.common import start_of_day
from stormledger.learning.store import save_model, get_model_path
from stormledger.sources.inputs import Inputs
from stormledger.sources.scratch import materialize
from stormledger.sources.warehouse import Warehouse

MODEL = "restore_time"
PREDICTIONS = "restore_time_predictions"

# By default, the model is trained on outages that ended before this date.
HOLDOUT_START_DATE = date(2025, 4, 2)

POLL_MINUTES = 15

_MAX_RESTORE_MINUTES = 365 * 24 * 60
_CATEGORICAL_COLUMNS = ("cause", "outagestatus", "outagetype", "utilitycompany")
_FIRST_OBSERVATION_COLUMNS = (
    "startdate",
    "estimatedrestoredate",
    "impactedcustomers",
    *_CATEGORICAL_COLUMNS,
)

# Feature hashing keeps the model size fixed however many category spellings appear in the feeds.
_NUM_HASHED_FEATURES = 512


def summarize_observations(features: DataFrame) -> DataFrame:
    """Return each outage's first observation, ``first_seen``, ``last_seen``, and left- and right-censoring flags."""
    poll_range = features.agg(
        F.struct(F.min("polled_at").alias("first"), F.max("polled_at").alias("last"))
    ).scalar()
    first_observation = F.max_by(
        F.struct(*_FIRST_OBSERVATION_COLUMNS),
        F.struct(-to_epoch_seconds("polled_at"), "feature_id"),
    )
    return (
        features.filter(F.col("objectid").isNotNull())
        .groupBy("objectid")
        .agg(
            *sql("min(polled_at) AS first_seen", "max(polled_at) AS last_seen"),
            first_observation.alias("first")
        )
        .select(
            "objectid",
            "first_seen",
            "last_seen",
            "first.*",
            (F.col("first_seen") == poll_range["first"]).alias("was_listed_before"),
            (F.col("last_seen") == poll_range["last"]).alias("is_still_listed"),
        )
    )


def _with_features(outages: DataFrame) -> DataFrame:
    def clipped_log1p(value: Column) -> Column:
        return F.log1p(F.greatest(value, F.lit(0)))

    def minutes_until(millis_column: str) -> Column:
        minutes = (
            F.col(millis_column) / 1000 - to_epoch_seconds("first_seen")
        ) / SECONDS_PER_MINUTE
        return F.when(F.abs(minutes) < _MAX_RESTORE_MINUTES, minutes)

    estimated_minutes = minutes_until("estimatedrestoredate")
    numeric_features = {
        "log_promised": clipped_log1p(estimated_minutes),
        "has_promise": F.coalesce(estimated_minutes > 0, F.lit(False)).cast("double"),
        "log_age": clipped_log1p(-minutes_until("startdate")),
        "log_customers": clipped_log1p(lenient_count("impactedcustomers")),
    }
    hasher = FeatureHasher(
        inputCols=[*numeric_features, *_CATEGORICAL_COLUMNS],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(outages.withColumns(numeric_features)).drop(
        *numeric_features
    )


def fit_restore_time(outages: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression of log ``actual_minutes`` on features from the first observation."""
    # Add two synthetic outages lasting one and two polls as a prior, so the fit succeeds even on an empty history.
    prior = outages.sparkSession.range(1, 3, 1, 1).select(
        (F.col("id") * POLL_MINUTES).alias("actual_minutes")
    )
    examples = _with_features(outages.unionByName(prior, allowMissingColumns=True))
    regression = LinearRegression(
        solver="normal", regParam=0.005, standardization=False
    )
    return regression.fit(examples.withColumn("label", F.log("actual_minutes")))


def with_predicted_minutes(
    model: LinearRegressionModel, outages: DataFrame
) -> DataFrame:
    """Add ``predicted_minutes``, clipped to between one poll interval and one year."""
    log_minutes = F.least(F.col("prediction"), F.lit(math.log(_MAX_RESTORE_MINUTES)))
    minutes = F.greatest(F.exp(log_minutes), F.lit(float(POLL_MINUTES)))
    return model.transform(_with_features(outages)).select(
        *outages.columns, minutes.alias("predicted_minutes")
    )


def train_restore_time(
    warehouse: Warehouse, hold_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save the restore time model on outages that start and end within the archive."""
    uncensored_outages = materialize(
        summarize_observations(warehouse.input("outage_features"))
        .filter(~F.col("was_listed_before") & ~F.col("is_still_listed"))
        .withColumn(
            "actual_minutes",
            F.floor(seconds_between("first_seen", "last_seen") / SECONDS_PER_MINUTE)
            + POLL_MINUTES,
        ),
        "listings",
    )
    model = fit_restore_time(
        uncensored_outages.filter(F.col("last_seen") < start_of_day(hold_out_from))
    )
    save_model(warehouse, MODEL, model.save)
    predictions = with_predicted_minutes(
        model,
        uncensored_outages.filter(F.col("first_seen") >= start_of_day(hold_out_from)),
    )
    return predictions.select(
        "objectid", "first_seen", "actual_minutes", "predicted_minutes"
    )


def predict_restore_time(warehouse: Warehouse) -> DataFrame:
    """Publish the saved model's prediction for every outage still listed in the latest poll."""
    model = LinearRegressionModel.load(get_model_path(warehouse, MODEL))
    predictions = with_predicted_minutes(
        model,
        summarize_observations(warehouse.input("outage_features")).filter(
            "is_still_listed"
        ),
    )
    return warehouse.publish(
        PREDICTIONS, predictions.select("objectid", "first_seen", "predicted_minutes")
    )


def restore_time_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train a model of how long outages stay listed, and return predictions for the held-out outages."""
    return train_restore_time(Warehouse.scratch(spark, inputs))
