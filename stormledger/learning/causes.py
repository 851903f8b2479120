"""Predict missing outage causes so that weather-related outages are not undercounted."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.clock import seconds_between
from stormledger.functions.outages import (
    PLANNED,
    UNKNOWN,
    is_unplanned,
    parse_customer_count,
)
from stormledger.learning.common import HOLDOUT_START_DATE, start_of_day
from stormledger.learning.store import save_model, get_model_path
from stormledger.operators.joins import force_shuffle_join, lookup_join
from stormledger.plans.weather.readings import (
    POINT_HOUR_KEYS,
    get_latest_readings,
    snap_to_grid,
)
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs
from stormledger.sources.scratch import materialize
from stormledger.sources.warehouse import Warehouse

MODEL = "outage_cause"
PREDICTIONS = "suggested_causes"

_FEATURE_COLUMNS = (*MEASURES, "customers", "expected_seconds", "looks_planned")

# The floor of each expression is the feature's bucket. Nulls get their own bucket.
_BUCKET_EXPRESSIONS = {
    "temperature": "temperature_c / 5",
    "wind": "windspeed_kph / 10",
    "rain": "asinh(4 * precip_mm)",
    "size": "asinh(customers)",
    "duration": "asinh(expected_seconds / 1800)",
    "planned": "int(looks_planned)",
}
_BASELINE_FEATURE = "any"
# Additive smoothing, so that an unseen bucket doesn't give a cause zero probability.
_SMOOTHING = 0.1


def with_cause_features(outages: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Return the features and ``known_cause`` label for unplanned outages with a start time."""
    cause = F.upper(F.trim("cause"))
    gridded_outages = outages.filter(
        is_unplanned() & F.col("start_time").isNotNull()
    ).select(
        "objectid",
        "start_time",
        F.when(~cause.isin("", UNKNOWN.upper()), cause).alias("known_cause"),
        *snap_to_grid("start_time"),
        parse_customer_count().alias("customers"),
        seconds_between("start_time", "end_time").alias("expected_seconds"),
        (F.upper(F.trim("outage_type")) == PLANNED.upper()).alias("looks_planned"),
    )
    readings = force_shuffle_join(get_latest_readings(hourly_weather))
    return lookup_join(gridded_outages, readings, POINT_HOUR_KEYS).select(
        "objectid", "start_time", "known_cause", *_FEATURE_COLUMNS
    )


def _build_bucket_profile() -> Column:
    """Build the ``profile`` column: an outage's comma-separated feature buckets, such as ``wind:3``."""
    buckets = (
        f"concat_ws(':', '{name}', try_cast(floor({expr}) AS int))"
        for name, expr in _BUCKET_EXPRESSIONS.items()
    )
    return F.expr(f"concat_ws(',', {', '.join(buckets)}) AS profile")


def _explode_features(df: DataFrame) -> DataFrame:
    """Explode to one row per feature (``trait``): each bucket, the full ``profile`` and the baseline feature."""
    features = F.concat(
        F.split("profile", ","), F.array("profile", F.lit(_BASELINE_FEATURE))
    )
    return df.withColumn("trait", F.explode(features))


@dataclass(frozen=True)
class CauseModel:
    """Naive Bayes classifier backed by a table of outage counts per feature (``trait``) and ``cause``.

    Causes are free text with a long tail, and each is a class. The counts stay in a DataFrame, and an outage
    is scored only against the most frequent cause for each of its features, rather than against all causes.
    """

    counts: DataFrame

    @classmethod
    def fit(cls, features: DataFrame) -> "CauseModel":
        """Fit the model on labeled outages. Every row must have a ``known_cause``."""
        profile_counts = features.groupBy(
            _build_bucket_profile(), F.col("known_cause").alias("cause")
        ).count()
        return cls(
            _explode_features(profile_counts)
            .groupBy("trait", "cause")
            .agg(F.sum("count").alias("outages"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CauseModel":
        """Load a model written by ``save``."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.counts.write.parquet(path)

    def predict(self, features: DataFrame) -> DataFrame:
        """Return each outage's id, start time, ``known_cause`` and ``predicted_cause`` (null if the model is empty)."""
        profiles = features.select(
            "objectid", "start_time", "known_cause", _build_bucket_profile()
        )
        top_causes = self.counts.groupBy("trait").agg(
            F.expr("min(struct(-outages, cause)).cause AS cause")
        )
        candidates = lookup_join(
            _explode_features(profiles.select("profile").distinct()),
            top_causes,
            ["trait"],
            "inner",
        )
        feature_counts = lookup_join(
            _explode_features(candidates.drop("trait").distinct()),
            self.counts,
            ["trait", "cause"],
        )

        # Log prior plus bucket log-likelihoods: the cause's log total is added once and subtracted once per bucket.
        term = f"""CASE trait WHEN '{_BASELINE_FEATURE}' THEN ln(outages) - {len(_BUCKET_EXPRESSIONS)} * ln(outages + 1)
                              WHEN profile THEN 0 ELSE ln(coalesce(outages, 0) + {_SMOOTHING}) END"""
        predictions = (
            feature_counts.groupBy("profile", "cause")
            .agg(F.expr(f"sum(CAST({term} AS decimal(18, 9))) AS score"))
            .groupBy("profile")
            .agg(F.expr("min(struct(-score, cause)).cause AS predicted_cause"))
        )
        return lookup_join(profiles, predictions, ["profile"]).drop("profile")


def train_causes(
    warehouse: Warehouse, hold_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save the cause model, and return its predictions for outages outside the training set."""
    features = materialize(
        with_cause_features(
            warehouse.outages().read(), warehouse.input("weather_hourly")
        ),
        "cause-clues",
    )
    is_training = F.col("known_cause").isNotNull() & (
        F.col("start_time") < start_of_day(hold_out_from)
    )
    save_model(warehouse, MODEL, CauseModel.fit(features.filter(is_training)).save)
    return CauseModel.load(warehouse.spark, get_model_path(warehouse, MODEL)).predict(
        features.filter(~is_training)
    )


def predict_causes(warehouse: Warehouse) -> DataFrame:
    """Publish the saved model's predictions for stored outages with an unknown cause."""
    model = CauseModel.load(warehouse.spark, get_model_path(warehouse, MODEL))
    features = with_cause_features(
        warehouse.outages().read(), warehouse.input("weather_hourly")
    )
    return warehouse.publish(
        PREDICTIONS,
        model.predict(features.filter(F.col("known_cause").isNull())).drop(
            "known_cause"
        ),
    )


def unknown_cause_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train the cause model on weather and outage size, and return predictions for unlabeled and holdout outages."""
    return train_causes(Warehouse.scratch(spark, inputs))
