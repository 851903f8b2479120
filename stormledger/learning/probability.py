"""Model the outage probability per grid point and hour, as an alternative to the threshold flag."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.risk import at_risk
from stormledger.learning.common import (
    HOLDOUT_START_DATE,
    first_epoch_hour,
    materialize_training_data,
    log_odds,
    never_certain,
    evaluate_probabilities,
    assemble_features,
)
from stormledger.learning.store import save_model, get_model_path
from stormledger.plans.risk.facts import label_readings
from stormledger.plans.weather.readings import (
    POINT_KEYS,
    get_latest_readings,
    location_and_time_columns,
)
from stormledger.sources.inputs import Inputs
from stormledger.sources.scratch import materialize
from stormledger.sources.warehouse import Warehouse

MODEL = "outage_probability"
QUALITY = "outage_probability_quality"
PREDICTIONS = "outage_probabilities"

# Knots where the slope of the log odds can change, above and below the calm weather range.
_UPPER_HINGE_KNOTS = {
    "windspeed_kph": (15, 30, 45),
    "precip_mm": (0, 1.5),
    "temperature_c": (28,),
    "humidity_pct": (70,),
}
_LOWER_HINGE_KNOTS = {
    "temperature_c": (2,),
    "humidity_pct": (30,),
    "pressure_hpa": (1003,),
}

# Pseudo-count, in hours, for smoothing each point's outage rate towards the overall rate.
_PRIOR_HOURS = 24


def _build_features() -> list[Column]:
    """Build one hinge feature per knot, treating missing measures as calm, plus the point's ``proneness``."""
    distances = [
        f"{name} - {knot}"
        for name, knots in _UPPER_HINGE_KNOTS.items()
        for knot in knots
    ]
    distances += [
        f"{knot} - {name}"
        for name, knots in _LOWER_HINGE_KNOTS.items()
        for knot in knots
    ]
    return sql(
        *(f"greatest({distance}, 0)" for distance in distances),
        "coalesce(proneness, 0)",
    )


def _base_outage_rate(labelled: DataFrame) -> Column:
    """Return the fraction of hours with an outage as a scalar, Laplace-smoothed so it is never 0 or 1."""
    return labelled.agg((F.count_if("had_outage") + 1) / (F.count("*") + 2)).scalar()


@dataclass(frozen=True)
class OutageProbabilityModel:
    """Logistic regression on hourly weather and the per-point outage propensity stored in ``points``."""

    regression: LogisticRegressionModel
    points: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> "OutageProbabilityModel":
        """Fit the model on readings labelled with ``had_outage``."""
        base_rate = _base_outage_rate(labelled)
        smoothed_rate = (F.col("outage_hours") + _PRIOR_HOURS * base_rate) / (
            F.col("hours") + _PRIOR_HOURS
        )
        points = materialize(
            labelled.groupBy(*POINT_KEYS)
            .agg(
                F.count("*").alias("hours"),
                F.count_if("had_outage").alias("outage_hours"),
            )
            .select(
                *POINT_KEYS,
                (log_odds(smoothed_rate) - log_odds(base_rate)).alias("proneness"),
            ),
            "proneness",
        )
        # Add one synthetic calm hour per label as a prior, so the fit succeeds even on a history without outages.
        prior = labelled.sparkSession.range(0, 2, 1, 1).select(
            F.col("id").cast("boolean").alias("had_outage")
        )
        train_df = labelled.join(points, list(POINT_KEYS)).unionByName(
            prior, allowMissingColumns=True
        )
        # A point's calm hours all have the same features, so aggregate identical rows into one weighted example.
        terms = {
            f"term_{index}": feature for index, feature in enumerate(_build_features())
        }
        weighted_df = (
            train_df.withColumns(terms)
            .groupBy(*terms, F.expr("double(had_outage) AS label"))
            .count()
        )
        examples, _ = materialize_training_data(weighted_df, "outage-examples")
        regression = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)
        return cls(regression.fit(assemble_features(examples, sql(*terms))), points)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OutageProbabilityModel":
        """Load a model written by ``save``."""
        return cls(
            LogisticRegressionModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/points"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(f"{path}/regression")
        self.points.write.parquet(f"{path}/points")

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add each reading's outage ``probability``. Points unseen in training are treated as average."""
        weights = self.regression.coefficients.toArray().tolist()
        logit = sum(
            (feature * weight for feature, weight in zip(_build_features(), weights)),
            self.regression.intercept,
        )
        probability = never_certain(1 / (1 + F.exp(-logit)))
        return (
            readings.join(self.points, list(POINT_KEYS), "left")
            .withColumn("probability", probability)
            .drop("proneness")
        )


def train_outage_probability(
    warehouse: Warehouse, hold_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save the outage probability model, and publish test metrics for it and the baselines."""
    labelled = label_readings(
        warehouse.input("weather_hourly"), warehouse.outages().read()
    )
    labelled = materialize(
        labelled.withColumn("had_outage", F.col("outages") > 0).drop("reading_id"),
        "labelled",
    )
    is_held_out = F.col("hour") >= first_epoch_hour(hold_out_from)
    train_df = labelled.filter(~is_held_out)

    model = OutageProbabilityModel.fit(train_df)
    save_model(warehouse, MODEL, model.save)

    predictions = model.predict(labelled.filter(is_held_out))
    # Convert the flag to a probability using the training outage rates of flagged and unflagged hours.
    flagged_rate = _base_outage_rate(train_df.filter(at_risk()))
    unflagged_rate = _base_outage_rate(train_df.filter(~at_risk()))
    flag_probability = F.when(at_risk(), flagged_rate).otherwise(unflagged_rate)
    methods = {
        "model": F.col("probability"),
        "threshold_flag": flag_probability,
        "constant_rate": _base_outage_rate(train_df),
    }
    warehouse.publish(
        QUALITY, evaluate_probabilities(predictions, "had_outage", methods)
    )
    return predictions.select(*location_and_time_columns(), "had_outage", "probability")


def predict_outage_probability(warehouse: Warehouse) -> DataFrame:
    """Publish the saved model's outage probability for every reading in the archive."""
    model = OutageProbabilityModel.load(
        warehouse.spark, get_model_path(warehouse, MODEL)
    )
    predictions = model.predict(get_latest_readings(warehouse.input("weather_hourly")))
    return warehouse.publish(
        PREDICTIONS, predictions.select(*location_and_time_columns(), "probability")
    )


def outage_probability_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train a model of outage probability per grid point and hour, and return predictions for the held-out readings."""
    return train_outage_probability(Warehouse.scratch(spark, inputs))
