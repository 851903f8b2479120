"""Forecast each county's 24-hour outage risk with a recurrent network trained on its hourly history."""

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions.clock import HOURS_PER_DAY, from_epoch_hour
from stormledger.functions.numbers import FINITE_OR_NULL_SQL
from stormledger.learning.common import (
    SEED,
    Scaling,
    log_odds,
    never_certain,
    evaluate_probabilities,
)
from stormledger.learning.recurrent import Network, train
from stormledger.learning.store import save_model, get_model_path
from stormledger.plans.forecast.persistence import HORIZON_HOURS, join_first_weather
from stormledger.plans.forecast.series import build_hourly_series
from stormledger.schemas import MEASURES
from stormledger.sources.files import FileSystem
from stormledger.sources.inputs import Inputs
from stormledger.sources.scratch import materialize
from stormledger.sources.warehouse import Warehouse

MODEL = "county_sequences"
QUALITY = "county_sequence_quality"
PREDICTIONS = "county_sequence_forecasts"

# Inclusive range of test days, counted back from the end of each county's series; earlier days are used for
# training. The forecast of the last day is excluded because a series ends with an outage by construction.
TEST_DAYS_BACK = (2, 4)

# Features per hour: the measures, outage count, time of day (sine and cosine) and the county's running outage log odds.
_INPUT_SIZE = len(MEASURES) + 4
_HIDDEN_SIZE = 12
EPOCHS = 16


def build_daily_sequences(series: DataFrame, scaling: Scaling) -> DataFrame:
    """Split each county's hourly series into 24-hour sequences, counted back from its last hour.

    Each row has ``days_back``, the day's ``last_hour``, its ``steps`` (zero-padded for a partial first day)
    and ``targets``, the hourly outage labels of the next day (null for the last day).
    """
    county_window = Window.partitionBy("county").orderBy("hour")
    had_outage = (F.col("outages") > 0).cast("double")
    outage_rate = (F.sum(had_outage).over(county_window) + 1) / (
        F.count("*").over(county_window) + HOURS_PER_DAY
    )
    hour_angle = F.col("hour") * (2 * math.pi / HOURS_PER_DAY)
    # The inverse hyperbolic sine is nearly linear for typical values and compresses outliers.
    measures = (
        F.asinh(F.coalesce(value, F.lit(0.0))) for value in scaling.standardised()
    )
    step_features = F.array(
        *measures,
        F.log1p("outages"),
        F.sin(hour_angle),
        F.cos(hour_angle),
        log_odds(outage_rate),
    )

    final_hour = F.max("hour").over(
        county_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    days = (
        series.select(
            "county",
            F.floor((final_hour - F.col("hour")) / HORIZON_HOURS).alias("days_back"),
            F.struct(
                "hour", step_features.alias("step"), had_outage.alias("had_outage")
            ).alias("entry"),
        )
        .groupBy("county", "days_back")
        .agg(F.sort_array(F.collect_list("entry")).alias("hours"))
    )
    padding = F.array_repeat(
        F.lit(0.0), (HORIZON_HOURS - F.size("hours")) * _INPUT_SIZE
    )
    return days.select(
        "county",
        "days_back",
        F.array_max("hours.hour").alias("last_hour"),
        F.concat(padding, F.flatten("hours.step")).alias("steps"),
        F.lag("hours.had_outage")
        .over(Window.partitionBy("county").orderBy("days_back"))
        .alias("targets"),
    )


@dataclass(frozen=True)
class CountySequenceModel:
    """A network and its input scaling, shared by all counties so that small ones benefit from large ones' data."""

    scaling: Scaling
    network: Network

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CountySequenceModel":
        """Load a model written by ``save``."""
        payload = json.loads(FileSystem(spark, path).read_text(f"{path}/model.json"))
        return cls(Scaling(**payload["scaling"]), Network(**payload["network"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        FileSystem(spark, path).create_text(
            f"{path}/model.json", json.dumps(asdict(self))
        )

    def forecast(self, sequences: DataFrame) -> DataFrame:
        """Return 24 rows per county: the probability that an outage begins in each hour after its series ends."""
        predictions = self.network.predict(
            sequences.filter(F.col("days_back") == 0).select(
                "county", "last_hour", "steps"
            )
        )
        return predictions.select(
            "*", F.posexplode("probabilities").alias("position", "probability")
        ).select(
            "county",
            from_epoch_hour("last_hour + position + 1").alias("ds"),
            F.expr("position + 1 AS lead_hours"),
            never_certain(F.col("probability")).alias("outage_probability"),
            (F.col("probability") >= 0.5).alias("forecast_outage"),
        )


def _load_county_series(warehouse: Warehouse) -> DataFrame:
    return build_hourly_series(
        join_first_weather(
            warehouse.outages().read(),
            warehouse.weather().read(),
            usable=FINITE_OR_NULL_SQL,
        )
    )


def train_county_sequences(warehouse: Warehouse, passes: int = EPOCHS) -> DataFrame:
    """Train and save the network, publish its test metrics and return its forecast for every county."""
    series = materialize(_load_county_series(warehouse), "county-series")
    scaling = Scaling.fit(series)
    sequences = materialize(build_daily_sequences(series, scaling), "county-days")
    train_df = sequences.filter(F.col("days_back") > max(TEST_DAYS_BACK))
    network = train(
        Network.untrained(_INPUT_SIZE, _HIDDEN_SIZE, HORIZON_HOURS, SEED),
        train_df,
        passes,
    )
    model = CountySequenceModel(scaling, network)
    save_model(warehouse, MODEL, lambda path: model.save(warehouse.spark, path))

    county_rate = (1 / (1 + F.exp(-F.element_at("steps", -1)))).alias("county_rate")
    test_df = sequences.filter(F.col("days_back").between(*TEST_DAYS_BACK)).select(
        "steps", "targets", county_rate
    )
    predictions = (
        network.predict(test_df)
        .select("county_rate", F.inline(F.arrays_zip("probabilities", "targets")))
        .withColumn("had_outage", F.col("targets") > 0)
    )
    training_rate = (
        train_df.select(F.explode("targets").alias("target"))
        .agg(F.avg("target"))
        .scalar()
    )
    methods = {
        "network": F.col("probabilities"),
        "county_rate": F.col("county_rate"),
        "constant_rate": training_rate,
    }
    warehouse.publish(
        QUALITY, evaluate_probabilities(predictions, "had_outage", methods)
    )
    return model.forecast(sequences)


def predict_county_sequences(warehouse: Warehouse) -> DataFrame:
    """Publish the saved network's 24-hour forecast for every county."""
    model = CountySequenceModel.load(warehouse.spark, get_model_path(warehouse, MODEL))
    return warehouse.publish(
        PREDICTIONS,
        model.forecast(
            build_daily_sequences(_load_county_series(warehouse), model.scaling)
        ),
    )


def county_sequence_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train a recurrent network on hourly county history and forecast outage risk for the next 24 hours."""
    return train_county_sequences(Warehouse.scratch(spark, inputs))
