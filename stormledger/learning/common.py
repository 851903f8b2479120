"""Shared model utilities: the holdout period, feature scaling and evaluation."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.clock import to_epoch_hour
from stormledger.functions.measures import build_measure_columns
from stormledger.schemas import MEASURES
from stormledger.sources.scratch import materialize_and_count

# By default, the weather models train on data before this date and are evaluated on the rest.
HOLDOUT_START_DATE = date(2025, 3, 22)

SEED = 7

_ROWS_PER_TASK = 100_000
_MIN_PROBABILITY = 1e-6
_SCORE_BINS = 10_000


def start_of_day(day: date) -> Column:
    """Return the timestamp at the start of ``day``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def first_epoch_hour(day: date) -> Column:
    """Return the epoch hour at the start of ``day``."""
    return to_epoch_hour(f"TIMESTAMP_NTZ '{day.isoformat()}'")


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation (0 if constant) of each measure."""

    means: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaling":
        """Compute the means and standard deviations in a single pass."""
        stats = df.agg(
            *build_measure_columns("avg({0})", "mean_{0}"),
            *build_measure_columns(
                "IF(min({0}) < max({0}), stddev_pop({0}), 0)", "spread_{0}"
            ),
        ).first()
        return cls(
            *(
                {name: stats[f"{stat}_{name}"] or 0.0 for name in MEASURES}
                for stat in ("mean", "spread")
            )
        )

    def standardised(self) -> list[Column]:
        """Return the z-scores of the six measures, using 0 for constant measures."""
        return [
            F.expr(f"({name} - {self.means[name]}D) / {stddev}D" if stddev else "0D")
            for name, stddev in self.spreads.items()
        ]


def materialize_training_data(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialize and count the training data, coalescing it to reduce task overhead on each training iteration."""
    materialized, count = materialize_and_count(df, name)
    return materialized.coalesce(1 + count // _ROWS_PER_TASK), count


def assemble_features(df: DataFrame, features: list[Column]) -> DataFrame:
    """Add the ``features`` vector column expected by Spark ML estimators."""
    columns = {f"feature_{index}": feature for index, feature in enumerate(features)}
    return (
        VectorAssembler(inputCols=list(columns), outputCol="features")
        .transform(df.withColumns(columns))
        .drop(*columns)
    )


def log_odds(rate: Column) -> Column:
    """Return the logit of ``rate``, which must be strictly between 0 and 1."""
    return F.log(rate / (1 - rate))


def never_certain(probability: Column) -> Column:
    """Clip a probability so that it is strictly between 0 and 1."""
    return F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )


def evaluate_probabilities(
    df: DataFrame, label_col: str, methods: dict[str, Column]
) -> DataFrame:
    """Compute ``cases``, ``log_loss`` and ``area_under_roc`` for each prediction ``method``.

    AUC is computed from a histogram of the probabilities to avoid ranking individual rows in a single task.
    """
    by_method = F.map_from_arrays(
        F.lit(list(methods)), F.array(*map(never_certain, methods.values()))
    )
    label = F.col(label_col)
    probability = F.col("probability")
    bins = (
        df.select(label_col, F.explode(by_method).alias("method", "probability"))
        .groupBy("method", F.floor(probability * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if(label).cast("double").alias("positives"),
            F.count_if(~label).cast("double").alias("negatives"),
            F.sum(-F.log(F.when(label, probability).otherwise(1 - probability))).alias(
                "loss"
            ),
        )
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("method").orderBy("bin"))
        - negatives / 2
    )
    return (
        bins.withColumn("wins", positives * negatives_below)
        .groupBy("method")
        .agg(
            F.sum(positives + negatives).cast("bigint").alias("cases"),
            (F.sum("loss") / F.sum(positives + negatives)).alias("log_loss"),
            F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias(
                "area_under_roc"
            ),
        )
    )
