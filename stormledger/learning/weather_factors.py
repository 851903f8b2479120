"""Multivariate analysis of the six weather measures: outage regression weights and weather regime clustering."""

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.measures import build_measure_columns
from stormledger.functions.rows import create_single_row_df
from stormledger.learning.common import (
    SEED,
    Scaling,
    materialize_training_data,
    assemble_features,
)
from stormledger.plans.risk.facts import read_labelled_readings, with_outage_counts
from stormledger.plans.weather.readings import (
    get_latest_readings,
    location_and_time_columns,
)
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs
from stormledger.sources.scratch import materialize_and_count
from stormledger.sources.warehouse import Warehouse

NUM_REGIMES = 6
REGIME_CENTRES = "weather_regime_centres"

# L2 penalty: the loss is the mean log loss plus this value times the sum of the squared measure weights.
WEIGHT_PENALTY = 0.005

_STANDARDISED_COLUMNS = [f"standard_{name}" for name in MEASURES]
_CELLS_PER_STDDEV = 2

# Clustering has converged when an iteration reassigns at most this fraction of the readings.
_CONVERGENCE_TOLERANCE = 0.015


def fit_factor_weights(labelled: DataFrame) -> DataFrame:
    """Return a regularised logistic regression's intercept and standardised weights; null unless both labels occur."""
    complete_df = labelled.dropna(subset=MEASURES).select(
        *MEASURES, (F.col("outages") > 0).cast("double").alias("label")
    )
    complete_df, row_count = materialize_training_data(complete_df, "complete-readings")

    weights = [None] * (1 + len(MEASURES))
    if 0 < complete_df.filter(F.col("label") == 1).count() < row_count:
        # Spark's L2 penalty is regParam / 2 times the sum of squares.
        regression = LogisticRegression(
            regParam=2 * WEIGHT_PENALTY, standardization=False, tol=1e-6
        )
        model = regression.fit(
            assemble_features(complete_df, Scaling.fit(complete_df).standardised())
        )
        weights = [model.intercept, *model.coefficients.toArray().tolist()]

    terms = (
        F.struct(
            F.lit(term).alias("term"), F.lit(weight).cast("double").alias("weight")
        )
        for term, weight in zip(("intercept", *MEASURES), weights)
    )
    return create_single_row_df(labelled.sparkSession).select(
        F.inline(F.array(*terms)), F.expr(f"{row_count}L AS training_rows")
    )


def _nearest_centroid(centroids: Iterable[Sequence[float]]) -> Column:
    """Return the index of the centroid nearest to a row's standardised measures."""
    squared_diffs = (
        [
            f"pow({column} - {float(value)}D, 2)"
            for column, value in zip(_STANDARDISED_COLUMNS, centroid)
        ]
        for centroid in centroids
    )
    candidates = (
        f"struct({' + '.join(terms)} AS distance, {index} AS regime)"
        for index, terms in enumerate(squared_diffs)
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).regime")


def with_regimes(readings: DataFrame) -> DataFrame:
    """Return the readings that have all six measures, adding the nearest k-means centroid's index as ``regime``.

    The centroids are first fitted to the weighted means of small bins of the standardised measures; the number
    of bins doesn't grow with the archive. They are then refined over all readings until the assignments converge,
    which usually happens immediately.
    """
    complete_df, row_count = materialize_and_count(
        readings.dropna(subset=MEASURES).drop("reading_id"), "complete-readings"
    )
    if not row_count:
        return complete_df.withColumn("regime", F.lit(0))
    scaled_df = complete_df.withColumns(
        dict(zip(_STANDARDISED_COLUMNS, Scaling.fit(complete_df).standardised()))
    )
    means = sql(*(f"avg({column}) AS {column}" for column in _STANDARDISED_COLUMNS))

    bin_keys = (
        F.expr(f"floor({column} * {_CELLS_PER_STDDEV}) AS cell_{column}")
        for column in _STANDARDISED_COLUMNS
    )
    bins, _ = materialize_training_data(
        scaled_df.groupBy(*bin_keys).agg(F.count("*").alias("readings"), *means),
        "weather-cells",
    )
    # The block solver fails when there are fewer distinct feature vectors than clusters.
    k_means = KMeans(
        k=NUM_REGIMES,
        weightCol="readings",
        solver="row",
        seed=SEED,
        maxIter=100,
        tol=0.02,
    )
    regime = _nearest_centroid(
        k_means.fit(
            assemble_features(bins, sql(*_STANDARDISED_COLUMNS))
        ).clusterCenters()
    )
    prev_regime = F.lit(-1)

    while True:
        assigned_df = scaled_df.withColumn("regime", regime)
        regime_stats = sorted(
            assigned_df.groupBy("regime")
            .agg(F.count_if(F.col("regime") != prev_regime), *means)
            .collect()
        )
        if (
            sum(num_reassigned for _, num_reassigned, *_ in regime_stats)
            <= _CONVERGENCE_TOLERANCE * row_count
        ):
            return assigned_df.drop(*_STANDARDISED_COLUMNS)
        regime, prev_regime = (
            _nearest_centroid(centroid for _, _, *centroid in regime_stats),
            regime,
        )


def cluster_weather(warehouse: Warehouse) -> DataFrame:
    """Publish the regime centroids in their original units and return each reading's regime and outage count."""
    readings = with_regimes(get_latest_readings(warehouse.input("weather_hourly")))
    centroids = readings.groupBy("regime").agg(
        F.count("*").alias("readings"), *build_measure_columns("avg({0})")
    )
    warehouse.publish(REGIME_CENTRES, centroids)
    return with_outage_counts(readings, warehouse.outages().read()).select(
        *location_and_time_columns(), "regime", "outages"
    )


def weather_factor_weights(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each measure's effect on the odds of an outage, holding the others constant."""
    return fit_factor_weights(read_labelled_readings(spark, inputs))


def weather_regime_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster hourly weather into six regimes so that outages can be compared across weather conditions."""
    return cluster_weather(Warehouse.scratch(spark, inputs))
