"""Tests that ML models beat their baselines on held-out days and can predict after being saved and reloaded."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormledger.definitions import load_sql_definition
from stormledger.learning import (
    causes,
    county_sequences,
    probability,
    restore_time,
    weather_factors,
    weather_forecast,
)
from stormledger.learning.recurrent import Network, train
from stormledger.learning.store import get_model_path
from stormledger.schemas import MEASURES
from stormledger.sources.warehouse import Warehouse
from tests.comparing import (
    assert_rows,
    assert_same_rows,
    run_sql_definition,
    run_sql,
    tuples,
)
from tests.rows import at, write_input_tables, outage, reading


@pytest.fixture
def history(spark, samples, tmp_path) -> Warehouse:
    """Return an empty warehouse that uses the sample tables as inputs."""
    return Warehouse(spark, str(tmp_path), str(samples / "sf0.01"))


def log_loss(labels: np.ndarray, probabilities: np.ndarray | float) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    margins = scores[labels][:, None] - scores[~labels]
    return (margins > 0).mean() + (margins == 0).mean() / 2


def standardised(df) -> np.ndarray:
    measures = df[list(MEASURES)].to_numpy()
    return (measures - measures.mean(axis=0)) / measures.std(axis=0)


def test_outage_probability_beats_threshold_and_constant_rate_baselines(history):
    facts = run_sql_definition("grid_hour_outage_facts", history.inputs).to_pandas()
    holdout = (
        probability.train_outage_probability(history).toArrow().to_pandas().merge(facts)
    )
    is_held_out = facts.observed_at >= "2025-03-22"
    labels = holdout.had_outage.to_numpy()
    predicted = holdout.probability.to_numpy()
    assert len(holdout) == is_held_out.sum() and (labels == (holdout.outages > 0)).all()
    assert log_loss(labels, predicted) < log_loss(
        labels, (facts.outages[~is_held_out] > 0).mean()
    )
    model_auc = area_under_roc(labels, predicted)
    flag_auc = area_under_roc(labels, holdout.at_risk.to_numpy(float))
    assert model_auc > flag_auc + 0.02

    reported = dict(
        tuples(
            history.table(probability.QUALITY).read().select("method", "area_under_roc")
        )
    )
    assert reported == pytest.approx(
        {"model": model_auc, "threshold_flag": flag_auc, "constant_rate": 0.5}, abs=1e-3
    )
    reloaded_predictions = (
        probability.predict_outage_probability(history).toArrow().to_pandas()
    )
    assert len(reloaded_predictions.merge(holdout)) == len(holdout)


def test_factor_weights_match_newtons_method(history):
    facts = (
        run_sql_definition("grid_hour_outage_facts", history.inputs)
        .to_pandas()
        .dropna()
    )
    features = np.column_stack([np.ones(len(facts)), standardised(facts)])
    labels = (facts.outages > 0).to_numpy()
    penalty, weights = np.diag([0] + [0.01] * 6), np.zeros(7)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features / len(
            facts
        ) + penalty
        weights -= np.linalg.solve(
            hessian,
            features.T @ (probabilities - labels) / len(facts) + penalty @ weights,
        )
    expected = [
        (term, pytest.approx(w, abs=1e-3), len(facts))
        for term, w in zip(("intercept", *MEASURES), weights)
    ]
    assert (
        tuples(weather_factors.weather_factor_weights(history.spark, history.inputs))
        == expected
    )


def test_factor_weights_are_null_for_single_class_labels(spark, inputs):
    write_input_tables(inputs, weather_hourly=[reading(1)], outage_data=[outage()])
    assert_rows(
        weather_factors.weather_factor_weights(spark, inputs).drop("term"),
        [(None, 1)] * 7,
    )


def test_weather_clusters_are_compact_and_centroids_are_saved(history):
    readings = (
        run_sql_definition("reading_outages", history.inputs).to_pandas().dropna()
    )
    clustered = (
        weather_factors.cluster_weather(history).toArrow().to_pandas().merge(readings)
    )
    points = standardised(clustered)
    regimes = clustered.regime.to_numpy()
    centroids = np.array(
        [points[regimes == regime].mean(axis=0) for regime in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert len(clustered) == len(readings)
    assert (squared_distances.argmin(axis=1) == regimes).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(points)), regimes].sum()
        <= 0.4 * (points**2).sum()
    )
    saved_centroids = (
        history.table(weather_factors.REGIME_CENTRES)
        .read()
        .orderBy("regime")
        .select(*MEASURES)
    )
    assert np.allclose(
        tuples(saved_centroids), clustered.groupby("regime")[list(MEASURES)].mean()
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, inputs):
    hourly = [
        reading(1),
        reading(2, 1),
        reading(3, 2, windspeed_kph=60.0),
        reading(4, 3, precip_mm=None),
    ]
    write_input_tables(inputs, weather_hourly=hourly, outage_data=[outage()])
    first_calm, second_calm, windy = sorted(
        tuples(weather_factors.weather_regime_clusters(spark, inputs))
    )
    assert first_calm[3] == second_calm[3] != windy[3]
    assert (first_calm[4], second_calm[4], windy[4]) == (1, 0, 0)


def test_weather_forecast_model_beats_persistence_baseline(history):
    holdout = weather_forecast.train_weather_forecast(history).toArrow()
    expected_sql = f"""WITH series AS ({load_sql_definition("reading_values")})
        SELECT latitude, longitude, origin.observed_at AS origin_at, measure,
               date_diff('hour', origin.observed_at, later.observed_at) AS lead_hours,
               origin.carried AS persistence, later.value AS actual
        FROM (FROM series WHERE hour(observed_at) = 0 AND observed_at >= '2025-03-22') origin
        JOIN series later USING (latitude, longitude, measure)
        WHERE lead_hours BETWEEN 1 AND 24 AND persistence IS NOT NULL AND actual IS NOT NULL"""
    assert_same_rows(
        holdout.drop_columns("predicted"), run_sql(expected_sql, history.inputs)
    )
    holdout_df = holdout.to_pandas()
    mse = (
        (holdout_df[["predicted", "persistence"]].sub(holdout_df.actual, axis=0) ** 2)
        .groupby(holdout_df.measure)
        .mean()
    )
    assert np.sqrt(mse.predicted / mse.persistence).mean() <= 0.85

    reloaded_predictions = (
        weather_forecast.predict_weather(history).toArrow().to_pandas()
    )
    matched = reloaded_predictions.merge(
        holdout_df, on=["latitude", "longitude", "origin_at", "measure", "lead_hours"]
    )
    # The saved model gets no data after the forecast origin, so a match also rules out leakage in the evaluation.
    assert len(matched) > 0.8 * len(reloaded_predictions) and np.allclose(
        matched.predicted_x, matched.predicted_y
    )


def test_restore_time_model_beats_training_median_baseline(history):
    lifecycles = run_sql_definition("outage_lifecycles", history.inputs).to_pandas()
    lifecycles = lifecycles[
        (lifecycles.first_seen > lifecycles.first_seen.min())
        & lifecycles.cleared_at.notna()
    ]
    duration_minutes = (
        lifecycles.last_seen - lifecycles.first_seen
    ).dt.total_seconds() / 60 + 15
    holdout = restore_time.train_restore_time(history).toArrow().to_pandas()
    assert sorted(holdout.actual_minutes) == sorted(
        duration_minutes[lifecycles.first_seen >= "2025-04-02"]
    )
    median = duration_minutes[lifecycles.last_seen < "2025-04-02"].median()
    error, median_error = (
        np.log(x / holdout.actual_minutes).abs().mean()
        for x in (holdout.predicted_minutes, median)
    )
    assert error <= 0.95 * median_error
    assert (
        restore_time.predict_restore_time(history)
        .agg(F.min("predicted_minutes"))
        .first()[0]
        >= 15
    )


def test_cause_model_beats_majority_class_baseline(history):
    holdout = causes.train_causes(history).toArrow().to_pandas()
    counts = causes.CauseModel.load(
        history.spark, get_model_path(history, causes.MODEL)
    ).counts
    majority_class = counts.orderBy(F.desc("outages")).first().cause
    known = holdout.dropna(subset="known_cause")
    unknown = holdout[holdout.known_cause.isna()]
    assert (known.predicted_cause == known.known_cause).mean() >= (
        known.known_cause == majority_class
    ).mean() + 0.08
    reloaded_predictions = causes.predict_causes(history).select("predicted_cause")
    assert_rows(reloaded_predictions, [(cause,) for cause in unknown.predicted_cause])


def test_cause_model_predicts_rarest_of_sixty_classes_when_features_match(
    spark, inputs
):
    common = [outage(cause=f"cause {i}") for i in range(59) for _ in range(3 + i)]
    rare_features = {"customers_affected": "900000", "end_time": at(400)}
    write_input_tables(
        inputs,
        weather_hourly=[],
        outage_data=[*common, outage(cause="meteor", **rare_features)],
    )
    write_input_tables(
        inputs,
        outage_data=[
            outage(7, cause="Unknown", **rare_features),
            outage(8, cause="Unknown"),
        ],
    )
    assert_rows(
        causes.unknown_cause_model(spark, inputs),
        [(7, at(), None, "METEOR"), (8, at(), None, "CAUSE 58")],
    )


def test_cause_model_predicts_null_without_labelled_data(spark, inputs):
    write_input_tables(
        inputs, weather_hourly=[], outage_data=[outage(cause=" unknown ")]
    )
    assert_rows(causes.unknown_cause_model(spark, inputs), [(1, at(), None, None)])


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network.untrained(inputs=2, hidden=3, outputs=2, seed=1)
    weights = rng.normal(size=len(network.weights))
    steps = rng.normal(size=(5, 8))
    targets = rng.integers(2, size=(5, 2))

    def compute_loss(delta: np.ndarray | float) -> float:
        return log_loss(targets, network.forward(weights + delta, steps)[0])

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(0.0)) / 1e-7
        for delta in 1e-7 * np.eye(len(weights))
    ]
    assert np.allclose(
        network.gradient(weights, steps, targets), numerical_gradient, atol=1e-6
    )


def test_county_network_beats_constant_rate_baseline(history):
    forecast = county_sequences.train_county_sequences(history)
    losses = dict(
        tuples(
            history.table(county_sequences.QUALITY).read().select("method", "log_loss")
        )
    )
    assert losses["network"] < 0.95 * losses["constant_rate"]
    county_hours_sql = f"SELECT county, ds::TIMESTAMP AS ds FROM ({load_sql_definition('county_forecast_job')})"
    assert_same_rows(
        forecast.select("county", "ds"), run_sql(county_hours_sql, history.inputs)
    )
    assert_same_rows(county_sequences.predict_county_sequences(history), forecast)


def test_network_training_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(2)
    rows = [
        (rng.normal(size=8).tolist(), rng.integers(2, size=2).astype(float).tolist())
        for _ in range(300)
    ]
    examples = spark.createDataFrame(rows, "steps array<double>, targets array<double>")
    initial = Network.untrained(inputs=2, hidden=3, outputs=2, seed=1)
    expected, actual = (
        train(initial, examples.repartition(num_partitions), passes=8).weights
        for num_partitions in (1, 8)
    )
    assert np.allclose(expected, actual, rtol=0, atol=1e-9) and not np.allclose(
        expected, initial.weights
    )


@pytest.mark.parametrize("passes", [0, county_sequences.EPOCHS])
def test_network_beats_county_rate_on_daily_pattern_only_after_training(
    warehouse, inputs, passes
):
    starts = [
        (county, 24 * day + hour)
        for county in "ABC"
        for day in range(20)
        for hour in (6, 7, 18)
    ]
    write_input_tables(
        inputs,
        weather_data=[],
        outage_data=[
            outage(county=county, start_time=at(hour)) for county, hour in starts
        ],
    )
    county_sequences.train_county_sequences(warehouse, passes)
    losses = dict(
        tuples(
            warehouse.table(county_sequences.QUALITY)
            .read()
            .select("method", "log_loss")
        )
    )
    assert (losses["network"] < 0.95 * losses["county_rate"]) == (passes > 0)
