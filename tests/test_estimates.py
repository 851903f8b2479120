"""Brute-force checks for results with no exact SQL definition: spatial fill, sketches and quantiles."""

import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import DataFrame

from stormledger.jobs.dashboards import approx_distinct_incidents
from stormledger.plans.impact.sketches import combine_sketches, build_daily_sketches
from stormledger.plans.impact.totals import approx_outage_quantiles
from stormledger.plans.weather.gaps import weather_spatial_fill
from stormledger.plans.weather.limits import approx_local_weather_limits
from stormledger.schemas import MEASURES
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_rows, run_sql_definition, tuples
from tests.rows import write_input_tables, reading


def brute_force_fill(readings: list[dict]) -> list[tuple]:
    points = {(row["latitude"], row["longitude"]) for row in readings}
    neighbors = {
        (y, x): [(y + 0.25, x), (y - 0.25, x), (y, x + 0.25), (y, x - 0.25)]
        for y, x in points
    }
    gap_rows = []
    for hour, measure in product({row["observed_at"] for row in readings}, MEASURES):
        hour_readings = (
            row
            for row in readings
            if row["observed_at"] == hour and row[measure] is not None
        )
        known = {
            (row["latitude"], row["longitude"]): row[measure] for row in hour_readings
        }
        for distance in range(1, len(points) + 1):
            neighbor_values = {
                gap: [known[other] for other in neighbors[gap] if other in known]
                for gap in points - set(known)
            }
            filled = {
                point: sum(values) / len(values)
                for point, values in neighbor_values.items()
                if values
            }
            gap_rows += [
                (*point, hour, measure, value, distance)
                for point, value in filled.items()
            ]
            known |= filled
        gap_rows += [
            (*point, hour, measure, None, None) for point in points - set(known)
        ]
    return gap_rows


def test_spatial_fill_imputes_gaps_breadth_first(spark, inputs):
    points = [
        {"latitude": y / 4, "longitude": x / 4}
        for y in range(-3, 4)
        for x in range(-3, 4)
        if (y, x) != (1, 1)
    ]
    grid_readings = [reading(5000 + i, 100, **point) for i, point in enumerate(points)]
    corner_readings = [
        reading(6000, 101, **points[0], precip_mm=3.0),
        reading(6001, 101, **points[-1], humidity_pct=None),
    ]
    write_input_tables(
        inputs,
        weather_hourly=generate_edge_case_tables()["weather_hourly"][:150]
        + grid_readings
        + corner_readings,
    )
    expected = brute_force_fill(run_sql_definition("readings", inputs).to_pylist())
    assert max(distance or 0 for *_, distance in expected) == 12
    assert_rows(weather_spatial_fill(spark, inputs), expected)


def test_small_incident_counts_are_exact(spark, awkward):
    incidents = defaultdict(list)
    for row in generate_edge_case_tables()["outage_features"]:
        if row["incidentid"] is not None:
            county = "Unknown" if row["county"] is None else row["county"]
            for group in product((county, None), (row["polled_at"].date(), None)):
                incidents[group].append(row["incidentid"])
    expected = [(*group, len(set(ids)), len(ids)) for group, ids in incidents.items()]
    assert_rows(approx_distinct_incidents(spark, awkward), expected)


def test_large_incident_counts_are_within_tolerance_and_order_independent(spark):
    def estimate_distinct_counts(
        num_rows: int, num_partitions: int, stride: int
    ) -> set[int]:
        features = spark.range(0, num_rows, numPartitions=num_partitions).selectExpr(
            f"string(id * {stride} % 100000) AS incidentid",
            "'NORTH' AS county",
            "TIMESTAMP_NTZ '2025-03-08' AS polled_at",
        )
        return {
            row.incidents
            for row in combine_sketches(build_daily_sketches(features)).collect()
        }

    (estimate,) = estimate_distinct_counts(
        100_000, 1, stride=1
    ) | estimate_distinct_counts(250_000, 5, stride=7919)
    assert estimate == pytest.approx(100_000, rel=0.03)


def assert_quantiles(
    result: DataFrame, groups: dict[tuple, list], probabilities: tuple, error: float
) -> None:
    actual = {row[:-4]: row[-4:] for row in tuples(result)}
    assert actual.keys() == groups.keys()
    for group, (count, *quantiles) in actual.items():
        values = np.array(groups[group])
        assert count == len(values)
        for probability, quantile in zip(probabilities, quantiles):
            assert quantile in values
            assert (values < quantile).mean() <= probability + error and (
                values <= quantile
            ).mean() >= probability - error


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward, samples) -> str:
    return awkward if request.param == "awkward" else str(samples / "sf0.01")


def test_outage_quantiles_are_within_rank_error(spark, folder):
    groups = defaultdict(list)
    for row in run_sql_definition("unplanned_outages", folder).to_pylist():
        for utility in (row["utility_company"] or "Unknown", None):
            if re.fullmatch("[0-9]{1,9}", row["customers_affected"]):
                groups[utility, "customers"].append(int(row["customers_affected"]))
            if (
                row["start_time"]
                and row["end_time"]
                and row["end_time"] > row["start_time"]
            ):
                groups[utility, "seconds"].append(
                    (row["end_time"] - row["start_time"]).total_seconds()
                )
    assert_quantiles(
        approx_outage_quantiles(spark, folder), groups, (0.5, 0.9, 0.99), error=0.002
    )


def test_weather_limits_are_within_rank_error(spark, folder):
    groups = defaultdict(list)
    for latitude, longitude, _, measure, value, _ in tuples(
        run_sql_definition("reading_values", folder)
    ):
        if value is not None:
            groups[latitude, longitude, measure].append(value)
            groups[None, None, measure].append(value)
    assert_quantiles(
        approx_local_weather_limits(spark, folder),
        groups,
        (0.05, 0.5, 0.95),
        error=0.005,
    )
