"""Tests for the persistence (forward-fill) forecast and the queries derived from it."""

import math

import pytest

from tests.comparing import assert_rows
from tests.rows import at, outage, reading, weather, zone

# NORTH has weather in hours 0 and 2, and a final outage with no weather in hour 3. In hour 2, B and C tie on start time
# and precede D, so temperature is B's lower value, wind is C's, precipitation is D's and pressure is forward-filled from A.
MISSING_MEASURES = {"windspeed_kph": math.nan, "precip_mm": None, "pressure_hpa": None}
SOURCES = {
    "outage_data": [
        outage(1),
        outage(2, incident_id="D", start_time=at(2, 30)),
        outage(3, incident_id="C", start_time=at(2, 10)),
        outage(4, incident_id="B", start_time=at(2, 10)),
        outage(5, incident_id="E", start_time=at(3, 59)),
        outage(6, incident_id="E", county="SOUTH", latitude=10.0),
    ],
    "weather_data": [
        weather("A", pressure_hpa=1001.0),
        weather("B", **MISSING_MEASURES, temperature_c=22.0),
        weather("B", **MISSING_MEASURES, temperature_c=21.0),
        weather("C", **MISSING_MEASURES | {"windspeed_kph": 36.0}, temperature_c=1.0),
        weather(
            "D",
            **MISSING_MEASURES | {"windspeed_kph": 1.0, "precip_mm": 0.5},
            temperature_c=0.0,
        ),
    ],
}
FORWARD_FILLED_MEASURES = (21.0, 36.0, 0.5, 14.0, 50.0, 1001.0)
NULL_MEASURES = (None,) * 6


@pytest.mark.parametrize(
    "name", ["county_forecast_job", "stream_county_forecast", "daily_refresh_job"]
)
def test_breaks_ties_by_start_time_then_incident_then_value(run, name):
    north_rows = [
        (str(at(3 + lead)), "NORTH", *FORWARD_FILLED_MEASURES, True)
        for lead in range(1, 25)
    ]
    south_rows = [
        (str(at(lead)), "SOUTH", *NULL_MEASURES, False) for lead in range(1, 25)
    ]
    assert_rows(
        run(name, **SOURCES, outage_responses=[], weather_hourly=[]),
        north_rows + south_rows,
    )


def test_postal_zone_forecast(run):
    zones = [zone(7, (-121, 34), (-119, 34), (-120, 36))]
    expected = [
        (7, at(3 + lead), *FORWARD_FILLED_MEASURES, True) for lead in range(1, 25)
    ]
    assert_rows(run("postal_zone_forecast", **SOURCES, postal_zones=zones), expected)


def test_county_hourly_weather(run):
    hourly_df = run("county_hourly_weather", **SOURCES).filter("county = 'NORTH'")
    assert_rows(
        hourly_df.select("ds", "temperature_c", "joined_rows"),
        [(at(0), 15.0, 1), (at(1), 15.0, 0), (at(2), 21.0, 4), (at(3), 21.0, 1)],
    )


def test_county_last_observation(run):
    assert_rows(
        run("county_last_observation", **SOURCES).filter(
            "measure IN ('windspeed_kph', 'pressure_hpa')"
        ),
        [
            ("NORTH", "windspeed_kph", 36.0, "C", at(2), at(3), 1),
            ("NORTH", "pressure_hpa", 1001.0, "A", at(0), at(3), 3),
            ("SOUTH", "windspeed_kph", None, None, None, at(0), None),
            ("SOUTH", "pressure_hpa", None, None, None, at(0), None),
        ],
    )


def test_forecast_overview_dashboard(run):
    assert_rows(
        run("forecast_overview_dashboard", **SOURCES),
        [
            ("NORTH", 24, 24, 24, 0, 0, 0, 0, 1),
            ("SOUTH", 24, 0, 0, 0, 0, 0, 0, 2),
            (None, 48, 24, 24, 0, 0, 0, 0, None),
        ],
    )


def test_forecast_outage_timeline(run):
    south_only_rows = [(at(hour), 1, 0, 0) for hour in (1, 2, 3)]
    overlap_rows = [(at(hour), 2, 1, hour - 3) for hour in range(4, 25)]
    north_only_rows = [(at(25), 1, 1, 22), (at(26), 1, 1, 23), (at(27), 1, 1, 24)]
    assert_rows(
        run("forecast_outage_timeline", **SOURCES),
        south_only_rows + overlap_rows + north_only_rows,
    )


def test_weather_outage_correlation(run):
    # The hourly temperatures 15, 15, 21, 21 correspond to outage counts of 1, 0, 3, 1.
    pearson = 9 / math.sqrt(36 * 4.75)
    assert_rows(
        run("weather_outage_correlation", **SOURCES)
        .filter("measure = 'temperature_c'")
        .drop("measure"),
        [("NORTH", 4, pearson), ("SOUTH", 0, None), (None, 4, pearson)],
    )


def test_county_forecast_backfill(run):
    outages = [
        outage(1, start_time=at(5, 30)),
        *[outage(2, incident_id="B", start_time=at(48))] * 2,
    ]
    backfill_df = run(
        "county_forecast_backfill",
        outage_data=outages,
        weather_data=[weather(), weather("B", precip_mm=1.0)],
    )
    assert_rows(
        backfill_df.select("run_date", "first_ds", "forecast_outage", "actual_outages"),
        [
            (at(24).date(), at(6), False, 0),
            (at(48).date(), at(6), False, 2),
            (at(72).date(), at(49), True, 0),
        ],
    )


def test_grid_block_forecast(run):
    readings = [
        reading(1, 0, windspeed_kph=50.0),
        reading(2, 5),
        reading(3, 5, windspeed_kph=math.inf, precip_mm=0.1),
    ]
    expected = [
        (35.0, -120.0, at(5 + lead), 15.0, 50.0, 0.1, 14.0, 50.0, 1005.0, True)
        for lead in range(1, 25)
    ]
    assert_rows(run("grid_block_forecast", weather_hourly=readings), expected)


def test_persistence_backtest(run):
    readings = [
        reading(hour, hour, temperature_c=value)
        for hour, value in ((0, 10.0), (1, None), (2, 13.0), (3, 9.0))
    ]
    errors_df = run("persistence_backtest", weather_hourly=readings).filter(
        "measure = 'temperature_c' AND lead_hours < 5"
    )
    expected = [
        (1, 2, 3.5, math.sqrt(12.5)),
        (2, 2, 2.0, math.sqrt(5)),
        (3, 1, 1.0, 1.0),
        (4, 0, None, None),
    ]
    assert_rows(errors_df.drop("measure"), expected)


def test_outlook_load_and_forecast_errors(run):
    def make_outlook(
        outlook_id: int, hours: list[int], wind_speeds: list[float]
    ) -> dict:
        hourly = {
            "local_time": [f"{at(hour + 1):%Y-%m-%dT%H:%M}" for hour in hours],
            "windspeed_kph": wind_speeds,
        }
        location = {"latitude": 35.0, "longitude": -120.0, "utc_offset_seconds": 3600}
        return {
            "outlook_id": outlook_id,
            "issued_at": at(),
            "hourly": hourly,
            **location,
        }

    outlooks = [make_outlook(1, [1, 2], [20.0, 90.0]), make_outlook(2, [1, 2], [40.0])]
    latest_df = run("weather_outlook_load", weather_outlooks=outlooks)
    assert_rows(
        latest_df.select("ds", "windspeed_kph", "forecast_outage"),
        [(at(1), 40.0, True), (at(2), None, False)],
    )
    readings = [reading(1, -3), reading(2, 1, windspeed_kph=25.0)]
    errors_df = run(
        "outlook_versus_persistence",
        weather_outlooks=outlooks * 2,
        weather_hourly=readings,
    )
    assert_rows(errors_df, [("windspeed_kph", 1, 2, 10.0, 15.0)])
