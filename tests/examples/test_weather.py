"""Tests for the hourly weather archive and weather-outage analysis."""

import math

from tests.comparing import assert_rows
from tests.rows import at, outage, reading

# Wind speeds for hours 0-4 at one grid point. Hour 1 has two outages; the last is in hour 3, so hour 4 is not evaluated.
HOURLY_SOURCES = {
    "weather_hourly": [
        reading(n, n, windspeed_kph=wind)
        for n, wind in enumerate([40.0, 44.0, 10.0, 10.0, 70.0])
    ],
    "outage_data": [
        outage(1, start_time=at(1, 5)),
        outage(2, start_time=at(1, 59), latitude=34.875, customers_affected="-4"),
        outage(3, start_time=at(3)),
        outage(4, start_time=at(2), outage_type="Planned"),
    ],
}
WIND_FILTER = "measure = 'windspeed_kph'"


def test_grid_hour_outage_facts(run):
    facts_df = run("grid_hour_outage_facts", **HOURLY_SOURCES).select(
        "observed_at", "outages", "incidents", "customers", "at_risk"
    )
    expected = [
        (at(0), 0, 0, 0, True),
        (at(1), 2, 1, 10, True),
        (at(2), 0, 0, 0, False),
        (at(3), 1, 1, 10, False),
    ]
    assert_rows(facts_df, expected)


def test_outage_rate_by_weather_band(run):
    bands_df = (
        run("outage_rate_by_weather_band", **HOURLY_SOURCES)
        .filter(WIND_FILTER)
        .drop("measure")
    )
    assert_rows(bands_df, [(40.0, 2, 1, 2, 0.5), (10.0, 2, 1, 1, 0.5)])


def test_risk_rule_scorecard(run):
    assert_rows(
        run("risk_rule_scorecard", **HOURLY_SOURCES).filter(
            "rule IN ('wind', 'precip')"
        ),
        [("wind", 0, 1, 1, 1, 1, 0.5, 0.5), ("precip", 0, 0, 0, 2, 2, None, 0.0)]
        + [(rule, 24, 0, 0, 0, 0, None, None) for rule in ("wind", "precip")],
    )


def test_risk_threshold_sweep(run):
    above = [
        ("above", 10.0, 1, 1, 0.5, 0.5),
        ("above", 40.0, 1, 0, 0.5, 0.0),
        ("above", 44.0, 0, 0, 0.0, 0.0),
    ]
    below = [
        ("below", 10.0, 0, 0, 0.0, 0.0),
        ("below", 40.0, 1, 1, 0.5, 0.5),
        ("below", 44.0, 1, 2, 0.5, 1.0),
    ]
    assert_rows(
        run("risk_threshold_sweep", **HOURLY_SOURCES)
        .filter(WIND_FILTER)
        .drop("measure"),
        above + below,
    )


def test_risk_episodes(run):
    expected = [
        (35.0, -120.0, at(0), at(1), 2, 44.0, 2),
        (35.0, -120.0, at(4), at(4), 1, 70.0, 0),
    ]
    assert_rows(run("risk_episodes", **HOURLY_SOURCES), expected)


def test_weather_lag_correlation(run):
    lags_df = (
        run("weather_lag_correlation", **HOURLY_SOURCES)
        .filter(f"{WIND_FILTER} AND lag_hours BETWEEN 2 AND 4")
        .drop("measure")
    )
    assert_rows(lags_df, [(2, 2, 1.0), (3, 1, None), (4, 0, None)])


def test_outage_antecedent_weather(run):
    outages = [
        outage(1, start_time=at(1, 59)),
        outage(2, start_time=at(26)),
        outage(3, start_time=None),
    ]
    antecedent_df = run(
        "outage_antecedent_weather",
        weather_hourly=HOURLY_SOURCES["weather_hourly"],
        outage_data=outages,
    )
    assert_rows(
        antecedent_df.select("objectid", "readings", "max_windspeed_kph"),
        [(1, 2, 44.0), (2, 2, 70.0), (3, 0, None)],
    )


def test_outage_nearest_weather(run):
    # 0.25 degrees of latitude is 27,830 metres; 0.5 degrees is outside the search radius.
    readings = [
        reading(1, 0),
        reading(2, 1),
        reading(3, 2, precip_mm=None),
        reading(4, 4, latitude=35.25),
    ]
    readings += [reading(5, 8, latitude=35.5)]
    start_times = [at(0, 59), at(4), at(4, seconds=1), at(8), None]
    outages = [
        outage(objectid, start_time=start) for objectid, start in enumerate(start_times)
    ]
    nearest_df = run(
        "outage_nearest_weather", weather_hourly=readings, outage_data=outages
    )
    assert_rows(
        nearest_df.select("objectid", "reading_id", "distance_m"),
        [(0, 1, 0), (1, 2, 0), (2, 4, 27830), (3, None, None), (4, None, None)],
    )


def test_weather_hourly_load(run):
    revised = reading(2, windspeed_kph=-1.0, humidity_pct=100.5, precip_mm=None)
    loaded_df = run(
        "weather_hourly_load", weather_hourly=[reading(1), revised, revised]
    )
    assert_rows(
        loaded_df, [(35.0, -120.0, at(), 2, 15.0, None, None, 14.0, None, 1005.0, 2, 2)]
    )


def test_weather_gap_interpolation(run):
    readings = [
        reading(1, 0, precip_mm=None),
        reading(2, 1, windspeed_kph=math.nan),
        reading(3, 3, windspeed_kph=40.0),
    ]
    filled_df = run("weather_gap_interpolation", weather_hourly=readings)
    assert_rows(
        filled_df.select(
            "observed_at", "windspeed_kph", "precip_mm", "has_reading", "filled_values"
        ),
        [
            (at(0), 10.0, None, True, 0),
            (at(1), 20.0, 0.0, True, 1),
            (at(2), 30.0, 0.0, False, 6),
            (at(3), 40.0, 0.0, True, 0),
        ],
    )


def test_weather_spatial_fill(run):
    wind_by_latitude = {
        0.0: 10.0,
        0.25: None,
        0.5: None,
        0.75: None,
        1.0: 30.0,
        1.25: None,
        1.5: None,
        1.75: None,
        9.0: None,
    }
    readings = [
        reading(n, latitude=latitude, windspeed_kph=wind)
        for n, (latitude, wind) in enumerate(wind_by_latitude.items())
    ]
    assert_rows(
        run("weather_spatial_fill", weather_hourly=readings).select(
            "latitude", "filled_value", "fill_round"
        ),
        [
            (0.25, 10.0, 1),
            (0.5, 20.0, 2),
            (0.75, 30.0, 1),
            (1.25, 30.0, 1),
            (1.5, 30.0, 2),
            (1.75, 30.0, 3),
            (9.0, None, None),
        ],
    )
